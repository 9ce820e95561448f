"""Cheapest repair of a sequence of chat roles, by generalised LR parsing.

A conversation is an optional system turn followed by pairs of a user turn and an
assistant turn, or nothing at all:

    talk  -> nothing | pairs | system pairs
    pairs -> user assistant | pairs user assistant

The parser follows all repairs at once. Every stack is reduced as soon as it can
be, so that only its top decides what may follow; stacks with equal tops merge into
the one with the least (cost, audit). A repair keeps a turn, gives it another role,
deletes it, or inserts an empty turn before it or at the end.

Audits of equally many turns that end in the same turn's edit are never prefixes of
each other, so their order among the tops is all that must be remembered of them. Costs
count from the cheapest top. The parser thus has few different configurations, and
remembers where each kind of turn leads from each.
"""

from __future__ import annotations

from functools import lru_cache

# Stack tops after reducing: nothing, a system turn, an open question, complete pairs.
TOPS = ("", "s", "u", "pairs")
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "pairs", ("pairs", "u"): "u"}
FINAL = ("", "pairs")
RETOLD, DELETED, INSERTED, CUT_OFF = 3, 4, 3, 3  # costs; the last one for keeping a truncated turn

# Edits in a plan: K keeps, D deletes, U and A give the role of user or assistant;
# before them, u and a insert such a turn. An audit only tells K, R, D and I.
AUDIT = str.maketrans("uaUA", "IIRR")


@lru_cache(maxsize=None)
def _with_inserts(top: str) -> tuple[tuple[str, int, str], ...]:
    """Tops reachable by inserting turns, with cost and plan; no top is worth a second visit."""
    found, ways = {top: (0, "")}, [top]
    for at in ways:
        cost, plan = found[at]
        for role in "ua":
            to = SHIFT.get((at, role))
            if to and to not in found:
                found[to] = (cost + INSERTED, plan + role)
                ways.append(to)
    return tuple((to, cost, plan) for to, (cost, plan) in found.items())


@lru_cache(maxsize=None)
def _edits(top: str, turn: str) -> tuple[tuple[str, int, str], ...]:
    """Every way to deal with a turn: new top, cost and plan.

    ``turn`` is s, u, a or o (another role), in capitals if its text is cut off,
    or x if it must be deleted.
    """
    ways = []
    for at, cost, plan in _with_inserts(top):
        ways.append((at, cost + DELETED, plan + "D"))
        if turn != "x":
            kept = cost + (CUT_OFF if turn.isupper() else 0)
            for role, more, edit in ((turn.lower(), 0, "K"), ("u", RETOLD, "U"), ("a", RETOLD, "A")):
                if (at, role) in SHIFT:
                    ways.append((SHIFT[at, role], kept + more, plan + edit))
    return tuple(ways)


# A configuration holds (cost above the cheapest, rank of the audit) for each live top.
START = (("", 0, 0),)


@lru_cache(maxsize=100_000)
def _advance(tops: tuple, turn: str) -> tuple[tuple, int, dict[str, tuple[str, str]]]:
    """Next configuration, what its cheapest top costs more, and where each top came from."""
    best = {}
    for top, cost, rank in tops:
        for to, more, plan in _edits(top, turn):
            way = (cost + more, rank, plan.translate(AUDIT), top, plan)
            if to not in best or way < best[to]:
                best[to] = way
    least = min(way[0] for way in best.values())
    ranks = sorted({way[1:3] for way in best.values()})
    after = tuple((to, best[to][0] - least, ranks.index(best[to][1:3])) for to in TOPS if to in best)
    return after, least, {to: way[3:] for to, way in best.items()}


def repair(turns: str) -> tuple[int, list[str], str]:
    """Cost of the cheapest repair, the plan of each turn, and the turns inserted at the end.

    Among equally cheap repairs the one with the least audit in ASCII order wins.
    """
    tops, total, trail = START, 0, []
    for turn in turns:
        tops, cost, origin = _advance(tops, turn)
        total += cost
        trail.append(origin)
    ends = [
        (cost + more, rank, plan.translate(AUDIT), top, plan)
        for top, cost, rank in tops
        for to, more, plan in _with_inserts(top)
        if to in FINAL
    ]
    cost, _, _, top, tail = min(ends)
    plans = []
    for origin in reversed(trail):
        top, plan = origin[top]
        plans.append(plan)
    return total + cost, plans[::-1], tail
