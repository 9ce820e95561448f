"""Probabilistic automata of text formats, inferred from examples.

The examples form a prefix tree whose nodes count how often each symbol follows and
how often an example ends there. Nodes of equal depth whose frequencies could come
from the same distribution are merged, level by level, so that random parts shrink to
one state per position while fixed parts and lengths stay.

Examples that are too many for one tree are learned from in parts: the counts of the
parts' states are then added up, state by state, as far as the parts agree.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from math import inf, log, sqrt

# Formats often begin with fixed characters; later ones only count by their class.
LITERAL = 4
_CLASSES = str.maketrans(
    {c: k for k, members in {
        "0": "123456789", "a": "bcdef", "g": "hijklmnopqrstuvwxyz", "A": "BCDEF", "G": "HIJKLMNOPQRSTUVWXYZ",
    }.items() for c in members}
)
SIGNIFICANCE = 0.01  # chance to keep two nodes apart that belong together
SUPPORT = 5  # examples that must have passed every state on a text's way


def symbols(text: str) -> str:
    """The text as an automaton sees it: its first characters, then the class of each other one."""
    return text[:LITERAL] + text[LITERAL:].translate(_CLASSES)


@dataclass(slots=True)
class _Node:
    passed: int = 0
    ended: int = 0
    next: dict[str, _Node] = field(default_factory=dict)


def _prefix_tree(texts: Iterable[str]) -> _Node:
    root = _Node()
    for text in texts:
        node = root
        node.passed += 1
        for s in symbols(text):
            node = node.next.setdefault(s, _Node())
            node.passed += 1
        node.ended += 1
    return root


def _compatible(a: _Node, b: _Node) -> bool:
    """Whether the frequencies below two nodes differ by no more than chance (Hoeffding's bound)."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        bound = (1 / sqrt(a.passed) + 1 / sqrt(b.passed)) * sqrt(log(2 / SIGNIFICANCE) / 2)
        if bound >= 1:  # too few examples to tell, here and below
            continue
        if abs(a.ended / a.passed - b.ended / b.passed) > bound:
            return False
        for s in a.next.keys() | b.next.keys():
            x, y = a.next.get(s), b.next.get(s)
            if abs((x.passed if x else 0) / a.passed - (y.passed if y else 0) / b.passed) > bound:
                return False
            if x and y:
                pairs.append((x, y))
    return True


def _fold(into: _Node, node: _Node) -> None:
    """Add the counts of ``node`` and of everything below it."""
    pairs = [(into, node)]
    while pairs:
        into, node = pairs.pop()
        into.passed += node.passed
        into.ended += node.ended
        for s, child in node.next.items():
            if s in into.next:
                pairs.append((into.next[s], child))
            else:
                into.next[s] = child


@dataclass
class Automaton:
    """``steps[state][symbol]`` is the next state and the log-probability of the symbol."""

    steps: list[dict[str, tuple[int, float]]]
    ends: list[float]

    def score(self, text: str) -> float:
        """Log-likelihood of a text; minus infinity if it does not have the format."""
        state, total = 0, 0.0
        for s in symbols(text):
            if s not in self.steps[state]:
                return -inf
            state, step = self.steps[state][s]
            total += step
        return total + self.ends[state]


@dataclass(slots=True)
class State:
    """How many examples passed and ended here, and per symbol the next level's state and how many went there."""

    passed: float = 0
    ended: float = 0
    next: dict[str, tuple[int, float]] = field(default_factory=dict)


Levels = list[list[State]]


def count_states(texts: Iterable[str]) -> Levels:
    """The merged states of the examples' prefix tree, level by level."""
    level = [_prefix_tree(texts)]
    levels = []
    while level:
        # How often each symbol follows, before merging adds up the counts below.
        edges = [[(s, c, c.passed) for s, c in node.next.items()] for node in level]
        merged: list[_Node] = []
        home: dict[int, int] = {}
        for child in sorted((c for out in edges for _, c, _ in out), key=lambda c: -c.passed):
            home[id(child)] = next((i for i, m in enumerate(merged) if _compatible(m, child)), len(merged))
            if home[id(child)] == len(merged):
                merged.append(child)
            else:
                _fold(merged[home[id(child)]], child)
        levels.append(
            [State(node.passed, node.ended, {s: (home[id(c)], n) for s, c, n in out}) for node, out in zip(level, edges)]
        )
        level = merged
    return levels


def _agree(a: Levels, i: int, b: Levels, j: int, depth: int) -> bool:
    """Whether two states' frequencies, here and below, differ by no more than chance."""
    pairs, seen = [(depth, i, a[depth][i].passed, j, b[depth][j].passed)], {(depth, i, j)}
    while pairs:
        depth, i, m, j, n = pairs.pop()
        bound = (1 / sqrt(m) + 1 / sqrt(n)) * sqrt(log(2 / SIGNIFICANCE) / 2)
        if bound >= 1:
            continue
        x, y = a[depth][i], b[depth][j]
        if abs(x.ended / x.passed - y.ended / y.passed) > bound:
            return False
        for s in x.next.keys() | y.next.keys():
            (k, p), (h, q) = x.next.get(s, (-1, 0)), y.next.get(s, (-1, 0))
            p, q = p / x.passed, q / y.passed
            if abs(p - q) > bound:
                return False
            if p and q and (depth + 1, k, h) not in seen:
                seen.add((depth + 1, k, h))
                pairs.append((depth + 1, k, m * p, h, n * q))
    return True


def add_counts(a: Levels, b: Levels) -> None:
    """Add what was counted in ``b`` to ``a``.

    The examples of ``b`` take the ways of ``a``. Where it has none, or fewer examples
    on a way that leads elsewhere, they go to a state that agrees with their own, or to a new one.
    """
    shares = {(0, 0): 1.0}  # by states of a and b: the share of the latter's examples that arrive in the former
    for depth, level in enumerate(b):
        if depth + 1 == len(a) and depth + 1 < len(b):
            a.append([])
        known = len(a[depth + 1]) if depth + 1 < len(a) else 0
        homes: dict[int, int] = {}
        arriving: dict[tuple[int, int], float] = defaultdict(float)
        for (i, j), share in shares.items():
            x, y = a[depth][i], level[j]
            x.passed += share * y.passed
            x.ended += share * y.ended
            for s, (child, n) in y.next.items():
                n *= share
                target, before = x.next.get(s, (-1, 0))
                if n > before and not (0 <= target < known and _agree(a, target, b, child, depth + 1)):
                    if child not in homes:
                        homes[child] = next((k for k in range(known) if _agree(a, k, b, child, depth + 1)), len(a[depth + 1]))
                        if homes[child] == len(a[depth + 1]):
                            a[depth + 1].append(State())
                    target = homes[child]
                x.next[s] = (target, before + n)
                arriving[target, child] += n / b[depth + 1][child].passed
        shares = arriving


def automaton(levels: Levels) -> Automaton:
    """The automaton of the states and ways that enough examples took."""
    steps, ends, first = [], [], 0
    for level, below in zip(levels, [*levels[1:], []]):
        first += len(level)
        for x in level:
            ways = {s: (first + k, log(n / x.passed)) for s, (k, n) in x.next.items() if below[k].passed >= SUPPORT}
            steps.append(ways)
            ends.append(log(x.ended / x.passed) if x.ended >= SUPPORT else -inf)
    return Automaton(steps, ends)


def infer(texts: Iterable[str]) -> Automaton:
    """The automaton of a format, from examples of it."""
    return automaton(count_states(texts))


# The characters that count as one class, by class; punctuation stands for itself.
CLASSES = {c: c + "".join(chr(m) for m, k in _CLASSES.items() if k == c) for c in "0agAG+/_.=-"}


class Background:
    """How likely a text is among ordinary ones, by the frequency of its symbols' classes."""

    def __init__(self, texts: Iterable[str], counted: dict[str, int] | None = None):
        """From texts, from symbols ``counted`` before, or from both."""
        counts = Counter(CLASSES.keys())  # one of each, so that none is impossible
        counts.update(counted or {})
        for text in texts:
            counts.update(text.translate(_CLASSES))
        self._log = {s: log(n / counts.total()) for s, n in counts.items()}

    def score(self, text: str) -> float:
        return sum(self._log[s] for s in text.translate(_CLASSES))
