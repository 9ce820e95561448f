"""The Merkle manifest against a plain recursive one. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from blotter.llm.manifest import leaf_digest, merkle_manifest, path_digest, root_from


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of nodes, and for each one its siblings from the bottom up."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append("".join(nodes[j] for j in run if j != i))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {None: 1, "a": 8, "b": 9, "é": 64, "z": 65, "Z": 521, "c": 2, "d": 3, "e": 4}
    rows = [(i * 7 % 100_003, lang, f"text {i}") for i, lang in enumerate(g for g, n in sizes.items() for _ in range(n))]
    # ``pos`` and ``root`` are names that the operator uses as well.
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, pos string").withColumn("root", F.lit(1)).repartition(5)
    df = df.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang"), F.col("pos")))
    changed = leaf_digest(F.col("doc_id"), F.col("lang"), F.upper("pos"))
    found = merkle_manifest(df, "doc_id", "lang", levels=levels).select(
        "doc_id", "pos", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof"),
        root_from(F.col("leaf"), F.col("path")).alias("again"), root_from(changed, F.col("path")).alias("changed"),
    )
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    names = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees, own = {}, {}
    for lang in names:
        own[lang] = sorted(r for r in rows if r[1] == lang)
        trees[lang] = plain_tree([h(*map(field, r)) for r in own[lang]])
    root, above = plain_tree([trees[lang][0] for lang in names])
    for lang, top in zip(names, above):
        subroot, paths = trees[lang]
        for row, path in zip(own[lang], paths):
            r = got[row[0]]
            assert (r.pos, r.leaf, r.subroot, r.root) == (row[2], h(*map(field, row)), subroot, root)
            assert r.proof == h(*path, *top) and r.again == root and r.changed != root


def test_manifests_of_few_equal_or_no_rows(spark):
    df = spark.createDataFrame([(None, "x")] * 3, "doc_id bigint, lang string").withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang")))
    leaf = h("-", "1:x")
    assert {(r.leaf, r.root) for r in merkle_manifest(df, "doc_id", "lang").collect()} == {(leaf, h(leaf * 3))}
    (single,) = merkle_manifest(df.limit(1), "doc_id", "lang").collect()
    assert single.root == leaf and single.path == []
    none = merkle_manifest(df.where("false"), "doc_id", "lang")
    assert none.columns == ["doc_id", "lang", "leaf", "subroot", "root", "path"] and none.count() == 0
