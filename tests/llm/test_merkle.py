"""The Merkle manifest against trees built level by level."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from countflow.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(row: tuple) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(level: list[str], at: int) -> tuple[str, list[tuple[int, str | None]]]:
    """The root over a list of nodes, and the way to it from one of them."""
    way = []
    while len(level) > 1:
        other = at ^ 1
        way.append((other - at, level[other]) if other < len(level) else (0, None))
        level, at = [h(*level[k : k + 2]) for k in range(0, len(level), 2)], at // 2
    return level[0], way


def expected(rows: list[tuple]) -> list[tuple]:
    """Each row's id, leaf, subroot, root, digest of siblings and the root that its tampered leaf leads to."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, record(row), row))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted(groups[lang], key=lambda leaf: leaf[:3]) for lang in order}
    subroots = [climb([leaf[2] for leaf in trees[lang]], 0)[0] for lang in order]
    found = []
    for g, lang in enumerate(order):
        root, above = climb(subroots, g)
        for k, (_, _, leaf, row) in enumerate(trees[lang]):
            way = climb([x[2] for x in trees[lang]], k)[1] + above
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
            folded = record((*row[:3], row[3] + 1, row[4])) if changed else leaf
            for side, other in way:
                folded = h(folded) if side == 0 else h(other, folded) if side < 0 else h(folded, other)
            proof = h(*[other for _, other in way if other])
            found.append((row[0], leaf, subroots[g], root, proof, folded, folded == root))
    return found


def made_up(n: int) -> list[tuple]:
    langs = ["en"] * 5 + ["de", "ä", None, "", "zz"]
    rows = [(k, None if k % 9 == 0 else "web", langs[k * k % 10], None if k % 11 == 0 else k, None if k % 13 == 0 else f"text {k}é") for k in range(n)]
    return [*rows, (10**12, "", "alone", 0, "")]


@pytest.mark.parametrize("height", [1, 2, 12])
@pytest.mark.parametrize("n", [0, 1, 7, 150])
def test_document_proofs(spark, tmp_path, monkeypatch, height, n):
    """Small blocks make many tiers; the trees must not depend on how they are cut."""
    monkeypatch.setattr(merkle.build_manifest, "__defaults__", (height,))
    rows = made_up(n)
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = merkle.document_proofs(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)


def test_repeated_and_missing_ids(spark):
    rows = [(g, i, h(str(x))) for g, i, x in [("a", 1, 1), ("a", 1, 2), ("a", None, 3), ("a", 1, 1), (None, None, 4)]]
    records = spark.createDataFrame(rows, "grouping string, id long, leaf string").withColumn("claim", F.col("leaf"))
    found = merkle.prove(merkle.build_manifest(records, height=1)).collect()
    assert len(found) == 5 and all(r.folded == r.root for r in found)
    root = climb([climb([h("4")], 0)[0], climb([h("3"), *sorted([h("1"), h("1"), h("2")])], 0)[0]], 0)[0]
    assert {r.root for r in found} == {root}


def test_no_records(spark):
    records = spark.createDataFrame([], "grouping string, id long, leaf string, claim string")
    manifest = merkle.build_manifest(records)
    assert manifest.root is None and merkle.prove(manifest).collect() == []


@pytest.mark.parametrize("levels", [1, 2, 5, 8, 13])
def test_stored_order_keeps_subtrees_together(levels):
    order = merkle.stored_order(levels)
    assert sorted(order) == list(range(2**levels - 1))
    if levels > 1:
        below = levels // 2
        depth = levels - below
        for k in range(2**depth):
            subtree = [order[2 ** (depth + d) - 1 + (k << d) + j] for d in range(below) for j in range(1 << d)]
            assert max(subtree) - min(subtree) == 2**below - 2
