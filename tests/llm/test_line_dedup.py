"""Shared lines against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from countflow.llm import line_dedup

NOTICE = "This made-up notice stands at the foot of every page of the site"
TEXTS = [
    (1, f"one\n{NOTICE}\ntwo"), (2, f"\t {NOTICE.upper()} \r\nthree"), (3, NOTICE), (4, f"{NOTICE}\n{NOTICE}\nfour"),
    (5, None), (6, ""), (7, "\n\n"), (8, "short\nshort"), (9, "short"), (10, "short"), (11, "short"), (12, "short"),
    (13, "é" * 39), (14, "é" * 39), (15, "é" * 39), (16, "é" * 39), (17, "é" * 39),
    (18, "É" * 40), (19, "é" * 40), (20, "é" * 40), (21, "é" * 40), (22, "é" * 40), (23, "é" * 40),
    (24, "\n".join(f"line {k} of a made-up text that is long enough" if k % 3 else NOTICE for k in range(500))),
    (25, f"{NOTICE}\nlast\n{NOTICE}\n"), (25, f"{NOTICE}\nlast, with the same id"), (None, f"{NOTICE}\nno id"),
]


def expected(rows: list[tuple]) -> list[tuple]:
    """By definition: the lines of each row that stay, and how many do not."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for n, (_, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            holders[key(line)].add(n)
    found = []
    for n, (i, text) in enumerate(rows):
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or n == max(holders[key(x)])]
        found.append((i, len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest()))
    return found


def by_id(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


def test_shared_lines(spark, tmp_path):
    spark.createDataFrame(TEXTS, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    assert by_id(line_dedup.shared_lines(spark, str(tmp_path)).collect()) == by_id(expected(TEXTS))


def test_other_columns_stay(spark, odd_docs, no_docs):
    kept = line_dedup.drop_shared_lines(odd_docs, least_length=3, least_documents=2)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert {r.text for r in kept.filter("doc_id = 9 OR doc_id = 10").collect()} == {"", "One"}
    assert line_dedup.drop_shared_lines(no_docs).collect() == []


def test_very_long_text(spark):
    """A text of 200,000 lines, every second one shared."""
    long = "\n".join(NOTICE if k % 2 else f"own line {k}" for k in range(200_000))
    docs = spark.createDataFrame([(1, long), *[(k, NOTICE) for k in range(2, 8)]], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).collect()}
    assert kept[1] == "\n".join(f"own line {k}" for k in range(0, 200_000, 2))
    assert [kept[k] for k in range(2, 8)] == [""] * 5 + [NOTICE]


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_groups_of_any_size_join(spark, monkeypatch, share):
    """Copied groups and shuffled ones give the same rows."""
    monkeypatch.setattr("countflow.llm.tables.LARGE_SHARE", share)
    rows = spark.range(100).selectExpr("id", "id % 7 AS k")
    groups = rows.groupBy("k").count().filter("k < 5")
    joined = line_dedup.join_to_groups(rows, groups, ["k"], "count").collect()
    assert sorted(r.id for r in joined) == [i for i in range(100) if i % 7 < 5]
