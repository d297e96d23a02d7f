"""Exact, near and substring dedup against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countflow.llm import exact_dedup, shingle_join, substring_dedup
from countflow.llm.components import connected_components
from countflow.llm.suffix_array import suffix_array
from countflow.llm.tables import rows_listed
from tests.llm.conftest import prose


def smallest(ids: list) -> int | None:
    return min((i for i in ids if i is not None), default=None)


def test_exact_duplicates(spark, folder, odd_rows):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row[0])
    expected = Counter(
        (i, smallest(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    rows = exact_dedup.exact_duplicates(spark, folder).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


def shingles(text: str | None, n: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def similar_groups(sets: list[set], percent: int) -> list[set]:
    groups = [{i} for i in range(len(sets))]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    return groups


def test_shingle_components(spark, folder, odd_rows):
    sets = [shingles(row[1], 3) for row in odd_rows]
    groups = similar_groups(sets, 90)
    expected = Counter((row[0], len(s), smallest([odd_rows[k][0] for k in g])) for row, s, g in zip(odd_rows, sets, groups))
    assert Counter(map(tuple, shingle_join.shingle_components(spark, folder).collect())) == expected


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 60)])
def test_edited_copies_are_linked_like_brute_force(spark, tmp_path, words, percent):
    pick, texts = random.Random(words), []
    for _ in range(12):
        base = [str(pick.randint(0, 400)) for _ in range(pick.choice([3, 12, 60, 200]))]
        for _ in range(8):
            base = [str(pick.randint(0, 400)) if pick.random() < 0.02 else w for w in base]
            texts.append(" ".join(base))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("row", F.col("id"))
    found = {r.id: r.group_id for r in shingle_join.shingle_groups(docs, words, percent).collect()}
    assert found == {i: min(g) for i, g in enumerate(similar_groups([shingles(t, words) for t in texts], percent))}


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", 10)
    pick = random.Random(5)
    passage = [str(pick.randint(0, 10**6)) for _ in range(200)]
    texts = []
    for _ in range(25):
        own = [str(pick.randint(0, 10**6)) for _ in range(100)]
        texts += [" ".join(passage + own), " ".join(passage + own[:90] + ["changed"] + own[90:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").withColumn("id", F.col("row"))
    found = {r.id: r.group_id for r in shingle_join.shingle_groups(docs, 5, 80).collect()}
    assert found == {i: i - i % 2 for i in range(50)}


def test_rarest_shingles_leave_common_ones_out():
    hashes, offsets = np.arange(1, 21, dtype=np.uint64) << np.uint64(44), np.array([0, 10, 20])
    counts = np.zeros(1 << shingle_join.COUNT_BITS, np.int64)
    counts[1:21] = [9] * 7 + [1] * 3 + [1] * 3 + [9] * 7
    rows, rare = shingle_join.rarest_shingles(hashes, offsets, counts, 80)
    assert rows.tolist() == [0, 0, 0, 1, 1, 1] and (rare >> np.uint64(44)).tolist() == [8, 9, 10, 11, 12, 13]


def test_search_links_across_blocks():
    sets = [np.arange(k, k + 50, dtype=np.int64) for k in range(0, 12)]
    offsets, block = np.arange(13) * 50, np.arange(12) % 2
    links = shingle_join.search_links(offsets, np.concatenate(sets), 90, block)
    assert len(links) == 11 and all(block[a] != block[b] for a, b in links)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(6, 30)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 5 for k in range(5, 30)}}


@settings(max_examples=200, deadline=None)
@given(st.binary(min_size=1, max_size=60), st.integers(1, 255))
def test_suffix_array(data, signs):
    values = np.frombuffer(data, np.uint8) % signs
    assert suffix_array(values).tolist() == sorted(range(len(data)), key=lambda k: values.tobytes()[k:])


def without_repeats(rows: list[tuple]) -> Counter:
    """What must be left of each row's text, by counting every string of 400 bytes."""
    texts, seen = [(row[1] or "").encode() for row in rows], Counter()
    for text in texts:
        seen.update(hash(text[k : k + 400]) for k in range(len(text) - 399))
    expected = Counter()
    for row, text in zip(rows, texts):
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if seen[hash(text[k : k + 400])] > 1:
                gone[k : k + 400] = b"\x01" * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[row[0], len(text), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest()] += 1
    return expected


def test_repeated_substrings(spark, folder, odd_rows):
    assert Counter(map(tuple, substring_dedup.repeated_substrings(spark, folder).collect())) == without_repeats(odd_rows)


@pytest.mark.parametrize("array_bytes", [2000, 4 << 20])
def test_shared_notices_go_and_other_text_stays(spark, tmp_path, monkeypatch, array_bytes):
    """One notice between texts of their own; with small arrays, its anchors are too large for a task."""
    monkeypatch.setattr(substring_dedup, "ARRAY_BYTES", array_bytes)
    notice, longer = prose(900, 120), prose(901, 300)
    rows = [(k, f"{prose(k, 20 + k)} {notice} {prose(k + 200, 60)}") for k in range(40)]
    rows += [(100 + k, f"{prose(k + 400, 150)} {longer[: 900 + 100 * k]} {prose(k + 600, 80)}") for k in range(6)]
    rows += [(200, "x" * 50_000), (201, "ab" * 900), (202, prose(7, 400))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = substring_dedup.repeated_substrings(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, found)) == without_repeats(rows)
    assert all(r.n_removed >= len(notice) for r in found if r.doc_id < 40) and {r.n_removed for r in found if r.doc_id == 202} == {0}


def test_a_megabyte_of_one_sign_is_removed(spark):
    texts = spark.createDataFrame([(1, 1, "a" * 1_000_000), (2, 2, None)], "row long, id long, text string")
    assert {r.row: len(r.kept) for r in substring_dedup.cut_repeats(texts).collect()} == {1: 0, 2: 0}


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, shingle_join.drop_near_copies])
def test_stages_keep_columns_and_accept_no_rows(odd_docs, no_docs, drop):
    kept = drop(odd_docs)
    assert kept.columns == odd_docs.columns and 0 < kept.count() < odd_docs.count()
    assert drop(no_docs).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, shingle_join.drop_near_copies])
def test_dropping_copies_leaves_the_others_where_they_are(spark, odd_docs, drop):
    # As with more copies than Spark sends to every task by itself.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = drop(odd_docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_listed_rows_stay_or_go(spark):
    table, listed = spark.range(300).withColumnRenamed("id", "row"), {0, 1, 63, 64, 127, 200, 255}
    marks = spark.createDataFrame([(k,) for k in listed], "row long")
    assert {r.row for r in rows_listed(table, marks).collect()} == listed
    assert {r.row for r in rows_listed(table, marks, stay=False).collect()} == set(range(300)) - listed
