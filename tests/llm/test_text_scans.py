"""Licence, secret, benchmark and quality scans, the mix, the archives and the n-gram model."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from countflow.llm import contamination, license_rules, license_scan, mixing, ngram_model, quality, secrets, warc
from countflow.llm.elias_fano import MonotoneSequence
from tests.llm.conftest import prose


def test_license_notices(spark):
    texts = [
        "This work is licensed under the Apache License, Version 2.0.", "MIT-License! mit license", "no notice", None, "",
        "See the GNU General Public\nLicense, version 3, or the MIT licence.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.id: r for r in license_scan.scan_licenses(docs, license_scan.COMMON_PHRASES).collect()}
    assert [len(rows[k].phrases) for k in range(6)] == [1, 2, 0, 0, 0, 1]
    assert [d.label for d in rows[0].detections] == ["apache-2.0"]
    assert {d.label for d in rows[5].detections} == {"gpl-3.0", "mit"}
    assert [p.first_word for p in rows[1].phrases] == [0, 2] and rows[3].n_words == 0


def alternatives(pattern: str) -> set[str]:
    """Every way to write what a pattern allows, with its optional parts and without."""
    part = re.search(r"\(\?:([^()]*)\)(\??)", pattern) or re.search(r"([^()|])(\?)", pattern)
    if not part:
        return {pattern}
    options = [*part[1].split("|"), *[""] * bool(part[2])]
    return set().union(*(alternatives(pattern[: part.start()] + option + pattern[part.end() :]) for option in options))


def test_every_licence_name_contains_its_keyword():
    missed = [(label, text) for label, keyword, name in license_rules.NAMES for text in alternatives(name) if keyword not in text]
    assert not missed


def test_contained_detections_are_suppressed():
    assert license_scan.suppress_contained([(0, 9, 50, 1), (2, 8, 90, 2), (3, 5, 50, 3), (8, 12, 50, 4)]) == [
        (0, 9, 50, 1), (2, 8, 90, 2), (8, 12, 50, 4)]


def test_weak_parts_need_a_counterpart(spark):
    """All credentials here are made up for the test."""
    key = "Ab1" * 13 + "x"
    texts = [
        f"login: rivka then {key} at https://db.example.org/x", f"only {key} here", "login: rivka", None, "",
        f"login: rivka {'far ' * 300}{key}", "secret=token:abcdefgh password = 'hunter2hunter2'", "AKIA" + "Q" * 16,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    found = {r.row: [secrets.KINDS[s.kind][0] for s in r.spans] for r in secrets.scan_secrets(docs).collect()}
    assert found == {0: ["account", "key", "endpoint"], 6: ["assign"], 7: ["access"]}


def test_reparameterised_questions_are_found(spark):
    item = "A train leaves with 40 passengers for Boston and travels 300 miles before Carla counts 40 passengers again on board"
    same = item.replace("40", "55").replace("Boston", "Denver").replace("300", "120")
    mixed = same.replace("counts 55", "counts 99")
    texts = [f"{prose(5, 30)} {item}", f"{prose(6, 31)} {same} {prose(7, 9)}", f"{prose(8, 12)} {mixed}", prose(9, 60), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, item string")
    found = {r.row: (r.item_id, r.changed) for r in contamination.find_leaks(docs, items).collect()}
    assert found == {0: (1, 0), 1: (1, 3)}


def test_short_items_with_a_changed_word_are_found(spark):
    item = "which of these rivers flows north through the old desert towns"
    texts = [f"{prose(k, 20 + k)} {item.replace('north', 'south')} {prose(k + 50, 9)}" for k in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    items = spark.createDataFrame([(1, item), (2, prose(99, 60))], "item_id long, item string")
    assert {r.row for r in contamination.find_leaks(docs, items).collect()} == set(range(12))


def test_items_with_words_put_in_or_left_out_are_found(spark):
    item = prose(70, 40).split()
    texts = [" ".join([*prose(k, 25).split(), *item[:k], "extra", *item[k:]]) for k in range(1, 40, 3)]
    texts += [" ".join([*prose(k, 25).split(), *item[:k], *item[k + 1:]]) for k in range(1, 40, 3)]
    texts.append(" ".join([*item[:13], "two", "more", *item[13:26], *item[27:]]))
    docs = spark.createDataFrame([*enumerate(texts), (99, " ".join(item[20:] + item[:20]))], "row long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, item string")
    found = {r.row: r.followed for r in contamination.find_leaks(docs, items).collect()}
    assert found.keys() == set(range(len(texts))) and min(found.values()) > 0.9


def test_items_full_of_numbers_and_names_are_found(spark):
    sums = "Compute 12 + 7 - 3 + 45 - 6 + 8 - 19 + 10 - 77 + 31"
    names = "visit Rome Oslo Bern Kyiv Riga Lima Cairo Quito Accra Dakar Hanoi"
    texts = [f"{prose(k, 20 + k)} {item}" for k in range(7) for item in (sums, names)]
    others = [(90, "compute 1 2 3 4 5 6 7 8 9 10 11 12 13"), (91, prose(3, 50))]
    docs = spark.createDataFrame([*enumerate(texts), *others], "row long, text string")
    items = spark.createDataFrame([(0, sums), (1, names)], "item_id long, item string")
    assert {(r.row, r.item_id) for r in contamination.find_leaks(docs, items).collect()} == {(k, k % 2) for k in range(14)}


def test_short_items_are_found_in_full_only(spark):
    texts = [
        f"{prose(1, 20)} What is the capital city of Australia? {prose(2, 9)}", "what is the capital city of Austria", "so 7 times 8 it is",
        "7 times 9", None, "", "What is the capital city of Australia",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    items = spark.createDataFrame([(1, "What is the capital city of Australia?"), (2, "7 times 8"), (3, "?!"), (4, "")], "item_id long, item string")
    found = {(r.row, r.item_id, r.followed, r.changed) for r in contamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1, 1.0, 0), (6, 1, 1.0, 0), (2, 2, 1.0, 0)}


def test_quality_keeps_good_text(spark):
    good = [prose(k, 40).capitalize() + "." for k in range(60)]
    junk = [" ".join(w.upper() + "!!" for w in prose(k, 40).split()) for k in range(100, 130)]
    texts = spark.createDataFrame([(k, k, t) for k, t in enumerate([*good, *junk, None, ""])], "row long, id long, text string")
    labels = spark.createDataFrame([(k, k < 60) for k in range(0, 90, 2)], "id long, good boolean")
    selected = {r.row for r in quality.resample(texts, labels).filter("selected").collect()}
    assert selected >= set(range(60)) and not selected & set(range(60, 90))
    assert quality.resample(texts, labels.limit(0)).filter("selected").count() == 92


def test_well_written_toxic_text_is_dropped(spark):
    """The insults and the texts around them are made up for the test."""
    texts = [prose(k, 40 + k % 50) for k in range(200)]
    texts = [f"{t[:90]} you {('Idiot', 'scum,')[k % 2]} {t[90:]}" if k % 5 == 0 else t for k, t in enumerate(texts)]
    texts += [" ".join(w.upper() + "!!" for w in prose(k, 40).split()) for k in range(200, 240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 200), int(k < 200 and k % 5 == 0)) for k in range(240) if k % 3], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good(docs, quality.good_labels(labels)).collect()}
    assert kept == {k for k in range(200) if k % 5}


def test_cut_never_parts_equal_weights():
    weights, good = np.array([0.0, 0.0, 0.0, 1.0]), np.array([False, True, False, True])
    assert quality.best_cut(weights, good) == 0.5


def test_kth_largest_narrows_down(spark, monkeypatch):
    monkeypatch.setattr(quality, "SORTED_ROWS", 20)
    keys = spark.range(5000).select(F.col("id").alias("row"), ((F.col("id") * 7919) % 997).cast("double").alias("key"))
    expected = sorted(((float(k * 7919 % 997), k) for k in range(5000)), reverse=True)
    for k in (1, 777, 5000):
        assert quality.kth_largest(keys, k) == expected[k - 1]
    assert quality.kth_largest(keys, 5001) is None


def test_mix_meets_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("row"), "id", F.when(F.col("id") % 3 != 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"),
        F.when(F.col("id") % 3 == 1, 2).otherwise(20).cast("long").alias("size"),
    )
    mixed = docs.join(mixing.fair_mix(docs), "row")
    rows = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("taken"), F.first("target").alias("target"), F.max("times").alias("most")).collect()
    # s1 stops at three times its 2,000 words; the rest is shared 2 to 3.
    assert {r.source: round(r.target) for r in rows} == {"s1": 6000, "s2": 14400, None: 21600}
    assert all(abs(r.taken - r.target) <= 40 and r.most <= 3 for r in rows)


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", None, "", "<p>ä\r\n\r\n</p>" * 300, "<p>a</p>"] + [f"<b>{prose(k, 50)}</b>" for k in range(80)]
    pages = spark.createDataFrame([(k, None if k == 5 else k, f"http://x.org/ {k}", h) for k, h in enumerate(html)], "row long, page_id long, uri string, payload string")
    index = warc.write_archives(warc.find_revisits(pages), str(tmp_path / "archives"))
    rows = {r.record_id.split(":")[-1]: r for r in warc.read_archives(index).collect()}
    assert len(rows) == len(html)
    for k, text in enumerate(html):
        row, payload = rows[str(k)], (text or "").encode()
        assert row.payload_bytes == len(payload) and row.payload_digest == warc.sha1_base32(payload)
        assert row.record_type == ("revisit" if k in (0, 2, 5) else "response")
        assert row.payload is None if k in (0, 2, 5) else bytes(row.payload) == payload
    assert rows["0"].refers_to == "urn:page:1:1" and rows["2"].refers_to == "urn:page:3:3"


def test_monotone_sequence():
    for values in ([0], [0, 0, 0, 5], np.sort(np.random.default_rng(1).integers(0, 10**7, 5000)).tolist(), [0] * 300 + [10**6]):
        coded = MonotoneSequence.encode(np.array(values))
        assert coded.take(np.arange(len(values))).tolist() == values


def test_model_counts_and_beats_single_words(spark, tmp_path):
    pick = ["the cat sat on the mat", "the dog sat on the rug", "a cat ran to the dog"]
    texts = [(k, k % 5 == 0, f"{pick[k % 3]} {pick[(k * k) % 3]}") for k in range(200)] + [(900, True, None), (901, True, "Unseen words")]
    docs = spark.createDataFrame(texts, "id long, held_out boolean, text string")
    model = ngram_model.train(docs.filter("NOT held_out"), str(tmp_path / "model"))
    rows = {r.id: r for r in ngram_model.score(docs, model).collect()}
    counts = Counter(w for _, held, t in texts if not held for w in [*t.split(), None])
    total = sum(counts.values())
    assert (model["tokens"], model["words"]) == (total, len(counts))
    for k, _, text in texts:
        tokens = [*re.findall(r"\S+", (text or "").lower()), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert rows[k].n_tokens == len(tokens) and rows[k].base_score == pytest.approx(base)
    held = [rows[k] for k, out, _ in texts[:200] if out]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


@pytest.mark.parametrize("stage", [
    lambda docs, spark: quality.keep_good(docs, spark.createDataFrame([(1, True), (9, False)], "id long, good boolean")),
    lambda docs, spark: contamination.drop_leaks(docs, spark.createDataFrame([(1, prose(4, 40))], "item_id long, item string")),
    lambda docs, spark: mixing.mix_documents(docs),
], ids=["quality", "leaks", "mix"])
def test_stages_keep_columns_and_accept_no_rows(spark, odd_docs, no_docs, stage):
    kept = stage(odd_docs, spark)
    assert kept.columns == odd_docs.columns and kept.count() > 0
    assert stage(no_docs, spark).count() == 0


def test_a_changed_word_does_not_hide_a_short_item(spark):
    item = "name the longest river that crosses two old deserts"
    words = item.split()
    texts = [" ".join([prose(k, 11 + k), *words[:k], "another", *words[k + 1:], prose(k + 20, 5)]) for k in range(9)]
    texts.append(" ".join(["another", *words[1:8], "another"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, item string")
    found = {r.row: r.followed for r in contamination.find_leaks(docs, items).collect()}
    assert found == {k: pytest.approx(8 / 9) for k in range(9)}


def test_sums_with_other_numbers_are_found(spark):
    item = "12 + 7 - 3 + 45 - 6 * 8 - 19 = 10"
    texts = ["so 31+8-4+20-5*7-22=1 it is", "12 7 3 45 6 8 19 10", "1 + 2 + 3 + 4 + 5 + 6 + 7 + 8", prose(1, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, item string")
    assert {r.row for r in contamination.find_leaks(docs, items).collect()} == {0}


#: Long texts made up for the test; none holds a real secret.
LONG = {
    "numbers": "1," * 500_000, "hex digits": "0123456789abcdef" * 62_500, "one sign": "a" * 1_000_000, "spaces": " " * 1_000_000,
    "notices": "licensed under the mit license. " * 30_000, "secrets": "password=made_up_1 user=someone " * 30_000,
}


@pytest.mark.parametrize("scan", [
    lambda docs, folder: license_scan.license_report(docs.sparkSession, folder),
    lambda docs, folder: contamination.find_leaks(docs, docs.sparkSession.createDataFrame(
        [(1, prose(1, 30)), (2, "1 + 2 + 3 = 6 and 7 * 8 = 56 in all")], "item_id long, item string")),
    lambda docs, folder: secrets.secret_report(docs.sparkSession, folder),
], ids=["licences", "leaks", "secrets"])
def test_a_megabyte_of_anything_is_read_in_seconds(spark, tmp_path, scan):
    docs = spark.createDataFrame(list(enumerate(LONG.values())), "row long, text string")
    docs.select(F.col("row").alias("doc_id"), "text").write.parquet(str(tmp_path / "documents.parquet"))
    began = time.monotonic()
    scan(docs, str(tmp_path)).collect()
    assert time.monotonic() - began < 60


def test_suppression_agrees_with_all_pairs():
    pick = random.Random(2)
    for _ in range(300):
        found = [(a := pick.randint(0, 30), a + pick.randint(1, 12), pick.randint(1, 3), k) for k in range(pick.randint(0, 25))]
        kept = []
        for one in sorted(found, key=lambda f: (-f[2], f[0] - f[1], f[0], f[3])):
            if not any(k[0] <= one[0] and one[1] <= k[1] for k in kept):
                kept.append(one)
        assert license_scan.suppress_contained(found) == sorted(kept)
