"""The fill-in-middle transformation against its definition."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countflow.llm import fill_middle
from countflow.llm.rank_index import fit_rank_index

from tests.llm.conftest import prose


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2000), min_size=1, max_size=400), st.integers(1, 127))
def test_rank_index_is_exact(steps, error):
    places = np.cumsum(np.array(steps))
    index = fit_rank_index(places, error)
    assert (index.places(np.arange(len(places))) == places).all()
    assert np.abs(index.residual.astype(int)).max() <= error


def test_rank_index_has_few_lines():
    rng = np.random.default_rng(1)
    places = np.cumsum(rng.integers(1, 12, 1_000_000))
    index = fit_rank_index(places)
    assert len(index.first) < 1000
    assert (index.places(np.arange(len(places))) == places).all()


def rearranged(i: int | None, text: str | None) -> tuple:
    """By definition, one text at a time."""
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return i, len(tokens), "plain", None, None, sha(text), sha(text)
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    before, middle, after = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<P>{before}<S>{after}<M>{middle}" if form == "psm" else f"<S>{after}<P>{before}<M>{middle}"
    return i, len(tokens), form, len(before), len(middle), sha(output), sha(text)


def test_middles_last(spark, odd_rows, tmp_path):
    texts = [(r[0], r[1]) for r in odd_rows]
    made_up = ["a<P>b", "<S", "S>", "<", "x<M", "é1ß é", "\U0001f6b2 bike\n", "a" * 300_000, "1,2" * 100_000, "a" * 999 + " " + "b" * 999]
    texts += [(100 + k, text) for k, text in enumerate(made_up * 6)] + [(500 + k, prose(k, 40)) for k in range(60)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted((tuple(r) for r in fill_middle.middles_last(spark, str(tmp_path)).collect()), key=str)
    assert found == sorted((rearranged(*t) for t in texts), key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_no_texts(spark, no_docs):
    assert fill_middle.fill_in_middle(no_docs.selectExpr("doc_id AS id", "text")).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_seed_changes_the_cuts(spark, seed):
    texts = spark.createDataFrame([(k, prose(k, 50)) for k in range(20)], "id long, text string")
    cuts = {r.id: r.prefix_chars for r in fill_middle.fill_in_middle(texts, seed).collect()}
    again = {r.id: r.prefix_chars for r in fill_middle.fill_in_middle(texts.repartition(7), seed).collect()}
    assert cuts == again
    assert cuts != {r.id: r.prefix_chars for r in fill_middle.fill_in_middle(texts, seed + 1).collect()}
