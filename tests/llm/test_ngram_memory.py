"""Memory of the language model's passes over text."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from countflow.llm.ngram_model import token_stream


def test_long_columns_are_read_in_small_slices():
    column = pa.array([" ".join(f"w{k * j % 9973}" for j in range(2000)) for k in range(1, 1500)])
    tracemalloc.start()
    try:
        assert sum(len(tokens) for _, tokens, _ in token_stream(column)) == 1499 * 2001
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()
