"""Rearranging texts so that a model learns to fill in the middle.

A text is cut at two boundaries of its tokens, and its middle moves behind what
surrounds it. The places of the cuts come from a learned index over all
boundaries of the texts at hand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.llm.rank_index import fit_rank_index
from countflow.llm.tables import read_table
from countflow.llm.words import TextSlice, text_slices
from countflow.session import ship_code

#: The marks before the prefix, the suffix and the middle. Texts that hold one stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Out of a hundred texts, those that stay plain, and of the others those that begin with their suffix.
PLAIN, SUFFIX_FIRST = 10, 20

SCHEMA = "id long, n long, form string, prefix_chars long, middle_chars long, output string"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def draws(key: Column, seed: int = 1) -> Column:
    """Four numbers from 0 to 2**32 - 1 that depend on a row's id and the seed alone. A null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def token_boundaries(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every token of the slice, its end, and the number of the first token of each row.

    A run of ASCII letters is a token, and so is every other code point.
    """
    begins = (part.data & 0xC0) != 0x80
    letter = _LETTER[part.data]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    edges = part.offsets[:-1][part.offsets[:-1] < len(begins)]
    begins[edges] = True
    boundaries = np.append(np.flatnonzero(begins), len(begins))
    return boundaries, np.searchsorted(boundaries, part.offsets)


def fill_in_middle(texts: DataFrame, seed: int = 1) -> DataFrame:
    """Rearrange every text of ``texts`` (``id`` and ``text``), by draws from its id.

    Returns ``id``, ``n`` (tokens), ``form``, ``prefix_chars`` and ``middle_chars`` (code points; null if
    plain) and ``output``. The form ``psm`` puts the suffix before the middle, ``spm`` puts it first
    of all, and ``plain`` leaves the text alone, as it does with empty texts and those that
    hold a mark. A null text is empty. Rows with equal ids get equal draws. Each row is
    handled by itself, so there is nothing to shuffle.
    """
    ship_code()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(2).flatten().to_numpy().reshape(-1, 4)
            for part in text_slices(batch.column(1)):
                rows = slice(part.first_row, part.first_row + part.rows)
                boundaries, first = token_boundaries(part)
                index, n, draw = fit_rank_index(boundaries), np.diff(first), numbers[rows]
                ranks = first[:-1, None] + np.sort(draw[:, :2] % (n[:, None] + 1), axis=1)
                cuts, data = index.places(ranks), part.data.tobytes()
                forms, sizes, outputs = [], [], []
                for begin, end, (a, b), (keep, order) in zip(
                    part.offsets[:-1].tolist(), part.offsets[1:].tolist(), cuts.tolist(), (draw[:, 2:] % 100).tolist()
                ):
                    text = data[begin:end].decode()
                    if not text or keep >= 100 - PLAIN or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                        forms.append("plain")
                        sizes.append((None, None))
                        outputs.append(text)
                        continue
                    before, middle, after = (data[x:y].decode() for x, y in ((begin, a), (a, b), (b, end)))
                    first_of_all = order < SUFFIX_FIRST
                    forms.append("spm" if first_of_all else "psm")
                    sizes.append((len(before), len(middle)))
                    outer = [PREFIX, before, SUFFIX, after]
                    outputs.append("".join([*(outer[2:] + outer[:2] if first_of_all else outer), MIDDLE, middle]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[rows], pa.array(n), pa.array(forms), pa.array([s[0] for s in sizes], pa.int64()),
                        pa.array([s[1] for s in sizes], pa.int64()), pa.array(outputs, pa.string()),
                    ],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return texts.select("id", "text", draws(F.col("id"), seed)).mapInArrow(cut, SCHEMA)


def restored_text(output: Column, form: Column) -> Column:
    """The text as it was, from its output and form alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    in_order = lambda *places: F.concat(*[F.get(parts, place) for place in places])
    return F.when(form == "psm", in_order(1, 3, 2)).when(form == "spm", in_order(2, 3, 1)).otherwise(output)


def middles_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged, with proof that nothing is lost.

    Columns: doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256
    (of the text rebuilt from the output).
    """
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return fill_in_middle(docs).select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
