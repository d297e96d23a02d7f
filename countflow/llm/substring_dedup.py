"""Removal of long byte strings that occur more than once in a corpus.

Every string of the given length picks an anchor by its content alone: its
short substring with the smallest hash. Equal strings thus pick equal anchors,
and only the surroundings of anchors that occur twice can repeat. These go,
anchor by anchor, to tasks that build suffix arrays over them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.llm.suffix_array import repeats_before, suffix_array
from countflow.llm.tables import join_to_groups, read_table, stored
from countflow.llm.words import TextSlice, byte_sums, mix, numbers, rolling_hashes, span_hashes, text_slices
from countflow.session import ship_code

#: Bytes of an anchor.
ANCHOR = 64
#: Bytes that one suffix array covers; whole anchors are added until it is full.
ARRAY_BYTES = 4 << 20
#: Stands between two surroundings. UTF-8 text never holds this byte.
PARTING = b"\xff"

_U = np.uint64


def window_anchors(part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of ``length`` bytes that share an anchor.

    Returns the row of each run, its first and last window (start bytes, within
    the slice) and the hash of the anchor. Windows never cross rows.
    """
    none = np.zeros(0, np.int64)
    places, span = len(part.data) - ANCHOR + 1, length - ANCHOR + 1
    if places < span:
        return none, none, none, none.view(_U)
    at = np.arange(places)
    hashes = rolling_hashes(part.data, ANCHOR)
    # Smallest hash first, leftmost on a tie: the place goes into the lower half.
    keys = (hashes & _U(0xFFFFFFFF00000000)) | at.astype(_U)
    padded = np.concatenate([keys, np.full(-places % span, np.iinfo(_U).max, _U)]).reshape(-1, span)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = places - span + 1
    anchor = (np.minimum(behind[:windows], ahead[span - 1 : span - 1 + windows]) & _U(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(part.rows), np.diff(part.offsets))[:windows]
    inside = np.flatnonzero(at[:windows] + length <= part.offsets[1:][row])
    if not len(inside):
        return none, none, none, none.view(_U)
    anchor, row = anchor[inside], row[inside]
    begins = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    ends = np.append(begins[1:], len(inside)) - 1
    return row[begins], inside[begins], inside[ends], mix(hashes[anchor[begins]])


def repeated_windows(contents: list[bytes], length: int) -> list[list[dict]]:
    """For each content, the ranges of windows that also start elsewhere in ``contents``."""
    data = np.frombuffer(PARTING.join(contents), np.uint8)
    before = repeats_before(data, suffix_array(data), length)
    repeated = before >= 0
    repeated[before[repeated]] = True
    found, start = [], 0
    for content in contents:
        marks = repeated[start : start + len(content) - length + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]])))
        found.append([{"first": a, "last": b - 1} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
        start += len(content) + 1
    return found


RANGES = "array<struct<first:long,last:long>>"


def search_arrays(contents: DataFrame, length: int) -> DataFrame:
    """Find repeated windows among ``contents`` (``anchor``, ``print``, ``content``) by suffix arrays, whole anchors at a time."""
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(rows: pa.Table) -> pa.RecordBatch:
            ranges = repeated_windows(rows["content"].to_pylist(), length)
            keys = [rows[name].combine_chunks() for name in ("anchor", "print")]
            return pa.RecordBatch.from_arrays([*keys, pa.array(ranges, kind)], names=["anchor", "print", "ranges"])

        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.nbytes < ARRAY_BYTES:
                continue
            # The last anchor may go on in the next batch.
            anchor = held["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield search(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield search(held)

    dealt = contents.select("anchor", "print", "content").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(sort, f"anchor long, print long, ranges {RANGES}")


def count_windows(contents: DataFrame, length: int) -> DataFrame:
    """Find the same as ``search_arrays`` by counting the hashes of all windows, for anchors that no single task could hold."""
    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, print_, content in zip(*[batch.column(k) for k in range(3)]):
                windows = mix(rolling_hashes(np.frombuffer(content.as_py(), np.uint8), length))
                at = np.arange(len(windows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), key.as_py())) for key in (anchor, print_)] + [pa.array(at), numbers(windows)],
                    names=["anchor", "print", "at", "hash"],
                )

    windows = stored(
        contents.select("anchor", "print", "content").mapInArrow(hashes, "anchor long, print long, at long, hash long"), "repeat-windows"
    )
    twice = stored(windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "repeat-hashes")
    one = F.struct(F.col("at").alias("first"), F.col("at").alias("last"))
    return join_to_groups(windows, twice, ["hash"], "n").groupBy("anchor", "print").agg(F.collect_list(one).alias("ranges"))


def find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Find the bytes covered by a string of ``length`` bytes that also starts elsewhere.

    ``texts`` has ``row`` (unique) and ``text``, in a stored table. Returns ``row`` and
    ``repeats``, an array of ``first`` and ``last`` window starts in bytes, for rows that
    have any. Null texts and those shorter than ``length`` have none.

    Hashes tell which surroundings of an anchor are equal. These repeat as a whole,
    and no byte of them has to be looked at. Where an anchor has different surroundings,
    one of each kind is copied out of its text and compared with the others.
    """
    ship_code()

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for part in text_slices(batch.column(1)):
                row, first, last, anchor = window_anchors(part, length)
                prints = mix(span_hashes(byte_sums(part.data), first, last + length) + (last - first).astype(_U))
                begin = part.offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows[part.first_row + row]), pa.array(first - begin), pa.array((last - first).astype(np.int32)),
                        numbers(anchor), numbers(prints),
                    ],
                    names=["row", "first", "more", "anchor", "print"],
                )

    found = stored(
        texts.select("row", "text").mapInArrow(anchors, "row long, first long, more int, anchor long, print long"), "repeat-anchors"
    )
    kinds = stored(
        found.groupBy("anchor", "print")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "first", "more")).alias("place")),
        "repeat-surroundings",
    )
    several = stored(
        kinds.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("kinds"), F.sum(F.col("place.more") + length).alias("bytes")).filter("kinds > 1"),
        "repeat-several",
    )
    places = join_to_groups(kinds, several, ["anchor"], "kinds").groupBy("place.row").agg(
        F.collect_list(F.struct("place.first", "place.more", "anchor", "print", (F.col("bytes") > ARRAY_BYTES).alias("large"))).alias("places")
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, spots in zip(batch.column(0), batch.column(1)):
                content = text.as_py().encode()
                first, more, anchor, print_, large = spots.values.flatten()
                pieces = [content[a : a + more + length] for a, more in zip(first.to_pylist(), more.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [anchor, print_, large, pa.array(pieces, pa.binary())], names=["anchor", "print", "large", "content"]
                )

    contents = stored(
        texts.join(places, "row").select("text", "places").mapInArrow(cut, "anchor long, print long, large boolean, content binary"),
        "repeat-contents",
    )
    ranges = search_arrays(contents.filter("NOT large"), length)
    if not contents.filter("large").isEmpty():
        ranges = ranges.unionByName(count_windows(contents.filter("large"), length))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("place.more").cast("long").alias("last")))
    repeated = stored(
        kinds.filter("copies > 1").select("anchor", "print", "copies", whole.alias("ranges")).unionByName(
            ranges.filter("size(ranges) > 0").join(kinds.filter("copies = 1").select("anchor", "print", "copies"), ["anchor", "print"])
            .select("anchor", "print", "copies", "ranges")
        ),
        "repeat-ranges",
    )
    return (
        join_to_groups(found, repeated, ["anchor", "print"], "copies")
        .select("row", F.explode(F.transform("ranges", lambda r: F.struct(
            (F.col("first") + r["first"]).alias("first"), (F.col("first") + r["last"]).alias("last")))).alias("repeat"))
        .groupBy("row").agg(F.array_sort(F.collect_list("repeat")).alias("repeats"))
    )


def cut_repeats(texts: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers, all occurrences alike.

    ``texts`` has ``row`` (unique), ``id`` and ``text``, in a stored table. Returns ``row``, ``id``,
    ``n_bytes``, ``removed`` (spans of ``start`` and ``end`` bytes, apart from each other) and
    ``kept``, the remaining bytes. A cut can fall inside a character, so these are
    binary. A null text is empty. Repeats are judged on the texts as they came.
    """
    repeats = find_repeats(texts, length)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(2), batch.column(3)):
                content = (text.as_py() or "").encode()
                spans: list[dict] = []
                for repeat in found.as_py() or []:
                    if spans and repeat["first"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], repeat["last"] + length)
                    else:
                        spans.append({"start": repeat["first"], "end": repeat["last"] + length})
                edges = [0, *[edge for span in spans for edge in (span["start"], span["end"])], len(content)]
                sizes.append(len(content))
                removed.append(spans)
                kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                names=["row", "id", "n_bytes", "removed", "kept"],
            )

    return texts.select("row", "id", "text").join(repeats, "row", "left").mapInArrow(
        cut, "row long, id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    docs = read_table(spark, folder, "documents")
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), "text"), "repeat-texts")
    return cut_repeats(texts).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2(F.col("kept"), 256).alias("kept_sha256"),
    )
