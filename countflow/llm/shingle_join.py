"""Similarity join of word shingle sets by T-occurrence search.

Two sets with Jaccard similarity t share a known least number of shingles. The
search counts how often a document occurs in the inverted lists of another's
shingles. DivideSkip keeps this cheap: short lists are merged, and long lists
are only probed for the documents that the merge turned up.

The search runs inside groups of documents that may be linked at all. Those
groups come from a pigeonhole argument, so no link is lost. Large ones are split
further by the rarest shingles of each document, one of which linked documents
must share; passages that much of a corpus quotes do not count there.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countflow.llm.components import connected_components
from countflow.llm.tables import copied_if_small, numbered, read_table, rows_listed, stored
from countflow.llm.words import TextSlice, lower_ascii, mix, numbers, text_slices, word_hashes, word_spans
from countflow.session import ship_code

#: Documents searched together in one task; larger groups are split into pairs of blocks.
BLOCK_DOCS = 4000
#: Bits of a shingle's hash that name the bucket it is counted in, to tell rare shingles from common ones.
COUNT_BITS = 20

_U = np.uint64


def shingle_sets(part: TextSlice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, sorted, end to end, and where each row begins.

    A text with fewer words than a shingle has its whole sequence as the only
    shingle. A text without words has an empty set.
    """
    data = lower_ascii(part.data)
    starts, ends, first = word_spans(part)
    hashes = np.concatenate([word_hashes(data, starts, ends), np.zeros(words, _U)])
    rolled = np.full(len(starts), 1, _U)
    short = np.zeros(part.rows, _U)
    for k in range(words):
        rolled = mix(rolled * _U(3) + hashes[k : k + len(starts)])
        whole = np.flatnonzero(np.diff(first) == k + 1)
        if k + 1 < words:
            short[whole] = rolled[first[whole]] ^ _U(k + 1)
    sets = [
        np.unique(rolled[a : b - words + 1]) if b - a >= words else short[row : row + 1] if b > a else rolled[:0]
        for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()))
    ]
    return np.concatenate([rolled[:0], *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


class SizeClasses:
    """Ranges of set sizes, and how finely sets are cut to find those with few differences.

    A set is only ever linked with sets of its own or a neighbouring class. If
    the smaller one is in class ``c``, the two differ in at most ``differences[c]``
    shingles. Cut into more segments than that, some segments are alike. ``spare``
    segments on top allow for those with fewer than ``least`` shingles, which many
    unrelated texts share: a set with no more than ``spare`` of them leaves them out.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.least = 3 if percent >= 90 else 2
        bounds = [1, 2]
        while bounds[-1] < largest:
            bounds.append(max(bounds[-1] + 1, (bounds[-1] - 1) * 100 // percent + 1))
        self.bounds = np.array(bounds)
        top = self.bounds[1:] - 1
        self.differences = top * (100 - percent) // percent
        self.spare = np.array([self._spare(int(n), int(d)) for n, d in zip(top, self.differences)])

    def _spare(self, size: int, differences: int) -> int:
        spare = 0
        for _ in range(8 * (differences > 0)):
            cuts = differences + 1 + spare
            rate = size / cuts
            expected = cuts * sum(math.exp(-rate) * rate**k / math.factorial(k) for k in range(self.least))
            spare = min(differences, math.ceil(expected + 2 * math.sqrt(expected)))
        return spare

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and signature of the segments of every set, in its own class and the one below."""
        sizes, found = np.diff(offsets), []
        for below in (0, 1):
            kind = np.searchsorted(self.bounds, sizes, "right") - 1 - below
            rows = np.flatnonzero((sizes > 0) & (kind >= 0))
            if not len(rows):
                continue
            cuts = (self.differences + 1 + self.spare)[kind[rows]]
            base = np.concatenate([[0], np.cumsum(cuts)])
            inside = np.repeat(np.isin(np.arange(len(sizes)), rows), sizes)
            of = np.repeat(np.arange(len(rows)), sizes[rows])
            member = hashes[inside]
            segment = base[of] + ((member >> _U(32)) * cuts[of].astype(_U) >> _U(32)).astype(np.int64)
            runs = np.flatnonzero(np.diff(segment, prepend=-1))
            count, total = np.bincount(segment, minlength=base[-1]), np.zeros(base[-1], _U)
            total[segment[runs]] = np.add.reduceat(mix(member), runs)
            owner = np.repeat(np.arange(len(rows)), cuts)
            small = count < self.least
            many = np.bincount(owner, weights=small) > self.spare[kind[rows]]
            told = ~small | many[owner]
            place = (np.arange(base[-1]) - base[owner] + kind[rows][owner] * (1 << 40)).astype(_U)
            found.append((rows[owner[told]], mix(total + mix(place))[told]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, _U)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def set_prints(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint for each whole set."""
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(hashes ^ _U(0xA5A5A5A5)), dtype=_U)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(_U))


def search_links(offsets: np.ndarray, shingles: np.ndarray, percent: int, block: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the documents of a group, found by DivideSkip.

    Document ``i`` holds ``shingles[offsets[i]:offsets[i + 1]]``. Of the links inside a
    component, only enough to connect it are returned; candidates that are
    connected already are not checked again. With ``block``, only pairs from
    different blocks are looked at.
    """
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    _, token = np.unique(shingles, return_inverse=True)
    n = len(sizes)
    # Inverted lists end to end: shingle by shingle, documents by size.
    postings = np.sort(token.astype(np.int64) * n + rank[np.repeat(np.arange(n), sizes)])
    ranked = sizes[order]
    side = None if block is None else block[order]
    component = np.arange(n)
    links = []
    for i in range(n):
        size = int(ranked[i])
        smallest = -(-percent * size // 100)
        begin = int(np.searchsorted(ranked, smallest))
        if begin >= i:
            continue
        own = token[offsets[order[i]] : offsets[order[i] + 1]].astype(np.int64) * n
        # Each list counts from the first document large enough to the one before this.
        start, stop = np.searchsorted(postings, own + begin), np.searchsorted(postings, own + i)
        length = stop - start
        needed = -(-percent * (size + smallest) // (100 + percent))
        if np.count_nonzero(length) < needed:
            continue
        by_length = np.argsort(length, kind="stable")
        short, long = by_length[: size - needed + 1], by_length[size - needed + 1 :]
        merged = [postings[start[k] : stop[k]] - own[k] for k in short.tolist() if length[k]]
        if not merged:
            continue
        candidates, counts = np.unique(np.concatenate(merged), return_counts=True)
        if side is not None:
            other = side[candidates] != side[i]
            candidates, counts = candidates[other], counts[other]
        best = np.argsort(-counts, kind="stable")
        candidates, counts, width = candidates[best], counts[best], 8
        while len(candidates):
            fresh = component[candidates] != component[i]
            candidates, counts = candidates[fresh], counts[fresh]
            some, shared = candidates[:width], counts[:width].copy()
            least = -(-percent * (size + ranked[some]) // (100 + percent))
            # Probe the long lists, and give a candidate up once it cannot reach its overlap.
            for at in range(0, len(long), 32):
                if not len(some):
                    break
                lists = own[long[at : at + 32]]
                keys = lists[:, None] + some[None, :]
                place = np.minimum(np.searchsorted(postings, keys), len(postings) - 1)
                shared += (postings[place] == keys).sum(axis=0)
                alive = shared + (len(long) - at - len(lists)) >= least
                some, shared, least = some[alive], shared[alive], least[alive]
            for j in some[shared >= least].tolist():
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    links.append((int(order[i]), int(order[j])))
            candidates, counts, width = candidates[width:], counts[width:], width * 2
    return links


def tied_segments(key: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    """Segments and the sets that hold them, with repeats inside the batch resolved.

    Sets of a batch that share a segment are tied to one of them, and only that one
    is sent on. A segment found in much of the corpus thus reaches the task that
    owns it once per batch, not once per document.
    """
    order = np.argsort(key, kind="stable")
    key, node = key[order], node[order]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    head = np.repeat(node[heads], np.diff(np.append(heads, len(key))))
    tied = np.unique(np.stack([node[node != head], head[node != head]]), axis=1)
    # A tie travels as a segment that only its two sets share.
    knot = mix(tied[0] * _U(3) + tied[1])
    return pa.RecordBatch.from_arrays(
        [numbers(np.concatenate([key[heads], knot, knot])), numbers(np.concatenate([node[heads], tied[0], tied[1]]))],
        names=["segment", "node"],
    )


def segment_links(segments: DataFrame) -> DataFrame:
    """Tie all nodes that share a segment to the first of them: ``a`` and ``b``."""
    first = F.first("node").over(Window.partitionBy("segment").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return segments.select("node", first.alias("first")).filter("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))


def candidate_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of set fingerprints that share a segment, enough to connect all that do."""
    classes = SizeClasses(percent)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, prints = [np.zeros(0, _U)], [np.zeros(0, _U)]
            for part in text_slices(batch.column(0)):
                hashes, offsets = shingle_sets(part, words)
                rows, signatures = classes.signatures(hashes, offsets)
                keys.append(signatures)
                prints.append(set_prints(hashes, offsets)[rows])
            yield tied_segments(np.concatenate(keys), np.concatenate(prints))

    return segment_links(texts.select("text").mapInArrow(cut, "segment long, node long"))


def rarest_shingles(hashes: np.ndarray, offsets: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the shingles of each set of which a linked set must hold one.

    In any fixed order of all shingles, two linked sets have one in common among
    the first of each: as many as a set may lack, and one more. The order here is
    by ``counts``, so that these are shingles which few documents have.
    """
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, counts[hashes >> _U(64 - COUNT_BITS)], row))
    first = np.arange(len(hashes)) - np.repeat(offsets[:-1], sizes) <= np.repeat(sizes - -(-percent * sizes // 100), sizes)
    return row[first], hashes[order][first]


def column_sets(texts: pa.Array | pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of a whole column, as ``shingle_sets`` returns them."""
    hashes, sizes = [np.zeros(0, _U)], [np.zeros(1, np.int64)]
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for part in text_slices(chunk):
            found, offsets = shingle_sets(part, words)
            hashes.append(found)
            sizes.append(np.diff(offsets))
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def rare_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of nodes of one component that share one of their rarest shingles, enough to connect all that do.

    ``texts`` has ``node``, ``component`` and ``text``. All shingles are counted, in a
    table of fixed size. Shingles that share a bucket only make the order less sharp.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            total += np.bincount((column_sets(batch.column(0), words)[0] >> _U(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(total[bucket])], names=["bucket", "n"])

    table = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, rare = rarest_shingles(*column_sets(batch.column(2), words), counts, percent)
            node, component = (batch.column(k).to_numpy().view(_U)[rows] for k in (0, 1))
            yield tied_segments(mix(rare + mix(component)), node)

    return segment_links(texts.select("node", "component", "text").mapInArrow(cut, "segment long, node long"))


def grouped_texts(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Groups of sets that may be linked (``node``, ``component``), and one ``text`` of each ``node``."""
    groups = stored(connected_components(candidate_links(texts, words, percent)), "shingle-groups")
    one_text = sets.join(copied_if_small(groups), "node").groupBy("node", "component").agg(F.min("row").alias("row"))
    chosen = stored(one_text, "shingle-members")
    # Texts that resemble no other are left out before any text is moved.
    whole = stored(rows_listed(texts, chosen).join(copied_if_small(chosen), "row").select("node", "component", "text"), "shingle-candidates")
    large = groups.groupBy("component").count().filter(F.col("count") > BLOCK_DOCS).select("component")
    if large.isEmpty():
        return groups, whole.select("node", "text")
    large = copied_if_small(large)
    split = connected_components(rare_links(whole.join(large, "component", "left_semi"), words, percent))
    return groups.join(large, "component", "left_anti").select("node", "component").unionByName(split), whole.select("node", "text")


def similar_sets(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different shingle sets of at least the given similarity: ``a`` and ``b``.

    ``sets`` has the ``row`` and ``node`` (set fingerprint) of each text.
    """
    groups, whole = grouped_texts(texts, sets, words, percent)
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Every pair of blocks meets once; a group of one block is a task's piece by itself.
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.least("block", o) * F.col("blocks") + F.greatest("block", o)
    )
    dealt = whole.join(copied_if_small(stored(members, "shingle-blocks")), "node").withColumn("pair", F.explode(others))
    dealt = dealt.select("component", "pair", "node", "block", "text")
    dealt = dealt.repartition("component", "pair").sortWithinPartitions("component", "pair")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            nodes, block = rows["node"].to_numpy(), rows["block"].to_numpy()
            hashes, offsets = column_sets(rows["text"], words)
            found = search_links(offsets, hashes, percent, block if block.min() != block.max() else None)
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(nodes[pairs[:, 0]]), pa.array(nodes[pairs[:, 1]])], names=["a", "b"])

        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = np.stack([held["component"].to_numpy(), held["pair"].to_numpy()])
            ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            begin = 0
            for end in ends.tolist():
                if end - begin > 1:
                    yield links(held.slice(begin, end - begin))
                begin = end
            held = held.slice(begin)
        if held is not None and held.num_rows > 1:
            yield links(held)

    return dealt.mapInArrow(search, "a long, b long")


def shingle_groups(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Group the texts that are linked, directly or through others.

    ``texts`` has ``row`` (unique), ``id`` and ``text``, in a stored table. Two texts are
    linked when their sets of distinct shingles of ``words`` words overlap in at
    least ``percent`` of all their shingles. Texts without words are linked with
    nothing. Returns ``row``, ``id``, ``n_shingles``, ``group_id`` (the smallest id of the
    group) and ``group_row`` (the row that has it; of rows that share the id, the
    first). Null ids come last.
    """
    ship_code()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                hashes, offsets = shingle_sets(part, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(part.first_row, part.rows) for k in (0, 1)]
                    + [pa.array(np.diff(offsets)), numbers(set_prints(hashes, offsets))],
                    names=["row", "id", "n_shingles", "node"],
                )

    sets = stored(texts.select("row", "id", "text").mapInArrow(measure, "row long, id long, n_shingles long, node long"), "shingle-sets")
    filled = sets.filter("n_shingles > 0")
    linked = stored(connected_components(similar_sets(texts, filled, words, percent)), "shingle-components")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first")
    nodes = filled.groupBy("node").agg(first).join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = nodes.groupBy("component").agg(F.min("first").alias("head"))
    of_node = nodes.join(heads, "component").select("node", F.col("head.id").alias("group_id"), F.col("head.row").alias("group_row"))
    empty = F.col("n_shingles") == 0
    return sets.join(of_node, "node", "left").select(
        "row", "id", "n_shingles", F.when(empty, F.col("id")).otherwise(F.col("group_id")).alias("group_id"),
        F.when(empty, F.col("row")).otherwise(F.col("group_row")).alias("group_row"),
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each group of similar texts, with all columns of ``docs``."""
    rows = numbered(docs, "near-copies")
    texts = rows.select("row", F.col("doc")[id_column].cast("long").alias("id"), F.col("doc")[text_column].alias("text"))
    dropped = shingle_groups(texts, words, percent).filter("row <> group_row").select("row")
    return rows_listed(rows, dropped, stay=False).select("doc.*")


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to.

    Texts are linked when 90 % of their three-word shingles are the same.
    Columns: doc_id, n_shingles, component_id (smallest doc_id of the group).
    """
    docs = read_table(spark, folder, "documents")
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), "text"), "shingle-texts")
    return shingle_groups(texts, 3, 90).select(F.col("id").alias("doc_id"), "n_shingles", F.col("group_id").alias("component_id"))
