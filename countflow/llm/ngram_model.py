"""Language-model scores from a trie of word pairs in memory-mapped levels.

The first level holds the words: hashes in order, counts, and monotone pointers
in Elias-Fano code. They lead to the second level: the words seen after each
word, in order, with quantised probabilities. Both are cut into parts by ranges
of the hash, so that a model of any size is built and read part by part.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.llm.elias_fano import MonotoneSequence
from countflow.llm.tables import new_folder, read_table, stored
from countflow.llm.words import lower_ascii, numbers, text_slices, word_hashes, word_spans
from countflow.session import ship_code

#: Different words in one part of the model.
PART_WORDS = 100_000
#: Added to the count of every single word, known or not.
ADDED = 0.1
#: Steps of the quantised probabilities in one power of ten.
STEPS = 25
#: Bytes of text scored at once.
SLICE = 2 << 20

_U = np.uint64
#: Stands for the end of a text, and before its first word.
END = _U(0x5851F42D4C957F2D)


def token_stream(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words of each text, then one end each: first row, tokens, and where each row begins."""
    for part in text_slices(column, SLICE):
        data = lower_ascii(part.data)
        starts, ends, first = word_spans(part)
        tokens = np.insert(word_hashes(data, starts, ends), first[1:], END)
        yield part.first_row, tokens, first + np.arange(len(first))


def added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key; the keys come out in order."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    return key[heads], np.add.reduceat(count, heads) if len(heads) else count


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays end to end into a new file and return its name, sizes and types included."""
    filesystem, base = pa.fs.FileSystem.from_uri(folder)
    filesystem.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(f"{base}/{name}") as out:
        for array in arrays.values():
            out.write(array.tobytes() + bytes(-array.nbytes % 8))
    return f"{folder}/{name}|" + ",".join(f"{key}:{array.dtype.str}:{len(array)}" for key, array in arrays.items())


def map_arrays(entry: str) -> dict[str, np.ndarray]:
    """Memory-map the arrays of ``write_arrays``. A remote file is copied to a nameless local one first."""
    uri, _, layout = entry.partition("|")
    filesystem, path = pa.fs.FileSystem.from_uri(uri)
    if isinstance(filesystem, pa.fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as local, filesystem.open_input_stream(path) as source:
            while block := source.read(8 << 20):
                local.write(block)
            local.flush()
            data = np.memmap(local, np.uint8, "r")
    arrays, at = {}, 0
    for key, kind, length in (item.split(":") for item in layout.split(",")):
        size = int(length) * np.dtype(kind).itemsize
        arrays[key] = data[at : at + size].view(kind)
        at += size + -size % 8
    return arrays


class Vocabulary:
    """The words of the model by number, in order of their hashes."""

    def __init__(self, parts: list[str], sizes: list[int]):
        self.parts, self.begin = [map_arrays(p) for p in parts], np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and count of each word; ``hashes`` are in order."""
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        cuts = np.searchsorted(part_of(hashes, len(self.parts)), np.arange(len(self.parts) + 1))
        for k, part in enumerate(self.parts):
            wanted = hashes[cuts[k] : cuts[k + 1]]
            if len(wanted) and len(part["word"]):
                place = np.minimum(np.searchsorted(part["word"], wanted), len(part["word"]) - 1)
                known = part["word"][place] == wanted
                number[cuts[k] : cuts[k + 1]] = np.where(known, place + self.begin[k], -1)
                count[cuts[k] : cuts[k + 1]] = np.where(known, part["count"][place], 0)
        return number, count


def by_part(rows: DataFrame, columns: list[str], schema: str, build: Callable[[int, pa.Table], pa.RecordBatch]) -> DataFrame:
    """Gather the rows of each ``part`` in one task and build something from them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            parts = table["part"].to_numpy()
            edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
            for a, b in zip(edges, edges[1:]):
                if held and held[0]["part"][0].as_py() != parts[a]:
                    yield build(held[0]["part"][0].as_py(), pa.concat_tables(held))
                    held = []
                held.append(table.slice(a, b - a))
        if held:
            yield build(held[0]["part"][0].as_py(), pa.concat_tables(held))

    return rows.repartition("part").sortWithinPartitions("part").select("part", *columns).mapInArrow(run, schema)


def train(texts: DataFrame, folder: str) -> dict:
    """Count the words and word pairs of ``text`` and write the trie below ``folder``.

    Counts cover all texts. Each task adds up its own first; pairs travel as
    packed arrays, one per part and batch. Returns what scoring needs: the
    files of both levels, ``tokens`` and ``words`` (all, and different ones; ends included).
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tokens, return_counts=True) for _, tokens, _ in token_stream(batch.column(0))]
            words, counts = added_up([np.zeros(0, _U), *(f[0] for f in found)], [np.zeros(0, np.int64), *(f[1] for f in found)])
            yield pa.RecordBatch.from_arrays([numbers(words), pa.array(counts)], names=["word", "n"])

    counted = stored(
        texts.select("text").mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "model-words"
    )
    totals = counted.agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).first()
    parts = -(-max(1, totals["words"]) // PART_WORDS)

    def write_words(part: int, rows: pa.Table) -> pa.RecordBatch:
        words, counts = added_up([rows["word"].to_numpy().view(_U)], [rows["n"].to_numpy()])
        return pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([write_arrays(folder, {"word": words, "count": counts})]), pa.array([len(words)])],
            names=["part", "file", "size"],
        )

    part = F.shiftrightunsigned(F.shiftrightunsigned("word", 32) * parts, 32).alias("part")
    level = stored(by_part(counted.select(part, "word", "n"), ["word", "n"], "part long, file string, size long", write_words), "model-level")
    empty = {"word": np.zeros(0, _U), "count": np.zeros(0, np.int64)}
    found = {row["part"]: row for row in level.collect()}
    files = [found[k]["file"] if k in found else write_arrays(folder, empty) for k in range(parts)]
    sizes = [found[k]["size"] if k in found else 0 for k in range(parts)]
    begin = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(files, sizes)
        for batch in batches:
            keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, tokens, _ in token_stream(batch.column(0)):
                words, place = np.unique(tokens, return_inverse=True)
                number = vocabulary.find(words)[0][place]
                # The end of a text stands before the next one, and the last end before the first.
                key, count = np.unique(np.roll(number, 1) << 32 | number, return_counts=True)
                keys.append(key)
                counts.append(count)
            key, count = added_up(keys, counts)
            cuts = np.searchsorted(key >> 32, begin)
            pack = lambda array: [array[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
            before = (key >> 32).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.flatnonzero(np.diff(cuts))), pa.array(pack(before), pa.binary()),
                    pa.array(pack((key & 0xFFFFFFFF).astype(np.uint32)), pa.binary()), pa.array(pack(count.astype(np.uint32)), pa.binary()),
                ],
                names=["part", "before", "word", "n"],
            )

    def write_pairs(part: int, rows: pa.Table) -> pa.RecordBatch:
        read = lambda name: np.frombuffer(b"".join(rows[name].to_pylist()), np.uint32).astype(np.int64)
        key, count = added_up([read("before") << 32 | read("word")], [read("n")])
        before, word = (key >> 32) - begin[part], key & 0xFFFFFFFF
        pointers = np.searchsorted(before, np.arange(sizes[part] + 1))
        own = map_arrays(files[part])["count"]
        single = word_counts(word, files, begin)
        share = (single + ADDED) / (totals["tokens"] + ADDED * (totals["words"] + 1))
        # How many pairs came once rather than twice tells how much of a count is chance.
        once, twice = np.count_nonzero(count == 1), np.count_nonzero(count == 2)
        discount = (once + 1) / (once + 2 * twice + 1.5)
        seen = (count - discount + discount * np.diff(pointers)[before] * share) / own[before]
        code = np.clip(np.rint(-np.log10(seen) * STEPS), 0, 255).astype(np.uint8)
        coded = MonotoneSequence.encode(pointers)
        arrays = {
            "low": coded.low, "upper": coded.upper, "ones": coded.ones, "shift": np.array([coded.shift]),
            "next": word.astype(np.uint32), "code": code, "discount": np.array([discount]),
        }
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([write_arrays(folder, arrays)])], names=["part", "file"])

    pairs = texts.select("text").mapInArrow(count_pairs, "part long, before binary, word binary, n binary")
    second = stored(by_part(pairs, ["before", "word", "n"], "part long, file string", write_pairs), "model-pairs")
    return {
        "files": files, "sizes": sizes, "pairs": {row["part"]: row["file"] for row in second.collect()},
        "tokens": totals["tokens"] or 0, "words": totals["words"],
    }


def word_counts(word: np.ndarray, files: list[str], begin: np.ndarray) -> np.ndarray:
    """Counts of words given by number, read part by part."""
    order = np.argsort(word, kind="stable")
    cuts, counts = np.searchsorted(word[order], begin), np.zeros(len(word), np.int64)
    for k, file in enumerate(files):
        here = order[cuts[k] : cuts[k + 1]]
        if len(here):
            counts[here] = map_arrays(file)["count"][word[here] - begin[k]]
    return counts


class PairLevel:
    """The words that follow each word, and their probabilities."""

    def __init__(self, files: dict[int, str], begin: np.ndarray):
        self.begin, self.parts = begin, {part: map_arrays(file) for part, file in files.items()}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each pair (0 if never seen), and the count its first word leaves to pairs never seen.

        ``keys`` hold the numbers of both words and are in order.
        """
        found, left = np.zeros(len(keys)), np.zeros(len(keys))
        cuts = np.searchsorted(keys >> 32, self.begin)
        for part, level in self.parts.items():
            own = slice(cuts[part], cuts[part + 1])
            if own.start == own.stop:
                continue
            before, word = (keys[own] >> 32) - self.begin[part], keys[own] & 0xFFFFFFFF
            pointers = MonotoneSequence(level["low"], level["upper"], level["ones"], int(level["shift"][0]))
            distinct, place = np.unique(before, return_inverse=True)
            low, stop = pointers.take(distinct)[place], pointers.take(distinct + 1)[place]
            left[own] = (stop - low) * level["discount"][0]
            # Search for the word among the successors of its own context only.
            high, open_ = stop.copy(), np.flatnonzero(low < stop)
            while len(open_):
                middle = (low[open_] + high[open_]) >> 1
                less = level["next"][middle] < word[open_]
                low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
                open_ = open_[low[open_] < high[open_]]
            hit = np.flatnonzero(low < stop)
            hit = hit[level["next"][low[hit]] == word[hit]]
            found[np.arange(own.start, own.stop)[hit]] = level["code"][low[hit]] / -STEPS - 1e-9
        return found, left


def score(texts: DataFrame, model: dict) -> DataFrame:
    """Score every text under the model.

    ``texts`` has ``id``, ``held_out`` and ``text``. Adds ``n_tokens`` (words and one end), ``n_known``,
    ``base_score`` (log10 probability from single words) and ``score`` (from the trie).
    A pair never seen falls back to the single word, with the weight that the
    discount left over. A null text is empty: only its end is scored.
    """
    total = model["tokens"] + ADDED * (model["words"] + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model["files"], model["sizes"])
        level = PairLevel(model["pairs"], vocabulary.begin)
        for batch in batches:
            for row, tokens, first in token_stream(batch.column(2)):
                words, place = np.unique(tokens, return_inverse=True)
                number, count = vocabulary.find(words)
                single = np.log10((count + ADDED) / total)[place] if total else np.zeros(len(tokens))
                count, number = count[place], number[place]
                before, weight = np.roll(number, 1), np.roll(count, 1)
                known = np.flatnonzero((before >= 0) & (number >= 0))
                keys, pair = np.unique(before[known] << 32 | number[known], return_inverse=True)
                found, left = level.find(keys)
                paired = single.copy()
                unseen = np.log10(np.where(left[pair] > 0, left[pair] / np.maximum(weight[known], 1), 1)) + single[known]
                paired[known] = np.where(found[pair] < 0, found[pair], unseen)
                sums = lambda values: np.add.reduceat(values, first[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(row, len(first) - 1) for k in (0, 1)]
                    + [pa.array(np.diff(first)), pa.array(sums((count > 0).astype(np.int64))), pa.array(sums(single)), pa.array(sums(paired))],
                    names=["id", "held_out", "n_tokens", "n_known", "base_score", "score"],
                )

    return texts.select("id", "held_out", "text").mapInArrow(
        run, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them.

    A checksum of the id picks the tenth that is held out. Columns: doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    ship_code()
    docs = read_table(spark, folder, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10
    texts = docs.select(F.col("doc_id").alias("id"), (fold == 0).alias("held_out"), "text")
    model = train(texts.filter(~F.col("held_out")), new_folder(spark, "model"))
    return score(texts, model).select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )
