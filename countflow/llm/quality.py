"""Quality selection by importance resampling.

Two generative models of hashed n-grams are fitted: one of text labelled good,
one of the raw corpus. The log ratio of a document's probabilities is its
importance weight. Gumbel noise on the weights and a cut at the k-th largest
then draw k documents without replacement, in proportion to their importance.

Shapes of words tell junk from prose, but not an insult from any other word.
Toxic text is therefore recognised by its words, and is never drawn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.llm.tables import numbered, read_table, stored
from countflow.llm.words import TextSlice, lower_ascii, mix, text_slices, word_hashes, word_spans
from countflow.session import ship_code

#: Buckets that n-grams are hashed to. Both models are vectors of this length.
BUCKETS = 1 << 16
#: Labelled documents that the target model and the threshold are fitted on, at most.
LABELLED_ROWS = 20_000
#: N-grams of raw text mixed into the target model, so that what it has not seen counts little.
PRIOR_GRAMS = 10_000
#: Rows left when the search for the k-th largest key sorts instead of counting.
SORTED_ROWS = 10_000

#: Labelled documents without evidence that a word's share of toxic ones is weighed against.
PRIOR_DOCUMENTS = 10

_U = np.uint64
#: Letters of either case, digits and non-ASCII letters count as one sign each; other signs stand for themselves.
_SIGN = np.arange(256, dtype=np.uint8)
_SIGN[65:91], _SIGN[97:123], _SIGN[48:58], _SIGN[128:] = 65, 97, 48, 97
#: Bytes between words when punctuation does not count.
_BREAK = _SIGN == np.arange(256)
_BREAK[[48, 65, 97]] = False


def ngram_buckets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The row and the bucket of every n-gram of a slice.

    An n-gram is two neighbouring words, each reduced to its shape (the order of
    its kinds of signs, runs as one), and whether the second repeats the
    first. Shapes carry over to words and languages the model never saw.
    """
    starts, ends, first = word_spans(part)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = word_hashes(lower_ascii(part.data), starts, ends)
    signs = _SIGN[part.data]
    change = np.ones(len(signs), bool)
    change[1:] = signs[1:] != signs[:-1]
    change[starts] = True
    at = np.concatenate([[0], np.cumsum(change)])
    shapes = word_hashes(signs[change], at[starts], at[ends])
    opens = np.zeros(len(starts) + 1, bool)
    opens[first[:-1]] = True
    before, repeats = np.roll(shapes, 1), np.roll(words, 1) == words
    before[opens[:-1]], repeats[opens[:-1]] = 1, False
    grams = mix(before * _U(3) + shapes + repeats.astype(_U) * _U(0x9E3779B97F4A7C15))
    return np.repeat(np.arange(part.rows), np.diff(first)), (grams % _U(BUCKETS)).astype(np.int64)


def fit_log_ratio(texts: DataFrame) -> np.ndarray:
    """Log ratio of the target and raw probability of every bucket.

    ``texts`` has ``text`` and ``good`` (true for rows of the target). All rows count
    for the raw model. Only sums for ``BUCKETS`` buckets reach the driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            good = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(0)):
                rows, buckets = ngram_buckets(part)
                raw += np.bincount(buckets, minlength=BUCKETS)
                target += np.bincount(buckets[good[part.first_row + rows]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"])

    counts = texts.select("text", "good").mapInArrow(count, "bucket long, raw long, target long")
    sums = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[sums["bucket"]], target[sums["bucket"]] = sums["raw"], sums["target"]
    if not target.sum():
        return np.zeros(BUCKETS)
    raw = (raw + 1 / BUCKETS) / (raw.sum() + 1)
    return np.log((target + PRIOR_GRAMS * raw) / (target.sum() + PRIOR_GRAMS) / raw)


def word_grams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every word and every two neighbouring words of a slice, without case and punctuation."""
    starts, ends, first = word_spans(part, _BREAK)
    words = word_hashes(lower_ascii(part.data), starts, ends)
    rows = np.repeat(np.arange(part.rows), np.diff(first))
    paired = rows[1:] == rows[:-1]
    pairs = mix(words[:-1] * _U(3) + words[1:])[paired]
    return np.concatenate([rows, rows[1:][paired]]), np.concatenate([words, pairs]).view(np.int64)


def fit_toxic_grams(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How much each word n-gram speaks for toxic text.

    ``texts`` has ``text`` and ``toxic`` (boolean), labelled rows only. Returns the sorted hashes of
    n-grams that stand in two toxic documents or more, and three rows of log odds: as
    counted, and without one clean or one toxic document. By the last two a
    labelled document is judged by the others alone.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(0)):
                rows, grams = word_grams(part)
                order = np.lexsort((rows, grams))
                rows, grams = rows[order], grams[order]
                once = np.ones(len(rows), bool)
                once[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
                found, at = np.unique(grams[once], return_inverse=True)
                bad = np.bincount(at[toxic[part.first_row + rows[once]]], minlength=len(found))
                clean = np.bincount(at, minlength=len(found)) - bad
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(bad), pa.array(clean)], names=["gram", "bad", "clean"])

    share = texts.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if not share or share == 1:
        return np.zeros(0, np.int64), np.zeros((3, 0))
    counts = texts.select("text", "toxic").mapInArrow(count, "gram long, bad long, clean long")
    sums = counts.groupBy("gram").agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean")).filter("bad > 1").toPandas()
    sums = sums.sort_values("gram")
    bad = sums["bad"].to_numpy() - np.array([[0], [0], [1]]) + PRIOR_DOCUMENTS * share
    clean = np.maximum(sums["clean"].to_numpy() - np.array([[0], [1], [0]]), 0) + PRIOR_DOCUMENTS * (1 - share)
    return sums["gram"].to_numpy(np.int64), np.log(bad / clean) - np.log(share / (1 - share))


def log_weights(texts: DataFrame, ratio: np.ndarray, toxic_grams: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Score ``row``, ``id``, ``text`` and ``toxic`` (null without a label).

    Returns ``row``, ``id``, ``log_weight`` and ``toxicity``, the log odds of the n-gram that
    speaks most for toxic text: one insult is enough, however long the text is.
    """
    known, odds = toxic_grams

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, toxicity = [np.zeros(0)], np.zeros(batch.num_rows)
            label = batch.column(3).cast(pa.int8()).fill_null(-1).to_numpy() + 1
            for part in text_slices(batch.column(2)):
                rows, buckets = ngram_buckets(part)
                weights.append(np.bincount(rows, weights=ratio[buckets], minlength=part.rows))
                if len(known):
                    rows, grams = word_grams(part)
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    met = known[at] == grams
                    rows = part.first_row + rows[met]
                    np.maximum.at(toxicity, rows, odds[label[rows], at[met]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate(weights)), pa.array(toxicity)],
                names=["row", "id", "log_weight", "toxicity"],
            )

    return texts.select("row", "id", "text", "toxic").mapInArrow(score, "row long, id long, log_weight double, toxicity double")


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that parts good rows from bad ones with the fewest errors, each kind by its share.

    It lies in the middle of the gap between the two rows next to it, never between equal weights. Without
    rows of both kinds nothing can be told apart, and every weight passes.
    """
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    passed = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    edges = np.concatenate([[weights[0] - 1], (weights[1:] + weights[:-1]) / 2, [weights[-1] + 1]])
    errors = lost + passed
    errors[1:-1][weights[1:] == weights[:-1]] = np.inf
    return float(edges[np.argmin(errors)])


def kth_largest(keys: DataFrame, k: int) -> tuple[float, int] | None:
    """The k-th largest (key, row) of ``keys``, or none if there are fewer rows.

    Counts in ever finer ranges narrow the search down, so no task sorts more
    than ``SORTED_ROWS`` rows.
    """
    low, high, n = keys.agg(F.min("key"), F.max("key"), F.count(F.lit(1))).first()
    if k < 1 or n < k:
        return None
    inside, left = keys, k
    while n > SORTED_ROWS and high > low:
        step = (high - low) / 1000
        place = F.least(F.floor((F.col("key") - low) / step), F.lit(999)).cast("int")
        ranges = inside.withColumn("range", place).groupBy("range").agg(
            F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        for part in sorted(ranges.collect(), key=lambda r: -r["range"]):
            if part["n"] >= left:
                break
            left -= part["n"]
        low, high, n = part["low"], part["high"], part["n"]
        inside = keys.filter(F.col("key").between(low, high))
    last = inside.orderBy(F.col("key").desc(), F.col("row").desc()).offset(left - 1).limit(1).first()
    return last["key"], last["row"]


def resample(texts: DataFrame, labels: DataFrame, seed: int = 17) -> DataFrame:
    """Draw the documents that read like those labelled good.

    ``texts`` has ``row`` (unique), ``id`` and ``text``; ``labels`` has ``id`` and ``good``
    (boolean), unique by id, and may have ``toxic`` (boolean). Of the labels, at most
    ``LABELLED_ROWS`` are used, picked by a hash of the id. Good text that is not toxic
    is the target. Toxicity and weight have a cut each, which parts the labelled
    documents best. Documents beyond the cut for toxicity are never drawn. Of the
    others, as many are drawn as weigh at least the cut for weights. Returns
    ``row``, ``id``, ``log_weight``, ``key`` (the weight with Gumbel noise) and ``selected``.

    A null or empty text has weight 0. Repeated rows are drawn one by one.
    Without labels of both kinds, every document is selected.
    """
    ship_code()
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", F.lit(None).cast("boolean"))
    labels = labels.filter("id IS NOT NULL AND (good IS NOT NULL OR toxic IS NOT NULL)")
    labels = labels.groupBy("id").agg(F.min("good").alias("good"), F.max("toxic").alias("toxic"))
    sample = stored(labels.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(LABELLED_ROWS), "quality-labels")
    bounded = F.broadcast(sample)
    labelled = texts.join(bounded, "id", "left")
    ratio = fit_log_ratio(labelled.withColumn("good", F.expr("good AND NOT coalesce(toxic, false)")))
    toxic_grams = fit_toxic_grams(texts.join(F.broadcast(sample.filter("toxic IS NOT NULL")), "id"))
    weights = stored(log_weights(labelled, ratio, toxic_grams), "quality-weights")
    judged = weights.join(bounded, "id").select("log_weight", "toxicity", "good", "toxic").toPandas()
    shaped, worded = judged[judged["good"].notna()], judged[judged["toxic"].notna()]
    cut = best_cut(shaped["log_weight"].to_numpy(float), shaped["good"].to_numpy(bool))
    mild = best_cut(-worded["toxicity"].to_numpy(float), ~worded["toxic"].to_numpy(bool))

    uniform = (F.xxhash64(F.lit(seed), "row") / 2.0**64 + 0.5) * (1 - 2.0**-50) + 2.0**-51
    keyed = weights.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    clean = -F.col("toxicity") >= mild
    last = kth_largest(keyed.filter(clean), weights.filter(clean & (F.col("log_weight") >= cut)).count())
    drawn = F.lit(False) if last is None else (F.col("key") > last[0]) | ((F.col("key") == last[0]) & (F.col("row") >= last[1]))
    return keyed.withColumn("selected", clean & drawn).drop("toxicity")


def good_labels(labels: DataFrame) -> DataFrame:
    """Labels as ``resample`` takes them: a text can be well written and toxic."""
    return labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the drawn documents, with all columns of ``docs``; see ``resample``."""
    rows = numbered(docs, "quality")
    texts = rows.select("row", F.col("doc")[id_column].cast("long").alias("id"), F.col("doc")[text_column].alias("text"))
    rejected = resample(texts, labels).filter(~F.col("selected")).select("row")
    return rows.join(rejected, "row", "left_anti").select("doc.*")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its importance weight and whether it is drawn.

    Columns: doc_id, log_weight, key, selected.
    """
    docs = read_table(spark, folder, "documents")
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), "text"), "quality-texts")
    drawn = resample(texts, good_labels(read_table(spark, folder, "labels")))
    return drawn.select(F.col("id").alias("doc_id"), "log_weight", "key", "selected")
