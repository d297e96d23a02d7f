"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order. A document's
virtual finish time is the number of words its source has served once it is
done, divided by the source's target. All queues are served together in order
of finish time until the total budget is spent. A source whose target exceeds
its size starts again from its first document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countflow.llm.tables import numbered, read_table, stored

#: The weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: The most often that a document may be served.
MOST_REPEATS = 3
#: Documents in one stretch of a queue; running sums are built stretch by stretch.
STRETCH_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Share the words of all sources among them by weight.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources take
    the weights in order of their names by code point, null last. A target
    stops at ``most_repeats`` times the size of its source, and the excess is
    shared again by weight until no target is above its limit. Adds ``target``.

    With limits ``c`` and weights ``w``, the shares settle at ``min(c, w * level)`` for
    one common level. Sources reach their limits in order of ``c / w``, so the
    level follows from running sums over the sources in that order. Both
    windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    choices = F.array(*[F.lit(float(w)) for w in weights])
    order = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(choices, order)).withColumn("limit", F.col("source_size") * float(most_repeats))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    # The common level is that of the first source that it does not fill, and later ones only give less.
    open_level = F.when(level * F.col("weight") <= F.col("limit"), level)
    return (
        weighed.withColumn("level", open_level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("limit"), F.col("weight") * F.col("level")), F.col("limit")))
        .select("source", "source_size", "target")
    )


def running_total(rows: DataFrame, keys: list[str], stretch: str, order: list, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` up to and including each row, over the rows of the same keys.

    ``stretch`` numbers consecutive parts of each order. Sums of whole stretches
    are added up first; only the rows of one stretch share a task.
    """
    totals = rows.groupBy(*keys, stretch).agg(F.sum(value).alias("stretch_total"))
    earlier = Window.partitionBy(*keys).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, stretch, F.coalesce(F.sum("stretch_total").over(earlier), F.lit(0)).alias("served_before"))
    within = Window.partitionBy(*keys, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("served_here", F.sum(value).over(within))
    same = [summed[k].eqNullSafe(starts[k]) for k in [*keys, stretch]]
    joined = summed.join(starts, same, "left")
    return joined.select(
        *[summed[c] for c in rows.columns], (F.col("served_here") + F.col("served_before")).alias(name)
    )


def fair_mix(docs: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """Decide how often each document is served.

    ``docs`` has ``row`` (unique), ``id``, ``source`` and ``size`` (words, not null).
    Returns ``row``, ``source_size``, ``target`` and ``times`` (0 to ``most_repeats``).
    Null is a source like any other. The order of a queue comes from a hash of
    id, size and ``seed``, so reruns agree; rows alike in both are
    interchangeable. Documents without words take no budget: they are served
    whenever their place in the queue is reached. Without rows, nothing is returned.
    """
    per_source = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    targets = stored(source_targets(per_source.select("source", "source_size"), weights, most_repeats), "mix-targets")
    totals = docs.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")).first()
    stretches = max(1, math.ceil(totals["n"] / STRETCH_ROWS))

    # Shuffle every queue: equal parts of the hash range are stretches of equal length.
    shuffled = docs.withColumn("place", F.xxhash64(F.lit(seed), "id", "size")).withColumn(
        "stretch", F.floor((F.col("place") / 2.0**64 + 0.5) * stretches).cast("long")
    )
    queued = running_total(shuffled, ["source"], "stretch", ["place", "id", "size", "row"], "size", "served")
    queued = queued.join(targets, queued["source"].eqNullSafe(targets["source"])).select(
        "row", "id", "size", "source_size", "target", "served"
    )
    # One serving per repeat that can finish before the target is passed by a whole document.
    servings = queued.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))).filter(
        (F.col("repeat") == 0) | (F.col("served") - F.col("size") + F.col("repeat") * F.col("source_size") < F.col("target"))
    )
    finish = (F.col("served") + F.col("repeat") * F.col("source_size")) / F.greatest(F.col("target"), F.lit(1.0))
    servings = servings.withColumn("finish", finish).withColumn(
        "slot", F.floor(F.least(F.col("finish"), F.lit(2.0)) * stretches).cast("long")
    )
    # Serve in order of finish time, range by range, until the budget is spent.
    served = running_total(
        servings, [], "slot", ["finish", "id", "size", "repeat", "row"], "size", "spent"
    ).filter(F.col("spent") <= (totals["words"] or 0))
    times = served.groupBy("row").agg(F.count(F.lit(1)).alias("times"))
    return queued.join(times, "row", "left").select(
        "row", "source_size", "target", F.coalesce("times", F.lit(0)).alias("times")
    )


def mix_documents(docs: DataFrame, text_column: str = "text", source_column: str = "source", id_column: str = "doc_id") -> DataFrame:
    """Repeat or drop documents so that each source meets its target.

    Returns all columns of ``docs``; a document served three times is three rows.
    """
    rows = numbered(docs, "mixing")
    doc = F.col("doc")
    sized = stored(
        rows.select("row", doc[id_column].alias("id"), doc[source_column].alias("source"), word_count(doc[text_column]).alias("size")),
        "mix-sizes",
    )
    served = fair_mix(sized).filter("times > 0").select("row", "times")
    return rows.join(served, "row").withColumn("serving", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix takes from it.

    Columns: doc_id, size, source_size, target (both of its source), taken
    (words, repeats counted), times.
    """
    docs = read_table(spark, folder, "documents")
    sized = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")
        ),
        "mix-sizes",
    )
    return sized.join(fair_mix(sized), "row").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times"
    )
