"""Exact deduplication by distributed most-significant-digit radix partitioning.

Texts are split into groups by successive slices of their bytes. A group that
holds a single text needs no further look; one whose texts have ended holds
equal texts. Texts are therefore compared byte by byte, never by a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.llm.tables import numbered, read_table, rows_listed, stored

#: Bytes in the first digit. Each later digit is GROWTH times as wide, so that
#: the number of passes grows with the logarithm of the longest repeated text.
FIRST_DIGIT = 64
GROWTH = 16


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def equal_texts(texts: DataFrame) -> DataFrame:
    """Find the rows whose text occurs more than once.

    ``texts`` has ``row`` (unique), ``id`` and ``text`` (not null). Returns
    ``row``, ``keep_row``, ``keep_id`` and ``group_size`` for every row of a group
    of two or more equal texts. The row with the smallest id stays; null ids
    come last, and rows that share an id are told apart by ``row``.

    Each pass counts the groups first, combined before the shuffle, and joins
    the counts back to the rows. A group with a large share of all rows is
    thus never gathered in one task: it is the skewed side of a plain join,
    which adaptive execution splits.
    """
    rank = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    # The length is the leading digit, so the texts of a group all end together.
    rest = F.col("text").cast("binary")
    open_rows = texts.select(
        "row", "id", F.octet_length("text").cast("long").alias("group"), rest.alias("rest")
    )
    width, found = FIRST_DIGIT, None
    while True:
        keyed = open_rows.withColumn("digit", F.expr(f"substring(rest, 1, {width})"))
        groups = (
            keyed.groupBy("group", "digit")
            .agg(F.count(F.lit(1)).alias("group_size"), F.min(rank).alias("keep"))
            .filter("group_size > 1")
        )
        split = stored(
            keyed.join(groups, ["group", "digit"]).select(
                "row", "id", F.col("keep.row").alias("group"), F.expr(f"substring(rest, {width + 1})").alias("rest"),
                F.col("keep.id").alias("keep_id"), "group_size",
            ),
            "equal-texts",
        )
        ended = F.octet_length("rest") == 0
        settled = split.filter(ended).select("row", F.col("group").alias("keep_row"), "keep_id", "group_size")
        found = settled if found is None else found.unionByName(settled)
        open_rows = split.filter(~ended).select("row", "id", "group", "rest")
        if open_rows.isEmpty():
            return found
        width *= GROWTH


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one row of each group of equal texts, with all columns of ``docs``.

    Texts are equal when they are identical after each run of ASCII white
    space becomes one space; a null text equals an empty one. The row with the
    smallest id stays (see ``equal_texts``). Without rows, nothing is returned.
    """
    rows = numbered(docs, "exact-dedup")
    doc = F.col("doc")
    copies = equal_texts(rows.select("row", doc[id_column].alias("id"), one_space(doc[text_column]).alias("text")))
    dropped = copies.filter("row <> keep_row").select("row")
    return rows_listed(rows, dropped, stay=False).select("doc.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the text with
    single spaces, in UTF-8).
    """
    docs = read_table(spark, folder, "documents")
    texts = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), one_space(F.col("text")).alias("text")),
        "exact-texts",
    )
    digests = texts.select("row", "id", F.sha2(F.col("text"), 256).alias("text_sha256"))
    alone = F.col("keep_row").isNull()
    return digests.join(equal_texts(texts), "row", "left").select(
        F.col("id").alias("doc_id"),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )
