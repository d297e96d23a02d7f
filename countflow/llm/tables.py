"""Rows with an identity of their own, and intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.session import checkpoint_root

#: Bytes up to which one side of a join is copied to every task.
COPIED_BYTES = 32 << 20
#: A group with more than this part of all rows is joined by itself.
LARGE_SHARE = 1 / 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps scan the files instead of computing the rows again, and no
    lost executor can take them away.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Store the documents as ``row`` (a unique number) and ``doc`` (all their columns).

    Ids may be null or repeated, so operators follow ``row``. Keeping the
    columns inside one struct means that none can clash with a working column.
    """
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), whole.alias("doc")), name)


def copied_if_small(df: DataFrame) -> DataFrame:
    """Have one side of a join copied to every task if its values, written out, are few enough."""
    written = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    return F.broadcast(df) if (df.agg(F.sum(written)).first()[0] or 0) <= COPIED_BYTES else df


def rows_listed(table: DataFrame, listed: DataFrame, stay: bool = True) -> DataFrame:
    """The rows of ``table`` whose ``row`` is in ``listed``, or with ``stay=False`` all others.

    What is copied to every task is a bitmap with one bit for each row, so the
    documents stay where they are, however many are listed.
    """
    word = F.shiftright("row", 6)
    bits = listed.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(row & 63 as int))")).alias("bits"))
    found = F.coalesce(F.getbit("bits", F.expr("cast(row & 63 as int)")), F.lit(0)) == 1
    marked = table.withColumn("word", word).join(F.broadcast(stored(bits, "listed-rows")), "word", "left")
    return marked.filter(found if stay else ~found).select(*[F.col(f"`{c}`") for c in table.columns])


def join_to_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Join rows to their groups, however unequal the groups are.

    ``groups`` is a stored table with one row per key; ``size`` names its count of rows.
    Groups with more than ``LARGE_SHARE`` of all rows are few by definition. They are
    copied to every task, and their rows stay where they are. Only the rest is shuffled by key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > total * LARGE_SHARE
    large = F.broadcast(groups.filter(is_large))
    others = rows.join(F.broadcast(groups.filter(is_large).select(*keys)), keys, "left_anti")
    return rows.join(large, keys).unionByName(others.join(groups.filter(~is_large), keys))
