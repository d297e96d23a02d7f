"""Removal of lines that many documents share, such as menus and notices.

Only hashes of the lines are dealt out. They are range-partitioned and sorted by
document and place, so that each task meets the first occurrence of a line in
every document as it streams by. What comes back for a document is a bitmap
of the lines it keeps, from which its text can be cut wherever it is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countflow.llm.tables import copied_if_small, join_to_groups, numbered, read_table, stored

#: A line must be as long as this, in code points, to be judged at all.
LEAST_LENGTH = 40
#: Documents that must hold a line before it counts as shared.
LEAST_DOCUMENTS = 5
#: ASCII white space.
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """What the lines of a text are compared by: without outer white space, in lower case (A to Z only)."""
    return F.transform(F.split(F.translate(text, UPPER, LOWER), "\n", -1), lambda line: F.trim(line, F.lit(SPACE)))


def keep_bitmaps(
    texts: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """Find the lines that each document loses because others hold them too.

    ``texts`` has ``row`` (unique), ``id`` and ``text``, in a stored table. A line found in
    ``least_documents`` documents or more stays only in the one with the largest id
    (null ids come first, ``row`` tells equal ones apart), there as often as it occurs.

    Returns ``row`` and ``keep`` for the documents that lose a line. ``keep`` is a
    compressed bitmap: an array of ``word`` and ``bits``, where bit ``b`` says whether line
    ``64 * word + b`` stays. Words whose lines all stay are left out. Null and empty
    texts have one empty line, which is too short to be judged.
    """
    lines = stored(
        texts.select("row", "id", F.posexplode(line_keys(F.col("text"))).alias("at", "line"))
        .filter(F.length("line") >= least_length)
        # Two hashes make 128 bits, so that different lines do not meet even among trillions.
        .select(F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash2"), "id", "row", "at"),
        "line-hashes",
    )
    # Ranges may divide the documents of one line, so a line that is everywhere is spread out as well.
    key = ["hash", "hash2", "id", "row"]
    in_document = Window.partitionBy(*key).orderBy("at")
    firsts = lines.repartitionByRange(*key).withColumn("nth", F.row_number().over(in_document)).filter("nth = 1")
    shared = stored(
        firsts.groupBy("hash", "hash2")
        .agg(F.count(F.lit(1)).alias("documents"), F.max(F.struct("id", "row")).alias("last"))
        .filter(F.col("documents") >= least_documents),
        "shared-lines",
    )
    dropped = join_to_groups(lines, shared, ["hash", "hash2"], "documents").filter("row <> last.row")
    return (
        dropped.groupBy("row", F.floor(F.col("at") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("gone"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits")))).alias("keep"))
    )


def cut_lines(texts: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Take the lines that ``bitmaps`` drops out of ``texts``.

    Returns ``row``, ``id``, ``n_lines`` (before), ``n_dropped`` and ``kept``, the lines that stay,
    joined by line feeds. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    # Words between the listed ones keep all their lines.
    between = lambda part, k: part["word"] - F.coalesce(F.get("keep", k - 1)["word"], F.lit(-1)) - 1
    words = F.flatten(F.transform("keep", lambda part, k: F.concat(F.array_repeat(F.lit(-1).cast("long"), between(part, k)), F.array(part["bits"]))))
    gone = F.aggregate("keep", F.lit(0).cast("long"), lambda n, part: n + F.bit_count(F.bitwise_not(part["bits"])))
    # A generator's rows are computed once, not again for every line.
    joined = texts.join(copied_if_small(bitmaps), "row", "left").select(
        "row", "id", F.inline(F.array(F.struct(text.alias("text"), words.alias("words"), F.coalesce(gone, F.lit(0)).alias("n_dropped"))))
    )
    stays = lambda line, at: F.coalesce(F.getbit(F.get("words", F.floor(at / 64).cast("int")), at % 64), F.lit(1)) == 1
    return joined.select(
        "row", "id", (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.when(F.col("n_dropped") == 0, F.col("text"))
        .otherwise(F.array_join(F.filter(F.split("text", "\n", -1), stays), "\n")).alias("kept"),
    )


def drop_shared_lines(
    docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """All documents with the lines they share with others cut out of their text.

    Returns the columns of ``docs``. See ``keep_bitmaps`` for which lines go. A null text
    becomes an empty one.
    """
    rows = numbered(docs, "line-dedup")
    texts = rows.select("row", F.col("doc")[id_column].alias("id"), F.col("doc")[text_column].alias("text"))
    cut = cut_lines(texts, stored(keep_bitmaps(texts, least_length, least_documents), "line-bitmaps")).select("row", "kept")
    return rows.join(cut, "row").select(
        *[F.col("kept").alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns]
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that five or more documents hold.

    Columns: doc_id, n_lines, n_dropped, kept_sha256 (of the lines that stay, in UTF-8).
    """
    docs = read_table(spark, folder, "documents")
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), "text"), "line-texts")
    return cut_lines(texts, stored(keep_bitmaps(texts), "line-bitmaps")).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
