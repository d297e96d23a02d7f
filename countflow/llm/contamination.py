"""Benchmark decontamination that sees through changed numbers, names and units.

Texts are reduced to templates: every number, name and unit becomes a
placeholder of its type. Windows of template words find the places where a
document follows a benchmark item. Each place is then compared in full, across
words put in or left out, and the values in the placeholders must have been
exchanged consistently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.llm.tables import copied_if_small, numbered, read_table, stored

#: Words in a window.
WINDOW = 5
#: Placeholders that a window may hold at most. One with more is told by its values, or any list of numbers would match.
MOST_MARKS = 3
#: Share of an item's words that a document must follow.
FOLLOWED = 0.7
#: Share of an item's length by which words put in or left out may shift the rest of it.
SHIFTED = 0.5
#: Shifts tried on either side of a place in any case, for pieces of an item that are shorter than a window.
BESIDE = 2

#: Words of a short item per word of it that a document may change.
WORDS_PER_CHANGE = 8

#: Marks that replace, or precede, a number, a name and a unit. They are private-use characters, which texts lose first.
NUMBER, NAME, UNIT = "\uE001", "\uE002", "\uE003"
MARKS = f"{NUMBER}{NAME}{UNIT}"
#: Precedes an arithmetic sign between two numbers, which is a word of its own.
SIGN = "\uE004"
#: Units, recognised after a number.
UNITS = (
    "percent|dollars?|euros?|pounds?|cents?|mm|cm|km|m|meters?|metres?|miles?|feet|foot|inch(?:es)?|yards?|mg|kg|g|grams?|tons?|"
    "ml|l|lit(?:er|re)s?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|mph|kph|degrees?|watts?|volts?"
)


def marked_words(text: Column) -> Column:
    """The words of a text, with a mark before each number, name and unit.

    A name is a capitalised word that follows another word or a comma. Other
    words are in lower case. Punctuation is gone, but for signs between numbers.
    """
    steps = [
        (f"[{MARKS}{SIGN}]", " "),
        (r"[0-9]+(?:[.,:/][0-9]+)*+", f" {NUMBER}$0 "),
        (rf"[-+*/=×÷](?= {{1,2}}{NUMBER})(?<=[0-9] {{1,2}}.)", f"{SIGN}$0"),
        (rf"(?i)({NUMBER}[^ ]+ +)({UNITS})(?![\p{{L}}])", f"$1{UNIT}$2"),
        (r"(?<=[\p{Ll}0-9,] )(?=\p{Lu})", NAME),
    ]
    for pattern, replacement in steps:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(F.regexp_replace(F.lower(text), rf"(?:(?![.,:/][0-9])(?<!{SIGN})[^\p{{L}}\p{{M}}\p{{N}}{MARKS}{SIGN}])++", " "))


def as_template(words: Column) -> Column:
    """The words with each marked one reduced to its mark."""
    return F.regexp_replace(words, f"([{MARKS}])[^ ]*", "$1")


def as_written(words: Column) -> Column:
    """The words without their marks."""
    return F.regexp_replace(words, f"[{MARKS}]", "")


def windows_of(words: Column, width: int) -> Column:
    """The window of ``width`` words from every word on, as far as the text goes."""
    return F.regexp_extract_all(words, F.lit(rf"(?<![^ ])(?=((?:[^ ]+ ){{{width - 1}}}[^ ]+))"), F.lit(1))


#: The words of an item that a text follows, in order. ``track`` holds the shifts between the two that may be taken, the
#: first one to begin with. A shift is kept while it fits. Another one, the nearest, needs two words in a row.
FOLLOW = """
aggregate(sequence(0, n - 1), CAST(array() AS array<struct<jump:int,shift:int,at:int>>), (found, i) -> concat(found, slice(array_sort(
    transform(
        filter(track, o -> i + o > coalesce(try_element_at(found, -1).at + try_element_at(found, -1).shift, -1)
            AND get(item_shape, i) = get(text_shape, i + o)
            AND (o = coalesce(try_element_at(found, -1).shift, track[0]) OR get(item_shape, i + 1) = get(text_shape, i + o + 1))),
        o -> struct(abs(o - coalesce(try_element_at(found, -1).shift, track[0])) AS jump, o AS shift, i AS at))
), 1, 1)))
"""


def find_leaks(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Find the documents that contain benchmark items.

    ``texts`` has ``row`` (unique) and ``text``; ``items`` has ``item_id`` and ``item``. Returns
    ``row``, ``item_id``, ``followed`` (share of the item's words found in place) and
    ``changed`` (numbers, names or units that differ), one row per pair.

    Every window of an item is looked up from every word of a document, so five
    words in a row lead to an item wherever they stand. Items of fewer than
    ``2 * WINDOW`` words must occur with their own values, and with one other word at
    most for every ``WORDS_PER_CHANGE``. Null texts and items without words match
    nothing. Repeated rows are reported one by one.
    """
    known = stored(
        items.filter("item IS NOT NULL").select("item_id", marked_words(F.col("item")).alias("words")).filter("words != ''")
        .withColumn("n", F.size(F.split("words", " "))).distinct(),
        "leak-items",
    )
    indexed, short = known.filter(F.col("n") >= 2 * WINDOW), known.filter(F.col("n") < 2 * WINDOW)
    shapes, written = windows_of(as_template(F.col("words")), WINDOW), windows_of(as_written(F.col("words")), WINDOW)
    windows = stored(
        indexed.select("item_id", F.posexplode(F.arrays_zip(shapes.alias("shape"), written.alias("written"))).alias("item_at", "both"))
        .select("item_id", "item_at", "both.*", (F.regexp_count("both.shape", F.lit(f"[{MARKS}]")) > MOST_MARKS).alias("rich")),
        "leak-windows",
    )

    def look_up(form: Callable[[Column], Column], wanted: DataFrame, width: int = WINDOW) -> DataFrame:
        seen = texts.select("row", F.posexplode(windows_of(form(marked_words(F.col("text"))), width)).alias("at", "window"))
        return seen.join(copied_if_small(wanted), "window").select("row", "item_id", (F.col("at") - F.col("item_at")).alias("start"))

    starts = look_up(as_template, windows.filter("NOT rich").select("item_id", "item_at", F.col("shape").alias("window")))
    rich = windows.filter("rich").select("item_id", "item_at", F.col("written").alias("window"))
    if not rich.isEmpty():
        starts = starts.unionByName(look_up(as_written, rich))
    places = stored(starts.groupBy("row", "item_id").agg(F.collect_set("start").alias("starts")), "leak-places")

    # Compare each place word by word, by itself and joined with those nearby. Only documents with a place are split again.
    with_place = texts.join(copied_if_small(places), "row").select(
        "row", "item_id", "starts", marked_words(F.col("text")).alias("text_marked")
    )
    near = F.transform("starts", lambda s: F.concat(
        F.array(s), F.filter("starts", lambda o: F.abs(o - s) <= F.col("n") * SHIFTED),
        F.transform(F.sequence(F.lit(-BESIDE), F.lit(BESIDE)), lambda d: s + d)))
    near = F.transform(near, F.array_distinct)
    alone = F.transform("starts", lambda s: F.array(s))
    # Rows of a generator: filters on them cannot move to where each lambda call would split the text again.
    split = with_place.join(copied_if_small(indexed), "item_id").select("row", "item_id", "n", F.inline(F.array(F.struct(
        F.split("words", " ").alias("item_words"), F.split("text_marked", " ").alias("text_words"),
        F.split(as_template(F.col("words")), " ").alias("item_shape"), F.split(as_template(F.col("text_marked")), " ").alias("text_shape"),
        F.array_distinct(F.concat(alone, near)).alias("tracks"),
    ))))
    compared = split.withColumn("track", F.explode("tracks")).withColumn("found", F.expr(FOLLOW))
    pairs = F.transform("found", lambda p: F.struct(
        F.get("item_words", p["at"]).alias("item"), F.get("text_words", p["at"] + p["shift"]).alias("text")))
    slots = F.array_distinct(F.filter("pairs", lambda p: p["item"].rlike(f"[{MARKS}]")))
    leaks = (
        compared.select("row", "item_id", "n", pairs.alias("pairs")).withColumn("slots", slots)
        .withColumn("followed", F.size("pairs") / F.col("n"))
        .filter(F.col("followed") >= FOLLOWED)
        # Exchanged consistently: a value of the item always has the same counterpart.
        .filter(F.size(F.array_distinct("slots.item")) == F.size("slots"))
        .groupBy("row", "item_id")
        .agg(F.max(F.struct("followed", (-F.size(F.filter("slots", lambda p: p["item"] != p["text"]))).alias("same"))).alias("best"))
        .select("row", "item_id", F.col("best.followed").alias("followed"), (-F.col("best.same")).alias("changed"))
    )
    for (width,) in short.select("n").distinct().collect():
        leaks = leaks.unionByName(find_short(texts, short.filter(F.col("n") == width), width, look_up))
    return leaks


def find_short(texts: DataFrame, items: DataFrame, width: int, look_up: Callable) -> DataFrame:
    """Find items of ``width`` words, compared by their own words. The result is like that of ``find_leaks``.

    An item is looked up by as many pieces as there may be changed words, and one
    more: one piece is then unchanged wherever the changes are.
    """
    changes = width // WORDS_PER_CHANGE
    edges = [width * k // (changes + 1) for k in range(changes + 2)]
    words = as_written(F.col("words"))
    starts = None
    for first, last in zip(edges, edges[1:]):
        piece = F.array_join(F.slice(F.split(words, " "), first + 1, last - first), " ")
        found = look_up(as_written, items.select("item_id", F.lit(first).alias("item_at"), piece.alias("window")), last - first)
        starts = found if starts is None else starts.unionByName(found)
    if changes:
        split = texts.join(stored(starts.distinct(), "leak-starts"), "row").join(copied_if_small(items), "item_id").select(
            "row", "item_id",
            F.slice(F.split(as_written(marked_words(F.col("text"))), " "), F.greatest("start", F.lit(0)) + 1, width).alias("there"),
            F.split(words, " ").alias("here"), "start",
        )
        equal = F.size(F.filter(F.zip_with("there", "here", lambda a, b: a.eqNullSafe(b)), lambda same: same))
        starts = split.withColumn("equal", equal).filter((F.col("start") >= 0) & (F.col("equal") >= width - changes))
    else:
        starts = starts.withColumn("equal", F.lit(width))
    return starts.groupBy("row", "item_id").agg((F.max("equal") / width).alias("followed")).withColumn("changed", F.lit(0))


def drop_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """Keep the documents that contain no benchmark item, with all columns of ``docs``."""
    rows = numbered(docs, "decontamination")
    leaks = find_leaks(rows.select("row", F.col("doc")[text_column].alias("text")), items)
    return rows.join(leaks.select("row").distinct(), "row", "left_anti").select("doc.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items.

    Columns: doc_id, item_id, followed (share of the item's words), changed (values
    that differ from the item's).
    """
    docs = read_table(spark, folder, "documents")
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "leak-texts")
    items = read_table(spark, folder, "benchmark").select("item_id", F.col("text").alias("item"))
    leaks = stored(find_leaks(texts.select("row", "text"), items), "leaks")
    return texts.select("row", "doc_id").join(leaks, "row").select("doc_id", "item_id", "followed", "changed")
