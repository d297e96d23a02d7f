"""Secret scan that links the parts of a credential.

Some strings give themselves away. Others, such as a user name, a bare key or a
host, mean little alone. These weak candidates are reported only where a part
that completes them lies within reach in the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countflow.llm.tables import read_table, stored

#: Kind, role, whether it counts on its own, pattern, and the length that its last group or the whole must reach.
KINDS = [
    ("assign", "secret", True, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", "identifier", True, r"AKIA[A-Z0-9]{12,}", 16),
    ("hex", "secret", True, r"[0-9a-f]{32,}", 32),
    ("account", "identifier", False, r"""(?i:user|username|login|account|client_id|access_key_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+_.-]+""", 1),
    ("key", "secret", False, r"(?<![A-Za-z0-9/+=_-])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=_-])", 40),
    ("endpoint", "endpoint", False, r"(?:[a-z][a-z0-9+]{0,30}+://[^\s\"'<>]+|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}\b)", 1),
]
#: The role that completes each role.
COMPLETED_BY = {"identifier": "secret", "secret": "identifier", "endpoint": "secret"}
#: Characters within which two parts count as one credential.
SCOPE = 400


def pieces(text: Column, number: int) -> Column:
    """Every match of a kind, as its length, the text before it and whether it is long enough.

    The pattern is used twice: to take the matches out, and to split the text
    around them. Both together tell where each match lies.
    """
    _, _, _, pattern, least = KINDS[number]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if number == 0 else matches
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("before"),
        F.transform(matches, F.length).alias("length"),
        F.transform(judged, lambda m: F.length(m) >= least).alias("valid"),
    )
    return F.when(text.rlike(pattern), F.transform(
        F.slice(parts, 1, F.size(matches)),
        lambda part, at: F.struct(
            F.lit(number).alias("kind"), at.alias("at"), part["before"].alias("before"), part["length"].alias("length"), part["valid"].alias("valid")
        ),
    ))


def find_parts(texts: DataFrame) -> DataFrame:
    """Locate the parts of all kinds: ``row``, ``kind`` (its number), ``start`` and ``end``.

    Matches of one kind are the leftmost ones that do not overlap; those that
    turn out too short are dropped afterwards. Positions are in characters.
    """
    found = F.concat(*[F.coalesce(pieces(F.col("text"), k), F.array()) for k in range(len(KINDS))])
    matches = texts.select("row", F.explode(found).alias("part")).select("row", "part.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("before") + F.col("length")).over(so_far)
    return matches.withColumn("end", end).filter("valid").select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Keep the strong parts, and the weak ones with a completing part within ``scope``.

    The interval join works on stretches as long as the scope. Of each role,
    only the first and last start in a stretch matter: if any part of the
    neighbouring stretch is within reach, one of those two is. So a weak
    part meets three rows at most, however many parts a text has.
    """
    lookup = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("kind"))
    roles = parts.withColumn("strong", lookup([k[2] for k in KINDS])).withColumn("stretch", F.floor(F.col("start") / scope))
    ends = roles.withColumn("role", lookup([k[1] for k in KINDS])).groupBy("row", "role", "stretch").agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    wanted = roles.filter("NOT strong").withColumn("role", lookup([COMPLETED_BY[k[1]] for k in KINDS])).withColumn(
        "stretch", F.explode(F.array(*[F.col("stretch") + step for step in (-1, 0, 1)]))
    )
    within = (F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope)
    linked = wanted.join(ends, ["row", "role", "stretch"]).filter(within).select("row", "kind", "start", "end").distinct()
    return roles.filter("strong").select("row", "kind", "start", "end").unionByName(linked)


def scan_secrets(texts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Report the secrets of each text that has any.

    ``texts`` has ``row`` (unique) and ``text``. Returns ``row`` and ``spans``, an array of
    ``start``, ``kind`` (number in ``KINDS``) and ``end``, in that order. A weak part inside a
    strong one is the same secret and is left out. Null and empty texts have no spans.
    """
    parts = stored(find_parts(texts), "secret-parts")
    is_strong = F.col("kind").isin([number for number, kind in enumerate(KINDS) if kind[2]])
    # A part lies inside a strong one if any that starts no later ends no earlier.
    so_far = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.coalesce(F.max(F.when(is_strong, F.col("end"))).over(so_far), F.lit(0))
    apart = link_parts(parts, scope).withColumn("reach", reach).filter(is_strong | (F.col("end") > F.col("reach")))
    return apart.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the strong spans),
    spans (all, as kind:start:end by start; ends exclusive).
    """
    docs = read_table(spark, folder, "documents")
    texts = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")), "secret-texts"
    )
    found = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    names = F.array(*[F.lit(kind[0]) for kind in KINDS])
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda number: F.size(F.filter(found, lambda s: s["kind"] == number)).cast("long")
    return texts.select("row", "doc_id").join(scan_secrets(texts.select("row", "text")), "row", "left").select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter(found, lambda s: s["kind"] < 3)), 256).alias("base_sha256"), written(found).alias("spans"),
    )
