"""Secret scanning with a ledger of what has been scanned.

Every version of every text is addressed by the hash of its content (a blob).
The ledger records which blobs were scanned with which version of the rules,
and what was found in them.  A run scans only blobs that the ledger lacks for
the current rules, each once however many documents hold it, and then joins the
findings back to all documents.  Only column expressions are used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ethospark.llm.line_quality import let
from ethospark.sources.storage import is_directory

#: Kind, pattern, the group whose length counts (0: the whole match) and its least length.
RULES = [
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
    (
        # up to the END line, whatever stands between; without one, header lines and what looks like a key's body
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
        r"|\s*(?:[A-Za-z][A-Za-z-]*: [^\n]*\n\s*){0,20}[A-Za-z0-9+/=\s]*)",
        0,
        40,
    ),
    ("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    ("google", r"AIza[A-Za-z0-9_-]+", 0, 39),
    ("slack", r"xox[abeprs]-[A-Za-z0-9-]+", 0, 20),
    ("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
]

#: What a text must contain for a rule to match it; much faster than finding all matches.
HINTS = {
    "assign": r"(?i)(?:pass(?:word|wd)|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{8}",
    "hex": r"[0-9a-f]{32}",
}

FINDING = "blob string, kind string, rank int, start bigint, end bigint"


def rules_version(rules: list[tuple] = RULES) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def matches(text: Column, pattern: str, group: int) -> Column:
    """Leftmost non-overlapping matches: characters before each since the last one, its length, the group's length.

    Each match is extended backwards to the end of the one before, so that
    the lengths add up to places in the text.
    """
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    length = lambda g: F.transform(F.regexp_extract_all(text, whole, F.lit(g)), lambda x: F.length(x))
    parts = F.arrays_zip(length(1).alias("gap"), length(2).alias("size"), length(group + 2).alias("value"))
    return F.transform(parts, lambda x: F.struct(x["gap"].alias("gap"), x["size"].alias("size"), x["value"].alias("value")))


def scan_blobs(blobs: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """All findings in a table of distinct ``blob`` and ``text``: kind, rank of its rule, start and end (exclusive) in characters."""
    found = None
    kept = []
    for rank, (kind, pattern, group, least) in enumerate(rules):
        hint = F.col("text").rlike(HINTS.get(kind, pattern))
        kept.append(F.when(hint, F.struct(
            F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), F.lit(least).alias("least"),
            matches(F.col("text"), pattern, group).alias("parts"),
        )))
    found = blobs.select("blob", F.explode(F.array_compact(F.array(*kept))).alias("r"))
    rows = found.select("blob", "r.kind", "r.rank", "r.least", F.posexplode("r.parts").alias("at", "part"))
    so_far = Window.partitionBy("blob", "rank").orderBy("at")
    ended = rows.withColumn("end", F.sum((F.col("part.gap") + F.col("part.size")).cast("long")).over(so_far))
    return ended.where(F.col("part.value") >= F.col("least")).select(
        "blob", "kind", "rank", (F.col("end") - F.col("part.size")).alias("start"), "end"
    )


def with_blob(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the content address of the text; null and empty texts share one."""
    return docs.withColumn("blob", F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def update_ledger(docs: DataFrame, ledger: str, text: str = "text", rules: list[tuple] = RULES) -> None:
    """Scan the texts that the ledger lacks for these rules and add them to it.

    ``ledger`` is a folder, made on first use, with the tables ``findings`` and
    ``scanned``.  Findings are written first, so an interrupted run is repeated
    by the next one and loses nothing; repeated findings are dropped on reading.
    """
    spark, version = docs.sparkSession, rules_version(rules)
    blobs = with_blob(docs.select(text), text).select("blob", F.coalesce(text, F.lit("")).alias("text"))
    if is_known(spark, f"{ledger}/scanned"):
        seen = spark.read.parquet(f"{ledger}/scanned").where(F.col("version") == version).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    unseen = blobs.dropDuplicates(["blob"])
    scan_blobs(unseen, rules).withColumn("version", F.lit(version)).write.mode("append").parquet(f"{ledger}/findings")
    blobs.select("blob").distinct().withColumn("version", F.lit(version)).write.mode("append").parquet(f"{ledger}/scanned")


def is_known(spark: SparkSession, path: str) -> bool:
    """True if the ledger has this table already."""
    try:
        return is_directory(spark, path)
    except Exception as e:  # the file system reports a missing path as an error
        if "FileNotFound" in str(e):
            return False
        raise


def find_secrets(docs: DataFrame, ledger: str, text: str = "text", rules: list[tuple] = RULES) -> DataFrame:
    """``docs`` with its ``blob`` and its ``secrets``, after bringing the ledger up to date.

    ``secrets`` is an array of (``start``, ``rank``, ``kind``, ``end``) in
    characters of the text, in that order; empty where nothing was found and
    for null or empty texts.  Columns of these names are replaced.  Repeated
    rows each get the findings of their text.
    """
    update_ledger(docs, ledger, text, rules)
    found = docs.sparkSession.read.parquet(f"{ledger}/findings").where(F.col("version") == rules_version(rules))
    span = F.struct("start", "rank", "kind", "end")
    by_blob = found.groupBy("blob").agg(F.array_sort(F.collect_set(span)).alias("secrets"))
    joined = with_blob(docs.drop("secrets"), text).join(by_blob, "blob", "left")
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return joined.withColumn("secrets", F.coalesce("secrets", none))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of findings replaced by ``mark``; findings that touch or overlap become one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        fresh = F.array(F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")), F.lit(mark))
        return F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when((s["start"] > a["at"]) | (F.size(a["parts"]) == 0), F.concat(a["parts"], fresh)).otherwise(a["parts"]).alias("parts"),
        )

    def finish(a: Column) -> Column:
        rest = F.substring(text, (a["at"] + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(a["parts"], ""), rest)

    return F.when(F.size(secrets) > 0, let(secrets, lambda s: F.aggregate(s, start, step, finish))).otherwise(text)
