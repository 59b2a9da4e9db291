"""Exact URL lists without joins: a cascade of Bloom filters.

The first filter holds the listed keys.  Over the corpus's own keys it has some
false positives, which the second filter holds; the listed keys that the second
one catches by mistake go into the third, and so on until nobody is caught
wrongly.  For every key of that corpus the cascade's answer is then exact,
though it takes only a few bits a key and travels to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ethospark.llm.words import mix

HASHES = 4
BITS_PER_KEY = 10


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty for a null url or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule text that could fit: the host and each parent domain, followed by the path's first characters.

    ``lengths`` are the lengths of the paths that occur in rules.
    """
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]))
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


def bit_places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The filter's bits for each key, a row per key."""
    first = pd.util.hash_array(keys, hash_key=f"{level:016d}").astype(np.uint64)
    step = mix(first) | np.uint64(1)
    return (first[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) % np.uint64(size)


class Cascade:
    """Bloom filters of alternate levels: listed keys, false positives, listed keys caught by those, and so on."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    def __contains__(self, key: str) -> bool:
        return bool(self.find(np.array([key], object))[0])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """True for each listed key; exact for the keys that the cascade was built over."""
        out = np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        for level, filled in enumerate(self.levels):
            bits = bit_places(keys[left], level, len(filled) * 64)
            hit = ((filled[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63))) & np.uint64(1)).all(axis=1)
            left = left[hit]
            out[left] = level % 2 == 0
        return out


def fill_filter(keys: DataFrame, level: int, words: int) -> np.ndarray:
    """A filter of ``words`` 64-bit words with all keys; equal words are combined before and after the shuffle."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.unique(bit_places(batch["key"].to_numpy(object), level, words * 64))
            yield pd.DataFrame({"word": (bits >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (bits & np.uint64(63))).astype(np.int64)})

    rows = keys.mapInPandas(run, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(words, np.uint64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint64)
    return out


def passing(keys: DataFrame, cascade: Cascade, listed: bool) -> DataFrame:
    """The keys for which the cascade so far answers ``listed``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[cascade.find(batch["key"].to_numpy(object)) == listed]

    return keys.mapInPandas(run, "key string")


def build_cascade(listed: DataFrame, universe: DataFrame, max_bytes: int = 256 << 20) -> Cascade:
    """A cascade that tells the ``key`` values of ``listed`` from all others of ``universe``.

    Null keys are ignored; repeated ones change nothing.  An empty list gives a
    cascade that contains nothing.  The universe is streamed through the
    filters, and only the few keys they get wrong are made distinct.  A list
    whose first filter would take more than ``max_bytes`` raises an error: it
    is too large to send to every task and calls for a join.
    """
    inside = listed.where(F.col("key").isNotNull()).select("key").distinct().cache()
    outside = universe.where(F.col("key").isNotNull()).select("key").join(inside, "key", "left_anti")
    levels: list[np.ndarray] = []
    wrong = inside
    while count := wrong.count():
        words = max(1, -(-count * BITS_PER_KEY // 64))
        if words * 8 > max_bytes:
            raise ValueError(f"{count} keys need {words * 8} bytes; join such a list instead")
        levels.append(fill_filter(wrong, len(levels), words))
        even = len(levels) % 2 == 0
        wrong = passing(inside if even else outside, Cascade(list(levels)), not even).distinct()
    inside.unpersist()
    return Cascade(levels)


def listed_keys(keys: Column, cascade: Cascade) -> Column:
    """The keys of an array column that the cascade lists."""

    @F.pandas_udf("array<string>")
    def find(column: pd.Series) -> pd.Series:
        sizes = column.map(len).to_numpy(np.int64)
        flat = np.concatenate([*column, np.zeros(0, object)]).astype(object)
        hits = cascade.find(flat)
        ends = np.cumsum(sizes)
        return pd.Series([flat[e - n : e][hits[e - n : e]].tolist() for n, e in zip(sizes, ends)])

    return find(keys)


def judge_urls(
    pages: DataFrame, block: list[str], allow: list[str], blocked_hosts: DataFrame, url: str = "url",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule is a host followed by a path.  It fits that host and all its
    subdomains where the url's path starts with the rule's; the longest fitting
    rule decides, a blocking one if both lists have it.  Without one, ``rule``
    is null, and the page is blocked if its host or a parent domain is a ``key``
    of ``blocked_hosts``, else allowed.  A null url has no host and is allowed.
    Existing columns of these names are replaced.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    lengths = sorted({len(r) - r.index("/") for r in [*block, *allow]})
    rules = url_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>")
    keyed = parts.withColumns({"_rules": rules, "_hosts": url_keys(F.col("host"), F.lit(""), [0])})
    spark = pages.sparkSession
    universe = keyed.select(F.explode("_rules").alias("key"))
    as_keys = lambda x: spark.createDataFrame([(r,) for r in x], "key string")
    found = {
        "_block": ("_rules", build_cascade(as_keys(block), universe)),
        "_allow": ("_rules", build_cascade(as_keys(allow), universe)),
        "_unwanted": ("_hosts", build_cascade(blocked_hosts, keyed.select(F.explode("_hosts").alias("key")))),
    }
    tested = keyed.withColumns({name: listed_keys(F.col(keys), cascade) for name, (keys, cascade) in found.items()})
    ranked = [
        F.transform(name, lambda k: F.struct(F.length(k).alias("n"), F.lit(name == "_block").alias("block"), k.alias("rule")))
        for name in ("_block", "_allow")
    ]
    best = F.array_max(F.concat(*ranked))
    blocked = F.coalesce(F.col("_best.block"), F.size("_unwanted") > 0)
    return tested.withColumn("_best", best).withColumns({
        "rule": F.col("_best.rule"),
        "verdict": F.when(blocked, "block").otherwise("allow"),
    }).drop("_rules", "_hosts", "_block", "_allow", "_unwanted", "_best")
