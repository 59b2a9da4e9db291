"""Runs of periodic text: the same words again and again, found with exact borders.

A run is a stretch of consecutive words that repeats itself with some smallest
period and that no word before or after it continues.

1. *Tiles.*  Periods are searched in octaves: from ``p`` to ``2p - 1`` for each power
   of two.  An octave lays tiles over a document, every ``p / 2`` words, wide
   enough for its periods.  A run of the octave holds the first words of at
   least one tile and repeats them one period later.  So a tile compares its first
   words with all places that far away, and has its Z-function there: how many
   words on each side of the tile's first one are the same one period later.
   Tiles know nothing of each other; those of an octave are rows of one matrix.
2. *Stitching.*  Tiles see only parts of long runs.  The parts of a document and
   period are shuffled together, and those that touch make one run.

Equal stretches are told by hashes: the hash of 4, 16, 64, ... words from each
place on.  A common length takes a few look-ups in them, however long it is, so a
text of one word repeated costs little more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ethospark.llm.arrow import slices
from ethospark.llm.words import exact_bytes, mix, words
from ethospark.sources.storage import work_folder

#: Words end at ASCII white space; letters count as they are.
BY_SPACE_EXACT = exact_bytes(b" \t\n\x0b\x0c\r")
#: Shorter runs are not reported.
LEAST_WORDS = 12
#: Cells of a tile matrix, unless one tile alone has more.
CELLS = 1 << 20
#: Text searched at once; a word takes about 100 bytes while it is.
SLICE_BYTES = 1 << 20
SPACES = r"[\x20\x09-\x0D]+"


class Stretches:
    """Common lengths of the stretches from (or up to) two places of a sequence of hashed words."""

    def __init__(self, word: np.ndarray, longest: int):
        self.size = len(word)
        self.levels = [word]  # at place i of level k, the hash of the 4**k words from i on
        while 4 ** len(self.levels) <= longest:
            step, last = 4 ** (len(self.levels) - 1), self.levels[-1]
            whole = max(len(last) - 3 * step, 0)
            hashed = last[:whole].copy()
            for i in range(1, 4):
                hashed = mix(hashed + np.uint64(i)) + last[i * step : i * step + whole]
            self.levels.append(mix(hashed))

    def common(self, x: np.ndarray, y: np.ndarray, limit: int, back: bool = False) -> np.ndarray:
        """How many words from ``x`` and ``y`` on (``back``: before them) are the same, up to ``limit``; ``x`` < ``y``."""
        found = np.zeros(len(x), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            step, hashed = 4**k, self.levels[k]
            if step > limit:
                continue
            active = np.arange(len(x))
            for _ in range(-(-limit // step) if k == len(self.levels) - 1 else 3):
                low, high = (x[active] - found[active] - step, y[active] - found[active] - step) if back else (
                    x[active] + found[active], y[active] + found[active])
                inside = (low >= 0) & (high < len(hashed))
                active = active[inside][hashed[low[inside]] == hashed[high[inside]]]
                if not len(active):
                    break
                found[active] += step
        return np.minimum(found, limit)


@lru_cache(maxsize=32)
def least_factors(power: int) -> np.ndarray:
    """The least prime factor of each number below ``2**power``."""
    out = np.arange(1 << power)
    for i in range(2, int((1 << power) ** 0.5) + 1):
        if out[i] == i:
            out[i * i :: i] = np.minimum(out[i * i :: i], i)
    return out


def has_smaller_period(text: Stretches, x: np.ndarray, q: np.ndarray, octave: int) -> np.ndarray:
    """True where the ``q`` words from ``x`` on are themselves a part repeated."""
    rest, least, found = q, least_factors(octave + 1), np.zeros(len(q), bool)
    while (rest > 1).any():
        factor = least[rest]
        part = np.flatnonzero((rest > 1) & ~found)
        shorter = q[part] // factor[part]
        found[part] = text.common(x[part], x[part] + shorter, 2 << octave) >= q[part] - shorter
        rest = rest // factor
    return found


def merged(q: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Columns (period, start, end) of the given stretches, those of one period that touch made one."""
    order = np.lexsort((start, q))
    q, start, end = q[order], start[order], end[order]
    new = np.ones(len(q), bool)
    new[1:] = (q[1:] != q[:-1]) | (start[1:] > end[:-1])  # ends ascend with starts
    first = np.flatnonzero(new)
    return np.stack([q[first], start[first], np.maximum.reduceat(end, first) if len(first) else end])


def tile_parts(text: Stretches, octave: int) -> Iterator[np.ndarray]:
    """What the tiles of an octave see of its runs: period, start and end of stretches that stand there again one period later."""
    low = 1 << octave
    stride, reach = max(2, low // 2), max(8, low)
    first = text.levels[max(k for k in range(len(text.levels)) if 4**k <= max(4, stride))]  # what a tile starts with
    tiles = -(-(len(first) - low) // stride)
    padded = np.append(first, np.zeros(stride + 2 * low, np.uint64))
    height = max(1, CELLS // low)
    for top in range(0, tiles, height):
        rows = min(tiles - top, height)
        places = np.lib.stride_tricks.as_strided(
            padded[top * stride + low :], (rows, low), (8 * stride, 8), writeable=False)
        tile, column = np.nonzero(places == padded[top * stride : (top + rows) * stride : stride, None])
        x, q = (tile + top) * stride, column + low
        x, q = x[x + q < len(first)], q[x + q < len(first)]
        ahead, behind = text.common(x, x + q, reach), text.common(x, x + q, reach, back=True)
        # a stretch that ends inside the tile on both sides is whole
        kept = (ahead + behind >= np.maximum(q, LEAST_WORDS - q)) | (ahead == reach) | (behind == reach)
        x, q, ahead, behind = x[kept], q[kept], ahead[kept], behind[kept]
        single = ~has_smaller_period(text, x, q, octave)
        yield merged(q[single], (x - behind)[single], (x + ahead)[single])


def run_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each part's text (its place in the array), and columns period, start and end in words of that text."""
    w = words(texts, BY_SPACE_EXACT)
    sizes = np.diff(w.first)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= LEAST_WORDS]
    sizes = sizes[order]
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])  # longest first, each followed by a word that stands nowhere else
    joined = mix(np.arange(starts[-1], dtype=np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    for own, size, start in zip(order.tolist(), sizes.tolist(), starts.tolist()):
        joined[start : start + size] = w.hash[w.first[own] : w.first[own] + size]
    found, octave = [np.zeros((3, 0), np.int64)], 0
    text = Stretches(joined, int(sizes[0])) if len(sizes) else None
    while len(sizes) and sizes[0] >= 2 << octave:
        long = int(np.searchsorted(-sizes, -(2 << octave), side="right"))  # texts with room for two periods
        text.levels = [level[: starts[long]] for level in text.levels]
        found += tile_parts(text, octave)
        octave += 1
    parts = np.concatenate(found, axis=1)
    own = np.searchsorted(starts, parts[1], side="right") - 1
    parts[1:] -= starts[own]
    return order[own], parts


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``runs``: all runs of at least 12 words that hold their period twice or more.

    A run has a ``start`` (in words, from 0), a ``length`` and its smallest ``period``;
    runs stand in order of start, then period.  Words end at ASCII white space
    and are compared exactly.  Texts that are null, empty or too short have no runs.
    Rows stay as they are otherwise, with missing or repeated ids too; a column
    already named ``runs`` is replaced.
    """
    spark = docs.sparkSession

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", SLICE_BYTES):
                own, parts = run_parts(piece.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("mark").take(pa.array(own)), *map(pa.array, parts)], names=["mark", "period", "start", "end"])

    mark = F.struct(F.xxhash64(doc_id, text).alias("a"), F.xxhash64(text, doc_id).alias("b"))
    parts = docs.select(mark.alias("mark"), F.col(text).alias("text")).mapInArrow(
        search, "mark struct<a: bigint, b: bigint>, period bigint, start bigint, end bigint").distinct()
    order = Window.partitionBy("mark", "period").orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    stitched = (
        parts.withColumn("new", F.when(F.col("start") <= F.max("end").over(before), 0).otherwise(1))
        .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("mark", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("mark", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"), "period")
        .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= 2 * F.col("period")))
    )
    path = f"{work_folder(spark, 'runs')}/found"
    stitched.groupBy("mark").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("found")).write.parquet(path)
    found = spark.read.parquet(path)
    runs = F.transform(F.coalesce("found", F.array()), lambda r: F.struct(r["start"], r["length"], r["period"]))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "runs"]).alias("row"), mark.alias("mark"))
    # runs grow with the texts, so the join is the same for tables of any size
    return rows.join(found.hint("merge"), "mark", "left").select("row.*", runs.alias("runs"))


def collapsed(text: Column, runs: Column) -> Column:
    """The words of ``text`` joined by single spaces, without those that a run holds after its first period.

    A null text becomes an empty one.
    """
    plain = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "))
    repeated = F.array_sort(F.transform(runs, lambda r: F.struct(
        (r["start"] + r["period"]).alias("start"), (r["start"] + r["length"]).alias("end"))))
    none = F.expr("struct(0L as at, cast(array() as array<struct<start:bigint,size:bigint>>) as kept)")

    def gap(done: Column, until: Column) -> Column:
        return F.concat(done["kept"], F.array(F.struct(
            (done["at"] + 1).alias("start"), F.greatest(until - done["at"], F.lit(0)).alias("size"))))

    gaps = F.aggregate(
        repeated, none, lambda done, r: F.struct(
            F.greatest(done["at"], r["end"]).alias("at"),
            F.when(r["start"] > done["at"], gap(done, r["start"])).otherwise(done["kept"]).alias("kept")),
        lambda done: gap(done, F.lit(1 << 31)))
    # the words are bound once, so that they are not split again for each gap
    kept = F.transform(F.array(F.split(plain, " ")), lambda words: F.flatten(
        F.transform(gaps, lambda g: F.slice(words, g["start"].cast("int"), F.least(g["size"], F.lit(1 << 30)).cast("int")))))[0]
    return F.when(F.size(runs) == 0, plain).otherwise(F.array_join(kept, " "))
