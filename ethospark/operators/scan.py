"""Ordered scans that stay parallel on very long sequences.

A sequence (for example one animal pair over an overnight recording) is
cut into blocks of ``BLOCK`` order values.  Each scan runs inside its
block and takes what it needs from earlier blocks through a small table
with one row per block, so no task ever holds a whole sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def _blocked(df: DataFrame, order: str) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(order) / F.lit(BLOCK)).cast("bigint"))


def with_previous(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and ``cols``: values of the previous row."""
    b = _blocked(df, order)
    part = keys + ["_blk"]
    w = Window.partitionBy(*part).orderBy(order)
    wanted = [order] + [c for c in cols if c != order]
    for c in wanted:
        b = b.withColumn(f"prev_{c}", F.lag(c, 1).over(w))
    last = b.groupBy(*part).agg(F.max_by(F.struct(*wanted), F.col(order)).alias("_last"))
    carry = last.select(
        *part, F.lag("_last", 1).over(Window.partitionBy(*keys).orderBy("_blk")).alias("_carry")
    )
    b = b.join(carry, part, "left")
    first = F.col(f"prev_{order}").isNull()
    for c in wanted:
        b = b.withColumn(f"prev_{c}", F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")))
    return b.drop("_carry", "_blk")


def with_running_max(df: DataFrame, keys: list[str], order: str, col: str, out: str) -> DataFrame:
    """Add ``out``: the running max of ``col`` over rows up to this one."""
    b = _blocked(df, order)
    part = keys + ["_blk"]
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn(out, F.max(col).over(w))
    block_max = b.groupBy(*part).agg(F.max(col).alias("_bmax"))
    carry = block_max.select(
        *part,
        F.max("_bmax").over(
            Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_cmax"),
    )
    b = b.join(carry, part, "left")
    return b.withColumn(out, F.greatest(F.col(out), F.col("_cmax"))).drop("_cmax", "_blk")


def dense_rank_index(df: DataFrame, groups: list[str], bucket: F.Column, order: list) -> DataFrame:
    """Add ``idx``: 0-based position within ``groups`` by (bucket, order).

    ``bucket`` must be non-decreasing in the wanted order (a prefix of it);
    rows are numbered inside each (group, bucket) and shifted by the counts
    of earlier buckets, so no single task numbers a whole group.
    """
    b = df.withColumn("_bk", bucket)
    part = groups + ["_bk"]
    counts = b.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    gw = Window.partitionBy(*groups) if groups else Window.partitionBy()
    offsets = counts.select(*part, (F.sum("_n").over(gw.orderBy("_bk")) - F.col("_n")).alias("_off"))
    inner = Window.partitionBy(*part).orderBy(*order)
    return (
        b.withColumn("_rn", F.row_number().over(inner))
        .join(offsets, part)
        .withColumn("idx", (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
        .drop("_bk", "_rn", "_off")
    )


# Copies one row may generate inside one task before the copies are spread.
REPEAT_CHUNK = 65536


def repeat_rows(df: DataFrame, count: str, index: str | None = None, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row repeated ``count`` times (optionally numbered 0..count-1 in ``index``).

    A row first becomes one row per chunk of ``chunk`` copies; the chunk
    rows are spread over partitions, then each expands to its copies, so
    a row with a very large count is expanded by many tasks.
    """
    n = F.col(count).cast("bigint")
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(chunk)).cast("bigint")))
    ).where(n > 0)
    spread = chunks.repartition("_chunk", *[F.col(c) for c in df.columns if c != count])
    start = F.col("_chunk") * F.lit(chunk)
    stop = F.least(start + F.lit(chunk), n) - 1
    out = spread.withColumn("_i", F.explode(F.sequence(start, stop))).drop("_chunk")
    return out.withColumnRenamed("_i", index) if index else out.drop("_i")
