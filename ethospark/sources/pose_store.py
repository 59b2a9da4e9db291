"""A stored pose table that is brought up to new deliveries video by video.

The table is partitioned by video.  Beside it lies a manifest with each video's
number of rows and a fingerprint of them that does not depend on their order.
A new delivery is compared with the manifest, and only videos that differ are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.sources.storage import checkpointed, exists

MANIFEST = "_manifest"
FINGERPRINT = ["n_rows", "print_a", "print_b"]


def fingerprints(rows: DataFrame, key: str = "video_id") -> DataFrame:
    """Per ``key``: the number of rows and two sums of row hashes, equal for equal rows in any order."""
    columns = sorted(c for c in rows.columns if c != key)
    missing = F.concat_ws("", *[F.col(c).isNull().cast("int") for c in columns])
    hashes = [F.xxhash64(missing, *map(F.col, order)).cast("decimal(38,0)") for order in (columns, columns[::-1])]
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(hashes[0]).alias("print_a"), F.sum(hashes[1]).alias("print_b"))


def refresh_store(delivery: DataFrame, store: str, key: str = "video_id") -> DataFrame:
    """Make the table in ``store`` equal to ``delivery`` and say what became of each video.

    Added and changed videos replace their partition, removed ones leave it without rows, and
    files of unchanged videos stay as they are.  The manifest is written last: a run that was cut
    off leaves the old one, and the next run writes the differing videos again.
    Returns ``key``, ``status`` (added, removed, changed or unchanged), ``n_before`` and ``n_after``.
    """
    spark = delivery.sparkSession
    now = fingerprints(delivery, key)
    manifest = f"{store}/{MANIFEST}"
    before = spark.read.schema(now.schema).parquet(manifest) if exists(spark, manifest) else now.limit(0)
    old = before.select(F.col(key).alias("of"), *[F.col(c).alias(f"old_{c}") for c in FINGERPRINT])
    joined = now.join(old, F.col(key) == F.col("of"), "full")
    same = F.lit(True)
    for c in FINGERPRINT:
        same = same & (F.col(c) == F.col(f"old_{c}"))
    status = F.when(F.col("of").isNull(), "added").when(F.col(key).isNull(), "removed").when(same, "unchanged").otherwise("changed")
    compared = checkpointed(joined.select(F.coalesce(key, "of").alias(key), status.alias("status"), *FINGERPRINT, "old_n_rows"))

    fresh = delivery.join(compared.where("status in ('added', 'changed')"), key, "left_semi")
    fresh.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(store)
    nothing = delivery.drop(key).limit(0).coalesce(1)
    for row in compared.where("status = 'removed'").select(key).collect():  # ids of whole videos, few in any delivery
        nothing.write.mode("overwrite").parquet(f"{store}/{key}={row[0]}")
    compared.where("status != 'removed'").select(key, *FINGERPRINT).coalesce(1).write.mode("overwrite").parquet(manifest)
    return compared.select(key, "status", F.coalesce("old_n_rows", F.lit(0)).alias("n_before"), F.coalesce("n_rows", F.lit(0)).alias("n_after"))


def read_store(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The stored rows; ``schema`` names their columns in order."""
    return spark.read.schema(schema).parquet(store)
