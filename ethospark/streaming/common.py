"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ethospark.sources.storage import stream_path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table folder (or single file) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def run(query: StreamingQuery, timeout_sec: float | None = None) -> None:
    """Wait for a query started with ``availableNow`` (or stop it after a timeout)."""
    if timeout_sec is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_sec):
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def versioned_writer(out_path: str, partition_by: list[str] | None = None):
    """foreachBatch sink writing each micro-batch under ``batch_id=<id>``.

    A replayed batch (after a failure) overwrites only its own partition,
    so the sink is idempotent and every batch is written exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F

        parts = ["batch_id"] + list(partition_by or [])
        (
            batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(out_path)
        )

    return write
