"""Submission bouts from frame scores arriving as a stream.

Each micro-batch is turned into probabilities and writes the element-wise
maximum that its own rows give each (video, frame, pair) key.  A key's ensemble
is the maximum over all batches, whatever the arrival order, so the
stream keeps no state but the list of files it has read.  Decisions and
bouts are then built from the merged maxima with the batch operators, so a key's
late rows never split or merge a bout differently from a batch run.

When many batches have gathered, they are merged into one base table.  Readers
take the newest finished base and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.functions.vocab import N_CLASSES
from ethospark.operators import bouts as B
from ethospark.operators import scores as S
from ethospark.sources.storage import exists
from ethospark.streaming.common import read_stream, run, versioned_writer

FRAME_SCORE_SCHEMA = (
    "score_id bigint, model string, video_id bigint, video_frame bigint, agent_id int, "
    "target_id int, logits array<float>, label int, split string"
)
MAXIMA = [f"p{i}" for i in range(N_CLASSES)]
#: Batches that may gather before they are merged into a new base.
MOST_BATCHES = 50


def ensemble_stream(spark: SparkSession, source: str, out_dir: str, temperature: float = 1.0,
                    max_files_per_trigger: int | None = None,
                    timeout_sec: float | None = None, most_batches: int = MOST_BATCHES) -> None:
    """Write the maxima of every new frame-score file, then merge batches if more than ``most_batches`` have gathered."""
    rows = read_stream(spark, source, FRAME_SCORE_SCHEMA, max_files_per_trigger)
    write = versioned_writer(f"{out_dir}/ensemble_updates")

    def write_maxima(batch: DataFrame, batch_id: int) -> None:
        probs = S.softmax_scores(batch, temperature)
        write(probs.groupBy(*S.SCORE_KEY).agg(
            *[F.max(F.col("probs")[i]).alias(p) for i, p in enumerate(MAXIMA)], F.count(F.lit(1)).alias("n_rows")), batch_id)

    query = (
        rows.writeStream
        .option("checkpointLocation", f"{out_dir}/_checkpoints/ensemble")
        .foreachBatch(write_maxima)
        .trigger(availableNow=True)
        .start()
    )
    run(query, timeout_sec)
    merge_batches(spark, out_dir, most_batches)


def newest_base(spark: SparkSession, out_dir: str) -> int | None:
    """The last batch that the newest finished base holds."""
    marks = f"{out_dir}/ensemble_bases"
    return spark.read.schema("upto bigint").json(marks).agg(F.max("upto")).first()[0] if exists(spark, marks) else None


def merged_maxima(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per key the maxima and number of rows of everything that has arrived."""
    rows, upto = spark.read.parquet(f"{out_dir}/ensemble_updates"), newest_base(spark, out_dir)
    columns = [*S.SCORE_KEY, *MAXIMA, "n_rows"]
    if upto is not None:
        base = spark.read.parquet(f"{out_dir}/ensemble_base/upto={upto}")
        rows = rows.where(F.col("batch_id") > upto).select(*columns).unionByName(base.select(*columns))
    return rows.groupBy(*S.SCORE_KEY).agg(*[F.max(p).alias(p) for p in MAXIMA], F.sum("n_rows").alias("n_rows"))


def merge_batches(spark: SparkSession, out_dir: str, most: int = MOST_BATCHES) -> None:
    """Write a new base if more than ``most`` batches have gathered since the last one.

    The base counts once its number is noted, so an unfinished one is never
    read.  Files that a base replaces stay; they may be deleted when no reader uses them.
    """
    batches = spark.read.parquet(f"{out_dir}/ensemble_updates").select("batch_id")
    since = batches.where(F.col("batch_id") > F.lit(newest_base(spark, out_dir) or -1)).distinct()
    found = since.agg(F.count(F.lit(1)).alias("n"), F.max("batch_id").alias("last")).first()
    if found["n"] > most:
        merged_maxima(spark, out_dir).write.mode("overwrite").parquet(f"{out_dir}/ensemble_base/upto={found['last']}")
        spark.createDataFrame([(found["last"],)], "upto bigint").coalesce(1).write.mode("append").json(f"{out_dir}/ensemble_bases")


def read_ensemble(spark: SparkSession, out_dir: str) -> DataFrame:
    """(key, probs, n_rows): the ensemble of every key over all that has arrived."""
    return merged_maxima(spark, out_dir).select(*S.SCORE_KEY, F.array(*MAXIMA).alias("probs"), "n_rows")


def read_bouts(spark: SparkSession, out_dir: str, threshold: float = 0.05, gap: int = 20,
               min_duration: int = 1, max_len: int = 200) -> DataFrame:
    """Submission bouts of everything the stream has read so far."""
    decided = S.decide_actions(read_ensemble(spark, out_dir), threshold)
    bouts = B.frames_to_bouts(decided, gap, min_duration)
    return B.split_long_bouts(bouts, max_len).drop("piece")
