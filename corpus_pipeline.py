"""From a raw document table to training tokens.

Each stage takes the documents that the one before it kept and returns them
with the columns of the document table; the last one returns token ids.  Stages
are written as Parquet in the cluster's shared checkpoint folder and read back,
so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm import bpe, decontaminate, jaccard, secret_scan, toxicity
from ethospark.sources.storage import work_folder


def private_names(docs: DataFrame) -> tuple[DataFrame, list]:
    """The table with ``text`` and numbered names for all other columns, and the columns that undo it.

    Columns that an operator adds then never replace a document's own.
    """
    names = {c: c if c == "text" else f"_own_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(new).alias(old) for old, new in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model fitted on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labelled = spark.read.parquet(f"{data_dir}/documents.parquet")
    named, own = private_names(docs)
    scored = toxicity.score_texts(named, toxicity.fit_from_labels(labelled, labels))
    return scored.where(F.col("score") < 0.5).select(*own)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, or any if none has an id.

    Rows are numbered first, so missing or repeated ids do no harm.  The
    numbers are stored with the rows, as a second reading could number them
    differently.  Texts without words are no copies of each other and all stay.
    """
    path = f"{work_folder(spark, 'rows')}/numbered"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = jaccard.similar_components(rows, key="_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component_id").agg(first.alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark.

    Texts are matched by their hash, so missing or repeated ids do no harm.
    """
    index = f"{work_folder(spark, 'words')}/index"
    mark = F.xxhash64("text")
    decontaminate.build_index(docs.select(mark.alias("mark"), "text"), index, doc_id="mark")
    found = decontaminate.find_benchmark(spark, index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaked = found.where("n_hit > 0").select(F.col("doc_id").alias("_mark")).distinct()
    return docs.join(leaked, mark == F.col("_mark"), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; ``n_chars`` follows the new length."""
    named, own = private_names(docs)
    found = secret_scan.find_secrets(named, work_folder(spark, "secrets"))
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("secrets"))).select(*own)
    if "n_chars" not in docs.columns:
        return clean
    length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids (little-endian unsigned 32-bit integers) and their number."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    return encoded.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", drop_benchmark),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
