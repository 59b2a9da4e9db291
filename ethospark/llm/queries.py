"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm import bpe, byte_bpe, decontaminate, jaccard, licenses, line_quality, secret_scan, token_files, toxicity, url_filter
from ethospark.sources.storage import work_folder


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode_texts(docs, _tokenizer(), decoded=True).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(_documents(spark, data_dir).select("doc_id", "text"), ranks, decoded=True).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back and list each document's place and checksum."""
    out = f"{work_folder(spark, 'tokens')}/files"
    token_files.write_token_files(_documents(spark, data_dir), out, _tokenizer())
    return token_files.read_token_files(spark, out)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether it is kept after cleaning its lines."""
    return line_quality.clean_lines(_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licence phrases and notices."""
    found = licenses.find_licenses(_documents(spark, data_dir).select("doc_id", "text"))
    base = F.array_sort(F.array_distinct(F.col("places.label")))
    every = F.array_sort(F.array_distinct(F.concat("places.label", "matches.label")))
    best = F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        best.alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document holds of the benchmark's items."""
    index = f"{work_folder(spark, 'words')}/index"
    decontaminate.build_index(_documents(spark, data_dir), index)
    found = decontaminate.find_benchmark(spark, index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score from a model fitted on labelled documents that are not held out."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_texts(docs, toxicity.fit_from_labels(docs, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
        F.size("toxic_spans").alias("n_spans"),
    )


#: Rules on hosts and paths, and names of unwanted sites.
BLOCK_RULES = ["net/", "example.com/de/"]
ALLOW_RULES = ["example.net/en/", "org/fr/"]
UNWANTED_NAMES = r"(^|[.-])(casino|pills|bets|adult|spam|ads|porn|viagra|lottery)([.-]|$)"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the url rules and the list of unwanted sites block."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    host, _ = url_filter.host_and_path(F.col("url"))
    unwanted = pages.select(host.alias("key")).where(F.col("key").rlike(UNWANTED_NAMES)).distinct()
    judged = url_filter.judge_urls(pages, BLOCK_RULES, ALLOW_RULES, unwanted)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, from a ledger that starts empty."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    found = secret_scan.find_secrets(docs, work_folder(spark, "secrets"))
    kinds = ["assign", "access", "hex"]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [
        F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(kinds)
    ]
    base = F.filter("secrets", lambda s: s["rank"] < len(kinds))
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by four-word shingle sets with a Jaccard similarity of 0.85 or more."""
    return jaccard.similar_components(_documents(spark, data_dir), size=4, share=(85, 100))
