"""Hyperparameter-search logs saved as JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _typed(value: Column, kind: str, to: str) -> Column:
    """The JSON value as ``to`` if its type matches ``kind``, else NULL; text is never taken for a number."""
    return F.when(F.schema_of_variant(value).rlike(kind), F.try_variant_get(value, "$", to))


def _field(value: Column, path: str, kind: str, to: str) -> Column:
    return _typed(F.try_variant_get(value, path, "variant"), kind, to)


def parse_logs(logs: DataFrame, content: str = "content") -> DataFrame:
    """``logs`` with ``trials``: the document's trial objects, NULL where it is no log.

    A log is strict JSON, and an array of objects or an object with such an
    array under ``trials``.  The parser ignores what follows a finished value, so
    the text is parsed inside an object and inside an array: nothing can follow it in both.
    """
    inside = lambda a, b: F.try_parse_json(F.concat(F.lit(a), F.col(content), F.lit(b)))
    document = F.when(inside("[", "]").isNotNull(), F.try_variant_get(inside('{"log":', "}"), "$.log", "variant"))
    read = logs.withColumn("_log", document)
    held = F.when(F.schema_of_variant("_log").startswith("OBJECT"), F.try_variant_get("_log", "$.trials", "variant")).otherwise(F.col("_log"))
    items = read.withColumn("_items", _typed(held, "^ARRAY", "array<variant>"))
    objects = F.forall("_items", lambda t: F.coalesce(F.schema_of_variant(t).startswith("OBJECT"), F.lit(False)))
    return items.withColumn("trials", F.when(objects, F.col("_items"))).drop("_log", "_items")


def trial_rows(parsed: DataFrame) -> DataFrame:
    """One row per trial object; fields that are missing or of another type are NULL."""
    t = F.col("t")
    params = _field(t, "$.params", "^OBJECT", "map<string,variant>")
    return parsed.select("log_id", "source_file", F.explode("trials").alias("t")).select(
        "log_id", "source_file",
        _field(t, "$.number", "^BIGINT$", "int").alias("number"),
        _field(t, "$.state", "^STRING$", "string").alias("state"),
        _field(t, "$.value", NUMBER, "double").alias("value"),
        F.transform_values(params, lambda _, v: _typed(v, NUMBER, "double")).alias("params"),
        *[_field(t, f"$.user_attrs.{c}", NUMBER, "double").alias(c) for c in ("val_acc", "diversity_score", "combined_score")],
    )
