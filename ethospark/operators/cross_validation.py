"""Leave-one-group-out validation: each group is predicted by a model that never saw it.

A model's scaling and splits are learnt inside its own fit, from the other
groups' rows alone.  Groups (laboratories, for example) are few; each fit
and prediction is a distributed job over all their rows.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.functions.vocab import N_CLASSES
from ethospark.operators import models as M


def leave_one_out(rows: DataFrame, group: str, estimator: Pipeline, parallelism: int = 4) -> DataFrame:
    """(``group``, class_id, predicted) for the rows of every group, by a model fitted on the rows of all others.

    ``rows`` have ``group``, ``class_id`` and ``features`` and are read once per
    group, so store them first.  With a single group there is nothing to learn from and no row comes back.
    """
    names = sorted(r[0] for r in rows.select(group).distinct().collect())

    def predicted(name: str) -> DataFrame:
        model = M.fit(estimator, rows.where(F.col(group) != name))
        return M.class_probabilities(model, rows.where(F.col(group) == name), [group, "class_id"]).select(group, "class_id", "predicted")

    if len(names) < 2:
        return rows.select(group, "class_id", F.lit(None).cast("int").alias("predicted")).limit(0)
    with ThreadPool(parallelism) as pool:
        parts = pool.map(predicted, names)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def group_report(rows: DataFrame, predictions: DataFrame, group: str) -> DataFrame:
    """Per group: rows to learn from and to predict, accuracy, that of the most common class learnt, and recall per class.

    ``recall`` has one value per class id, null for classes without rows in the group.
    """
    classes = range(N_CLASSES)
    own = rows.groupBy(group).agg(*[F.count_if(F.col("class_id") == c).alias(f"n{c}") for c in classes])
    every = own.agg(*[F.sum(f"n{c}").alias(f"all{c}") for c in classes])
    hits = predictions.groupBy(F.col(group).alias("of")).agg(
        *[F.count_if((F.col("class_id") == c) & (F.col("predicted") == c)).alias(f"hit{c}") for c in classes])
    joined = own.crossJoin(F.broadcast(every)).join(hits, F.col(group) == F.col("of"), "left")
    learnt = F.array(*[F.col(f"all{c}") - F.col(f"n{c}") for c in classes])
    tested, hit = F.array(*[F.col(f"n{c}") for c in classes]), F.array(*[F.col(f"hit{c}") for c in classes])
    sums = joined.select(group, learnt.alias("learnt"), tested.alias("tested"), hit.alias("hit"), *[
        F.aggregate(a, F.lit(0).cast("bigint"), lambda s, v: s + v).alias(name) for a, name in ((learnt, "n_train"), (tested, "n_test"), (hit, "n_hit"))])
    common = F.element_at("tested", F.array_position("learnt", F.array_max("learnt")).cast("int"))
    some = F.col("n_train") > 0
    recall = F.transform(F.arrays_zip("hit", "tested"), lambda x: F.when(x["tested"] > 0, x["hit"] / x["tested"]))
    return sums.select(group, "n_train", "n_test", F.when(some, F.col("n_hit") / F.col("n_test")).alias("accuracy"),
                       F.when(some, common / F.col("n_test")).alias("baseline"), F.when(some, recall).alias("recall"))
