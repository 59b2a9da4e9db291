"""Expressions over per-frame class-score arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ethospark.functions.vocab import N_CLASSES


def valid_logits(logits: Column) -> Column:
    """Logits present, with no NULL or NaN element."""
    return logits.isNotNull() & F.coalesce(
        F.forall(logits, lambda v: v.isNotNull() & ~F.isnan(v)), F.lit(False)
    )


def softmax(logits: Column, temperature: float | Column = 1.0, n: int = N_CLASSES) -> Column:
    """exp(l/T - m) / sum exp(l/T - m) over the ``n`` logits, m the largest l/T.

    Written over the ``n`` elements as scalar expressions (no array
    lambdas), so it compiles into generated code.
    """
    t = temperature if isinstance(temperature, Column) else F.lit(float(temperature))
    scaled = [logits[i].cast("double") / t for i in range(n)]
    m = F.greatest(*scaled)
    ex = [F.exp(v - m) for v in scaled]
    total = sum(ex[1:], ex[0])
    return F.array(*[e / total for e in ex])


def log_softmax_at(logits: Column, label: Column, temperature: float | Column = 1.0) -> Column:
    """ln softmax(l/T)[label], computed with log-sum-exp so it never underflows."""
    t = temperature if isinstance(temperature, Column) else F.lit(float(temperature))
    scaled = F.transform(logits, lambda v: v.cast("double") / t)
    m = F.array_max(scaled)
    lse = m + F.log(F.aggregate(scaled, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    return F.element_at(scaled, label + 1) - lse


def argmax(values: Column) -> Column:
    """0-based index of the largest value, the lowest index on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
