"""Fixed vocabularies of the pose and behaviour data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Behaviour classes; a class id is the 0-based position in this list.
BEHAVIOURS = [
    "approach",
    "attack",
    "avoid",
    "chase",
    "chaseattack",
    "submit",
    "rear",
    "shepherd",
]

# Exact body-part names of the long pose format.
BODY_PARTS = [
    "body_center",
    "nose",
    "neck",
    "ear_left",
    "ear_right",
    "forepaw_left",
    "forepaw_right",
    "hindpaw_left",
    "hindpaw_right",
    "tail_base",
    "tail_midpoint",
    "tail_tip",
]

N_CLASSES = len(BEHAVIOURS)
N_FEATURES = 26


def _lit_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def class_id(action: Column, vocab: list[str] = BEHAVIOURS) -> Column:
    """Class id of an exactly matching vocabulary name, else NULL."""
    pos = F.array_position(_lit_array(vocab), action)
    return F.when(pos > 0, (pos - 1).cast("int"))


def action_name(cid: Column, vocab: list[str] = BEHAVIOURS) -> Column:
    """Vocabulary name of a class id, NULL when out of range."""
    return F.try_element_at(_lit_array(vocab), (cid + 1).cast("int"))


def is_body_part(part: Column) -> Column:
    """True when a part name is exactly one of the known body parts."""
    return part.isin(*BODY_PARTS)


def class_frame(spark, vocab: list[str] = BEHAVIOURS):
    """Small DataFrame (class_id, action) of the vocabulary."""
    return spark.createDataFrame(
        [(i, a) for i, a in enumerate(vocab)], "class_id int, action string"
    )
