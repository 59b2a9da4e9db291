"""Animal-id text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, an optional leading 'mouse' in any case, then digits.
_ID_PATTERN = r"^\s*(?i:mouse)?([0-9]+)\s*$"


def mouse_number(text: Column) -> Column:
    """'mouse3', ' 3' and 'Mouse3' give 3; anything else gives NULL."""
    digits = F.regexp_extract(text, _ID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))
