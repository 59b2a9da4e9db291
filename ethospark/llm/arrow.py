"""Adding columns to a table with a function of its text column, batch by batch.

Texts travel as Arrow batches to Python workers; each task holds one batch at
a time, and batches with long texts are handed on in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text that a function gets at once, unless one text alone is longer.
SLICE_BYTES = 4 << 20


def text_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each one in them; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``limit`` bytes of text, or a single row.

    Memory of earlier batches goes back to the system first, as each worker would else keep its largest amount.
    """
    pa.default_memory_pool().release_unused()
    at = text_offsets(batch.column(text))[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def add_columns(
    df: DataFrame, text: str, added: str, make: Callable[[], Callable[[pa.Array], list]], keep_text: bool = True
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from the column ``text``.

    ``make`` runs once per task and returns the function from an array of
    texts to one array per added column.  Columns of ``df`` that have an added
    column's name are replaced.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name not in new.names and (keep_text or f.name != text)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + compute(part.column(text)), names=names + new.names
                )

    columns = list(dict.fromkeys([*names, text]))
    return df.select(*[f"`{c}`" for c in columns]).mapInArrow(run, StructType(kept + new.fields))
