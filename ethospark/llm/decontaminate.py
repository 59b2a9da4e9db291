"""Finding benchmark passages in training texts with a positional inverted index.

The index is split by document: each of its rows covers a few megabytes of text
and lists, for every word in them, the places where it stands.  A search takes
the windows of all benchmark items to each row.  A window with a word that the
row lacks is dropped at once; for the others the place lists, shifted by the
word's place in the window, are intersected from the rarest word on.  So
neither building nor searching shuffles anything, no list outgrows its row, and
one index serves any number of benchmarks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.arrow import slices
from ethospark.llm.words import BY_SIGN, words

#: Free places between two documents, so that no window or neighbourhood spans them.
GAP = 32
INDEX = (
    "block string, doc_ids array<bigint>, doc_at binary, n_words binary, terms binary, term_at binary, places binary"
)


def build_index(docs: DataFrame, out: str, doc_id: str = "doc_id", text: str = "text", block_bytes: int = 2 << 20) -> None:
    """Write the positional index of all words of all texts as Parquet to the new folder ``out``.

    Words are runs of ASCII letters and digits and characters beyond ASCII,
    with A-Z in lower case.  Every document is listed, also without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, block_bytes):
                w = words(part.column(text), BY_SIGN)
                counts = np.diff(w.first)
                doc_at = w.first[:-1] + GAP * np.arange(len(counts))
                places = np.arange(len(w.hash)) + GAP * np.repeat(np.arange(len(counts)), counts)
                order = np.argsort(w.hash, kind="stable")
                terms, term_at = np.unique(w.hash[order], return_index=True)
                columns = [doc_at.astype("<i4"), counts.astype("<i4"), terms.astype("<u8"),
                           np.append(term_at, len(order)).astype("<i4"), places[order].astype("<i4")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), pa.array([part.column(doc_id).to_pylist()], pa.list_(pa.int64()))]
                    + [pa.array([c.tobytes()], pa.binary()) for c in columns],
                    names=["block", "doc_ids", "doc_at", "n_words", "terms", "term_at", "places"],
                )

    table = docs.select(F.col(doc_id).cast("long").alias(doc_id), text).mapInArrow(run, INDEX)
    table.write.option("maxRecordsPerFile", 16).parquet(out)


class Windows(NamedTuple):
    """Windows of benchmark items, as ranges of the items' words, so that memory grows with words and not with windows times size."""

    terms: np.ndarray  # the distinct words
    words: np.ndarray  # the words of all items one after the other, by their place in terms
    starts: np.ndarray  # per window, its first word in words
    sizes: np.ndarray
    owners: np.ndarray  # per window, its item's place in items
    items: list[str | None]


def item_windows(items: list[str | None], texts: list[str | None], size: int) -> Windows:
    """All runs of ``size`` words; an item with fewer words, but not none, is one window."""
    w = words(pa.array(texts, pa.string()), BY_SIGN)
    terms, number = np.unique(w.hash, return_inverse=True)
    counts = np.diff(w.first)
    each = np.where(counts > 0, np.maximum(counts - size, 0) + 1, 0)
    owners = np.repeat(np.arange(len(counts), dtype=np.int32), each)
    starts = np.arange(len(owners)) + np.repeat(w.first[:-1] - np.cumsum(each) + each, each)
    return Windows(terms, number.astype(np.int32), starts.astype(np.int32), np.minimum(counts, size).astype(np.int32)[owners], owners, items)


def find_windows(terms: np.ndarray, term_at: np.ndarray, places: np.ndarray, sought: Windows, slack: int):
    """(window, starts, near) for every window found in one row of the index.

    ``near``: places of the window's rarest word around which every other word
    stands at most ``slack`` words from where the phrase has it.
    ``starts``: where the phrase stands word by word, from its first word on.
    """
    at = np.minimum(np.searchsorted(terms, sought.terms), max(len(terms) - 1, 0))
    known = terms[at] == sought.terms if len(terms) else np.zeros(len(sought.terms), bool)
    count = np.where(known, term_at[at + 1] - term_at[at] if len(terms) else 0, 0)
    absent = np.append(0, np.cumsum(count[sought.words] == 0))
    for k in np.flatnonzero(absent[sought.starts + sought.sizes] == absent[sought.starts]):
        phrase = sought.words[sought.starts[k] : sought.starts[k] + sought.sizes[k]]
        order = np.argsort(count[phrase], kind="stable")
        lists = [places[term_at[i] : term_at[i + 1]].astype(np.int64) for i in at[phrase[order]]]
        near = lists[0] - order[0]
        for offset, own in zip(order[1:], lists[1:]):
            next_one = np.searchsorted(own, near + offset - slack)
            near = near[np.append(own, np.iinfo(np.int64).max)[next_one] <= near + offset + slack]
        starts = near
        for offset, own in zip(order[1:], lists[1:]):
            starts = starts[own[np.minimum(np.searchsorted(own, starts + offset), len(own) - 1)] == starts + offset]
        if len(near):
            yield k, starts, near + order[0]


def search_index(index: DataFrame, sought: Windows, slack: int = 2) -> DataFrame:
    """One row per indexed document with what was found of the windows.

    Columns: ``block`` and ``doc`` (its place in the index), ``doc_id``,
    ``n_words``, ``spans`` (word ranges of exact matches, merged), ``items``
    with exact matches, ``near_items`` with words close together.
    """
    if slack >= GAP:
        raise ValueError(f"slack must be under {GAP}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one at a time, as a row holds megabytes
                row = batch.slice(i, 1).to_pylist()[0]
                doc_at, counts = np.frombuffer(row["doc_at"], "<i4"), np.frombuffer(row["n_words"], "<i4")
                spans: dict[int, list[tuple[int, int]]] = {}
                exact: dict[int, set] = {}
                close: dict[int, set] = {}
                found = find_windows(*(np.frombuffer(row[c], t) for c, t in (("terms", "<u8"), ("term_at", "<i4"), ("places", "<i4"))), sought, slack)
                for k, starts, near in found:
                    item, size = sought.items[sought.owners[k]], int(sought.sizes[k])
                    for d in np.unique(np.searchsorted(doc_at, near, side="right") - 1).tolist():
                        close.setdefault(d, set()).add(item)
                    owners = np.searchsorted(doc_at, starts, side="right") - 1
                    for d, s in zip(owners.tolist(), (starts - doc_at[owners]).tolist()):
                        exact.setdefault(d, set()).add(item)
                        spans.setdefault(d, []).append((s, s + size))
                n = len(counts)
                span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * n, pa.string()),
                    pa.array(range(n), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([merged(spans.get(d, [])) for d in range(n)], span_type),
                    pa.array([_texts(exact.get(d)) for d in range(n)], pa.list_(pa.string())),
                    pa.array([_texts(close.get(d)) for d in range(n)], pa.list_(pa.string())),
                ], names=["block", "doc", "doc_id", "n_words", "spans", "items", "near_items"])

    return index.mapInArrow(run, (
        "block string, doc int, doc_id bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, "
        "items array<string>, near_items array<string>"
    ))


def merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Ranges without overlap that cover the same words."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [{"start": a, "end": b} for a, b in out]


def _texts(items: set | None) -> list[str]:
    return sorted(i for i in items or () if i is not None)


def covered_words(spans: Column) -> Column:
    """Number of words in any of the ranges, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.sort_array(spans), start, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
    ), lambda a: a["n"])


def find_benchmark(
    spark: SparkSession, index_path: str, benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
    size: int = 10, slack: int = 2, part_bytes: int = 16 << 20,
) -> DataFrame:
    """What each document of a stored index holds of a benchmark.

    A document word is hit if it lies inside an occurrence of ``size``
    consecutive words of an item; an item with fewer words, but not none,
    counts as one window.  Columns: ``doc_id``, ``n_words``, ``spans`` (word
    ranges that are hit), ``n_hit``, ``items`` (distinct ids as text, sorted),
    and ``near_items``, which also has items whose words stand up to ``slack``
    places apart from their phrase.

    Items with a null text match nothing; those with a null id mark words but
    are not listed.  A benchmark of over ``part_bytes`` of text is searched in
    parts of about that size, whose findings are then joined per document.
    """
    bench = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("body"))
    total = bench.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    parts = total // part_bytes + 1
    index = spark.read.parquet(index_path)
    found = None
    for k in range(parts):
        rows = bench.where(F.pmod(F.xxhash64("item", "body"), F.lit(parts)) == k).collect()
        one = search_index(index, item_windows([r["item"] for r in rows], [r["body"] for r in rows], size), slack)
        found = one if found is None else found.unionByName(one)
    if parts > 1:
        found = found.groupBy("block", "doc").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")],
        )
    return found.select(
        "doc_id", "n_words", "spans", covered_words(F.col("spans")).alias("n_hit"),
        *[F.array_sort(F.array_distinct(c)).alias(c) for c in ("items", "near_items")],
    )
