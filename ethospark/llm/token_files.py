"""Token ids of a corpus as bit-packed files, and reading them back.

Layout of a file, all integers little-endian::

    8 bytes   TOKPACK1
    4 x u8    documents, ids, bits per id, ids per block
    u1[docs]  1 where the document has an id of its own
    i8[docs]  document ids, ascending (0 where it has none)
    u8[docs+1]    position of each document's first id in the file, and the end
    u8[blocks+1]  byte position of each block after these tables, and the end
    blocks    ids of ``bits per id`` bits, lowest bit first; each block starts on a whole byte
    newline

Every id takes the fewest bits that hold the vocabulary's largest id, so any
block unpacks by itself.  Files in order of the part and file numbers in their
names hold the documents in ascending order.  They go through Spark's text writer, whose commits keep
files of failed or repeated tasks out of the folder.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ethospark.llm.arrow import slices
from ethospark.llm.pieces import PieceEncoder, vocabulary
from ethospark.sources.storage import checkpointed

MAGIC = b"TOKPACK1"
BLOCK_IDS = 1 << 14


def vocabulary_size(path: str) -> int:
    config = vocabulary(path)
    return 1 + max([*config["model"]["vocab"].values(), *(t["id"] for t in config["added_tokens"])])


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype=ids.dtype)) & 1 != 0, bitorder="little").tobytes()


def unpack(data: bytes | memoryview, count: int, bits: int) -> np.ndarray:
    """The ``count`` ids that ``pack`` put into ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    flags = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return (flags.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def file_bytes(doc_ids: list[int | None], ids: list[bytes], bits: int) -> bytes:
    """One file with the ids (little-endian 32-bit) of the given documents."""
    flat = np.frombuffer(b"".join(ids), "<u4")
    starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype("<u8")
    blocks = [pack(flat[i : i + BLOCK_IDS], bits) for i in range(0, len(flat), BLOCK_IDS)]
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in blocks])]).astype("<u8")
    return b"".join([
        MAGIC,
        np.array([len(ids), len(flat), bits, BLOCK_IDS], "<u8").tobytes(),
        np.array([d is not None for d in doc_ids], "u1").tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        starts.tobytes(),
        offsets.tobytes(),
        *blocks,
    ])


class TokenFile:
    """Random access to the ids of one file's bytes."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("no token file")
        docs, self.n_ids, self.bits, self.block_ids = (int(x) for x in np.frombuffer(content, "<u8", 4, 8))
        at = 40
        known = np.frombuffer(content, "u1", docs, at)
        at += docs
        doc_ids = np.frombuffer(content, "<i8", docs, at)
        self.doc_ids = [int(d) if k else None for d, k in zip(doc_ids, known)]
        self.starts = np.frombuffer(content, "<u8", docs + 1, at := at + 8 * docs).astype(np.int64)
        n_blocks = -(-self.n_ids // self.block_ids)
        self._offsets = np.frombuffer(content, "<u8", n_blocks + 1, at := at + 8 * (docs + 1)).astype(np.int64)
        self._data = memoryview(content)[at + 8 * (n_blocks + 1) :]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end``; unpacks only the blocks that hold them."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, (end - 1) // self.block_ids
        parts = [
            unpack(self._data[self._offsets[b] : self._offsets[b + 1]], min(self.block_ids, self.n_ids - b * self.block_ids), self.bits)
            for b in range(first, last + 1)
        ]
        return np.concatenate(parts)[start - first * self.block_ids : end - first * self.block_ids]


@lru_cache(maxsize=2)
def library_encoder(path: str) -> PieceEncoder:
    """Encodes whole texts with the tokenizers library, asking it once for each distinct piece."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path).model
    return PieceEncoder(path, lambda letters: [t.id for t in model.tokenize(letters)])


def write_token_files(
    docs: DataFrame, out: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 1,
    file_ids: int = 8 << 20,
) -> None:
    """Encode every text, append ``end_id``, and write the ids to new files in the folder ``out``.

    Documents follow each other in ascending order of ``doc_id``, those
    without one first; equal ids keep no certain order among themselves.  A
    null text has the end id alone.  A file ends after the document with which
    it reaches ``file_ids`` ids.  An empty table writes no ids.
    """
    bits = max(1, (vocabulary_size(tokenizer) - 1).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = library_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        keys: list[int | None] = []
        ids: list[bytes] = []
        held = 0
        for batch in batches:
            for part in slices(batch, text):
                for key, t in zip(part.column(doc_id).to_pylist(), part.column(text).to_pylist()):
                    keys.append(key)
                    ids.append(encode(t) + end)
                    held += len(ids[-1]) // 4
                    if held >= file_ids:
                        yield pa.RecordBatch.from_arrays([pa.array([file_bytes(keys, ids, bits)], pa.binary())], names=["file"])
                        keys, ids, held = [], [], 0
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([file_bytes(keys, ids, bits)], pa.binary())], names=["file"])

    sorted_docs = (
        docs.select(F.col(doc_id).cast("long").alias(doc_id), text)
        .repartitionByRange(F.col(doc_id).asc_nulls_first())
        .sortWithinPartitions(F.col(doc_id).asc_nulls_first())
    )
    (
        sorted_docs.mapInArrow(run, "file binary")
        .select(F.col("file").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", 1).option("compression", "none").text(out)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the token files in ``folder``.

    Columns: ``doc_id``; ``start``, the number of ids of all documents before
    it in all files; ``n_tokens``; ``ids_crc32`` of its ids as little-endian
    unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                content = content.as_py()
                if not content.startswith(MAGIC):
                    continue
                file = TokenFile(content)
                flat, at = file.ids(0, file.n_ids).astype("<u4"), file.starts.tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(file.doc_ids)),
                    pa.array(file.doc_ids, pa.int64()),
                    pa.array(at[:-1], pa.int64()),
                    pa.array(np.diff(file.starts), pa.int64()),
                    pa.array([zlib.crc32(flat[a:b]) for a, b in zip(at, at[1:])], pa.int64()),
                ], names=["path", "doc_id", "at", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    rows = checkpointed(files.mapInArrow(run, "path string, doc_id long, at long, n_tokens long, ids_crc32 long"))
    part, number = (F.regexp_extract("path", r"/part-(\d+)-[^/]*?-c(\d+)[^/]*$", i).cast("long") for i in (1, 2))
    before = Window.orderBy(part, number).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("path").agg(F.sum("n_tokens").alias("ids"))
    first = totals.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    return rows.join(first, "path").select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
