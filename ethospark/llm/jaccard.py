"""Groups of similar documents by an exact Jaccard join of their word n-grams.

The join runs in two steps.

1. *Who can meet.*  The n-grams of each document are dealt into parts by their
   hash, more parts than two similar documents can have differences.  So at
   least one part is the same in both, and its signature brings them together
   if their sizes fit.
   Small documents use the n-grams with the lowest hashes instead: similar ones
   share at least one of those.  Equal signatures are combined in each task
   before the shuffle, so copies of one text do not pile up.  The documents
   that signatures connect form a family; every link lies inside one.
2. *Who is similar.*  Inside a family the documents are numbered by size.  Each
   n-gram has a list of the documents that hold it, in that order, so a
   document skips the part of every list whose sizes cannot match.  Its overlaps
   with all others are derived from those of the document before it: only lists of
   n-grams that the two do not share are read.  Large families are split into
   pairs of blocks.

Only a spanning set of links leaves a task, never all pairs of a group.
Documents with the same n-grams take part once.  Texts are told apart by a mark
of their own, so a key may repeat with other texts.

N-grams and marks are 64-bit hashes.  The chance that hashing deals a document
into too few parts, and a link is missed, is below one in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.llm.arrow import slices
from ethospark.llm.words import BY_SPACE, mix, words
from ethospark.sources.storage import checkpointed

#: Sets under this size meet by single n-grams, larger ones by parts.
SMALL = 64
STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as ascending hashes; fewer words are one run, none are no run."""
    w = words(texts, BY_SPACE)
    rolled = np.zeros(len(w.hash), np.uint64)
    for k in range(size):
        whole = max(len(rolled) - k, 0)
        rolled[:whole] = rolled[:whole] * STEP + w.hash[k:]
    rolled = mix(rolled)
    out = []
    for a, b in zip(w.first.tolist(), w.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            place = mix(np.arange(1, b - a + 1, dtype=np.uint64))
            out.append(mix((w.hash[a:b] * place).sum(dtype=np.uint64, keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def size_classes(least: int, most: int, share: tuple[int, int]) -> list[tuple[int, int]]:
    """The classes (first size, end) that hold the sizes from ``least`` to ``most``.

    Sizes in a class differ by no more than those of two similar sets can.
    """
    num, den = share
    start, out = 1, []
    while start <= most:
        end = max(start + 1, -(-start * den // num))
        if end > least:
            out.append((start, end))
        start = end
    return out


def signatures(own: np.ndarray, share: tuple[int, int]) -> np.ndarray:
    """Signatures of a set; two similar sets have at least one in common.

    The size class of the smaller set decides how both are dealt into parts, so
    each set does it for all classes that a smaller similar set can have.  Of
    the parts, ordered by size, the first one that is the same in both has no more
    parts before it than there are differences; so only that many and one
    more are needed.  These are the largest parts, which unlike sets hardly share.
    """
    num, den = share
    n = len(own)
    if not n:
        return own
    least, differences = -(-n * num // den), n * (den - num) // num
    spread, out = mix(own + STEP), []
    for start, end in size_classes(least, n, share):
        salt = mix(np.array([start], np.uint64))
        if end <= SMALL:
            out.append(mix(own[: n - least + 1] ^ salt))
            continue
        count = -(-17 * end * (den - num) // (10 * num))
        part = (spread % np.uint64(count)).astype(np.int64)
        sums = np.zeros(count, np.uint64)
        np.add.at(sums, part, spread)
        sizes = np.bincount(part, minlength=count)
        signs = mix(sums ^ mix(np.arange(count, dtype=np.uint64) + salt))
        order = np.lexsort((signs, -sizes))[: differences + 1]
        out.append(signs[order[sizes[order] > 0]])
    return np.concatenate(out)


def star(signs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by signature: the distinct ones, the first key of each, and distinct (key, first key) links between the rest."""
    order = np.lexsort((keys, signs))
    signs, keys = signs[order], keys[order]
    new = np.append(True, signs[1:] != signs[:-1]) if len(signs) else np.zeros(0, bool)
    first = keys[new]
    leader = first[np.cumsum(new) - 1]
    links = np.unique(np.stack([keys, leader], axis=1)[keys != leader], axis=0)
    return signs[new], first, links


def candidates(texts: DataFrame, size: int, share: tuple[int, int], held: int = 1 << 20) -> DataFrame:
    """Sizes of all sets and links that connect families, from a table of ``key``, ``mark`` and ``text``.

    Rows: ``kind`` 0 with ``a`` a mark, ``b`` the set's size, ``print`` its
    fingerprint and ``key``; ``kind`` 1 with a link from the mark ``a`` to ``b``.
    A task holds up to ``held`` signatures at once.
    """
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def emit(bucket: int, *arrays: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([bucket], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in arrays]],
            names=["bucket", "x", "y", "z", "key"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs: list[np.ndarray] = []
        marks: list[np.ndarray] = []
        seen: set[int] = set()
        none = np.zeros(0, np.int64)

        def flush() -> Iterator[pa.RecordBatch]:
            distinct, first, links = star(np.concatenate([*signs, none.view(np.uint64)]), np.concatenate([*marks, none]))
            yield emit(-2, links[:, 0].copy(), links[:, 1].copy(), none, none)
            bucket = (distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            ends = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            for b in np.flatnonzero(np.diff(ends)).tolist():
                yield emit(b, distinct[ends[b] : ends[b + 1]], first[ends[b] : ends[b + 1]], none, none)
            signs.clear()
            marks.clear()
            seen.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                own = shingle_sets(part.column("text"), size)
                prints = mix(np.array([x.sum(dtype=np.uint64) for x in own], np.uint64))
                key, mark = part.column("key").to_numpy(), part.column("mark").to_numpy()
                yield emit(-1, mark, np.array([len(x) for x in own], np.int64), prints, key)
                for i, known in enumerate(prints.tolist()):
                    if len(own[i]) and known not in seen:
                        seen.add(known)
                        signs.append(signatures(own[i], share))
                        marks.append(np.full(len(signs[-1]), mark[i], np.int64))
                if sum(map(len, signs)) > held:
                    yield from flush()
        yield from flush()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: int, a: np.ndarray, b: np.ndarray, *own: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), kind), pa.int32()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 *([pa.array(x, pa.int64()) for x in own] or [pa.nulls(len(a), pa.int64())] * 2)], names=["kind", "a", "b", "print", "key"])

        current, signs, marks = None, [], []
        for batch in batches:
            for bucket, x, y, z, key in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if bucket < 0:
                    long = [np.frombuffer(v, np.int64) for v in (x, y, z, key)]
                    yield rows(0, *long) if bucket == -1 else rows(1, *long[:2])
                    continue
                if bucket != current and signs:
                    yield rows(1, *star(np.concatenate(signs), np.concatenate(marks))[2].T)
                    signs, marks = [], []
                current = bucket
                signs.append(np.frombuffer(x, np.uint64))
                marks.append(np.frombuffer(y, np.int64))
        if signs:
            yield rows(1, *star(np.concatenate(signs), np.concatenate(marks))[2].T)

    signed = texts.select("key", "mark", "text").mapInArrow(sign, "bucket int, x binary, y binary, z binary, key binary")
    spread = F.when(F.col("bucket") < 0, F.xxhash64("x")).otherwise(F.col("bucket").cast("long"))
    dealt = signed.repartition(spread).sortWithinPartitions("bucket")
    return dealt.mapInArrow(meet, "kind int, a bigint, b bigint, print bigint, key bigint")


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each key to the smallest one that the given links connect it with, if that is another."""
    keys, number = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = number[: len(a)], number[len(a) :]
    label, before = np.arange(len(keys)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(before[x], before[y])
        np.minimum.at(label, before[x], least)
        np.minimum.at(label, before[y], least)
        while (label != label[label]).any():
            label = label[label]
    moved = label != np.arange(len(keys))
    return keys[moved], keys[label[moved]]


def contracted(links: DataFrame, held: int) -> DataFrame:
    """Links (``a``, ``b``), ``a`` the larger key, that connect the same keys: each task replaces its own by stars.

    A task takes about ``held`` links at a time.  The last key's link goes on to
    the next lot, so links sorted by ``a`` count as if they were taken at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        waiting: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
        for batch in batches:
            waiting.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            if sum(len(a) for a, _ in waiting) >= held:
                a, b = stars(*map(np.concatenate, zip(*waiting)))
                last = a == waiting[-1][0][-1]
                waiting = [(a[last], b[last])]
                yield rows(a[~last], b[~last])
        yield rows(*stars(*map(np.concatenate, zip(*waiting))))

    return links.select("a", "b").mapInArrow(run, "a bigint, b bigint")


def components(links: DataFrame, held: int = 1 << 20) -> DataFrame:
    """The smallest key that each key of the links (``a``, ``b``) is connected with: ``key``, ``component``.

    Links that repeat each other are contracted first.  In each round a link to a
    key that has smaller neighbours moves on to the smallest of them.  Then the
    links of each larger key meet in one task, which replaces all that it has by
    stars.  The sum of all keys in links falls until only stars are left.  Many keys may be linked to the same one: Spark can split
    that join.  A task takes about ``held`` links at a time; tables of few links
    are written by few tasks, as each round would else leave a file per shuffle partition.
    """
    cores = links.sparkSession.sparkContext.defaultParallelism

    def settled(moved: DataFrame, count: int | None = None) -> DataFrame:
        stars = contracted(moved.repartition("a").sortWithinPartitions("a"), held)
        return checkpointed(stars if count is None else stars.coalesce(max(cores, 8 * count // held)))

    downward = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = settled(downward)
    state = edges.agg(F.count(F.lit(1)), F.sum(F.col("a").cast("decimal(38,0)") + F.col("b"))).first()
    while True:
        least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        moved = edges.join(least, "b", "left").select("a", F.coalesce("m", "b").alias("b"))
        edges = settled(moved, state[0])
        now = edges.agg(F.count(F.lit(1)), F.sum(F.col("a").cast("decimal(38,0)") + F.col("b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("key"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("key"), F.col("b").alias("component"))).distinct()
        state = now


def holders(entries: np.ndarray, count: int, own: np.ndarray, least: int) -> np.ndarray:
    """The sets from ``least`` on that hold the given n-grams, once for each; earlier parts of the lists are not read.

    ``entries`` are the lists of all n-grams one after the other, ascending: n-gram times ``count`` (of sets) plus set.
    """
    base = own * count
    starts, stops = np.searchsorted(entries, base + least), np.searchsorted(entries, base + count)
    sizes = stops - starts
    place = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    return entries[place] - np.repeat(base, sizes)


def similar_pairs(sets: list[np.ndarray], share: tuple[int, int]) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that are connected, by position in ``sets``."""
    num, den = share
    full = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    # similar documents come to stand next to each other: by size, then by the lowest hashes
    order = np.lexsort((np.array([s[0] for s in sets]), full))
    _, number = np.unique(flat, return_inverse=True)
    common = np.bincount(number) > 1
    ends = np.cumsum(full)
    tokens = [number[ends[i] - full[i] : ends[i]] for i in order]
    tokens = [t[common[t]] for t in tokens]
    full = full[order]
    owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    entries = np.sort(np.concatenate(tokens) * len(tokens) + owner)  # of each n-gram in turn, the sets that hold it by size

    def overlaps(own: np.ndarray, least: int) -> np.ndarray:
        """How many of the given n-grams each set from ``least`` on holds."""
        return np.bincount(holders(entries, len(tokens), own, least), minlength=len(tokens))

    label = np.arange(len(tokens))
    links: list[tuple[int, int]] = []
    count, before = None, None
    for x, own in enumerate(tokens):
        least = int(np.searchsorted(full, full[x] * num / den - 1e-6))
        if before is not None:
            more, fewer = np.setdiff1d(own, before, assume_unique=True), np.setdiff1d(before, own, assume_unique=True)
        if before is not None and len(more) + len(fewer) < len(own):
            count = count + overlaps(more, least) - overlaps(fewer, least)
        else:
            count = overlaps(own, least)
        before = own
        shared = count[least:x]
        near = np.flatnonzero(den * shared >= num * (full[least:x] + full[x] - shared)) + least
        groups, member = np.unique(label[near], return_index=True)
        links += [(int(order[x]), int(order[near[m]])) for m in member]
        if len(groups):
            label[x] = groups[0]
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
    return links


def verified_links(members: DataFrame, size: int, share: tuple[int, int]) -> DataFrame:
    """Links (``a``, ``b``) between similar documents of the same ``group``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, sets = None, [], []
        found: list[tuple[int, int]] = []

        def close() -> None:
            if len(sets) > 1:
                found.extend((keys[i], keys[k]) for i, k in similar_pairs(sets, share))
            keys.clear()
            sets.clear()

        def out() -> pa.RecordBatch:
            pairs = np.array(found, np.int64).reshape(-1, 2)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            for part in slices(batch, "text"):
                own = shingle_sets(part.column("text"), size)
                for group, key, s in zip(part.column("group").to_pylist(), part.column("key").to_pylist(), own):
                    if group != current:
                        close()
                        current = group
                    keys.append(key)
                    sets.append(s)
            yield out()
        close()
        yield out()

    dealt = members.select("group", "key", "text").repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(run, "a bigint, b bigint")


def similar_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, share: tuple[int, int] = (80, 100),
    block: int = 2_000_000,
) -> DataFrame:
    """Group documents that are linked by similar sets of word n-grams.

    Two documents are linked if their intersection is at least ``share`` (a
    fraction as two integers) of their union.  One row per document: its key,
    ``n_shingles`` (the size of its set) and ``component_id``, the smallest key
    that links lead to, its own included.  A null or empty text has an empty
    set and is linked with nothing.  Rows without a key are left out; rows that
    repeat a key count as one document with several texts.  A family with more
    than ``block`` n-grams is compared in pairs of blocks.
    """
    number = F.col(key).cast("long")
    texts = docs.where(number.isNotNull()).select(number.alias("key"), F.xxhash64(number, text).alias("mark"), F.col(text).alias("text"))
    rows = checkpointed(candidates(texts, size, share))
    sizes = rows.where("kind = 0").select("key", F.col("a").alias("mark"), F.col("b").alias("n"), "print")
    filled = sizes.where("n > 0")
    firsts = filled.groupBy("print", "n").agg(F.min(F.struct("key", "mark")).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = checkpointed(filled.join(firsts, ["print", "n"]).where("mark != first.mark").select(
        "mark", F.col("first.mark").alias("first"), F.col("key").alias("a"), F.col("first.key").alias("b")))
    family = components(rows.where("kind = 1").select("a", "b").unionByName(copies.select(F.col("mark").alias("a"), F.col("first").alias("b"))))
    distinct = filled.groupBy("mark").agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("times"))
    members = family.withColumnRenamed("key", "mark").join(copies.select("mark").distinct(), "mark", "left_anti").join(distinct, "mark")
    weight = members.groupBy("component").agg(F.count(F.lit(1)).alias("m"), F.ceil(F.sum("n") / block).cast("int").alias("blocks")).where("m > 1")
    placed = members.select("mark", "component").join(weight, "component").withColumn("own", F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (F.col("blocks") == 1) | (k != F.col("own")))
    grouped = placed.select("mark", F.explode(F.transform(others, lambda k: F.xxhash64(
        "component", F.least(k, F.col("own")), F.greatest(k, F.col("own"))))).alias("group"))
    if not distinct.where("times > 1").isEmpty():
        texts = texts.dropDuplicates(["mark"])  # repeated rows, merged in each task before they meet
    links = verified_links(grouped.join(texts, "mark"), size, share)
    found = components(links.unionByName(copies.select("a", "b")))
    joined = sizes.join(found, "key", "left")
    return joined.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))
