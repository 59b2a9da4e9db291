"""Toxicity scores from a linear-chain conditional random field over words.

Only whole documents carry labels, so word labels are derived first: words that
occur in clearly more toxic than clean documents of one half of a labelled
sample are marked in the toxic documents of the other half, and the reverse.  A two-state chain
is fitted to these marks.  Its features are the association of a word and of its
neighbours with toxic documents; its transitions let spans grow beyond single
words.  Scoring runs the forward-backward recursion over every word of every
text, and a logistic curve turns the marginals into a document score.

The model is a few numbers and a word list of bounded length.  It is fitted on
the Spark driver from a bounded sample and applied in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.llm.arrow import add_columns, text_offsets
from ethospark.llm.words import BY_SIGN, Words, mix, words

#: Words in a chain that the weights are fitted on, and in a row that is scored at once.
CHAIN = 64
#: Least log odds of a word for each level from 1 on; level 0 are all words not listed.
LEVELS = np.array([1.0, 2.0, 3.0, 4.0])


class Model(NamedTuple):
    """Listed words (hashes, ascending) with their levels, the chain's weights and the document curve."""

    terms: np.ndarray
    levels: np.ndarray
    emit: np.ndarray  # (3, levels): weight of the previous, own and next word's level for the toxic state
    move: np.ndarray  # (2, 2): from state, to state
    curve: np.ndarray  # constant, largest marginal, log of 1 + expected toxic words


def word_levels(hashes: np.ndarray, terms: np.ndarray, levels: np.ndarray) -> np.ndarray:
    if not len(terms):
        return np.zeros(len(hashes), np.int8)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, levels[at], 0).astype(np.int8)


def emissions(level: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Weight of the toxic state for each word of a (chains, words) table of levels; -1 stands for no word."""
    padded = np.pad(np.maximum(level, 0), ((0, 0), (1, 1)))
    return emit[0][padded[:, :-2]] + emit[1][padded[:, 1:-1]] + emit[2][padded[:, 2:]]


def marginals(level: np.ndarray, emit: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: each word's chance of the toxic state, and of each transition.

    The second array has the expected number of each (from, to) transition.
    """
    n, length = level.shape
    real = level >= 0
    weight = np.stack([np.ones((n, length)), np.exp(emissions(level, emit))], axis=2)
    step = np.exp(move)
    ahead = np.empty((n, length, 2))
    ahead[:, 0] = weight[:, 0]
    for t in range(1, length):
        x = ahead[:, t - 1] @ step * weight[:, t]
        x /= x.sum(axis=1, keepdims=True)
        ahead[:, t] = np.where(real[:, t, None], x, ahead[:, t - 1])
    back = np.ones((n, 2))
    chance = np.zeros((n, length))
    moves = np.zeros((2, 2))
    for t in range(length - 1, -1, -1):
        both = ahead[:, t] * back
        chance[:, t] = np.where(real[:, t], both[:, 1] / both.sum(axis=1), 0)
        if t:
            out = weight[:, t] * back
            pair = ahead[:, t - 1, :, None] * step * out[:, None, :]
            moves += (pair / pair.sum(axis=(1, 2), keepdims=True))[real[:, t]].sum(axis=0)
            x = out @ step.T
            back = np.where(real[:, t, None], x / x.sum(axis=1, keepdims=True), back)
    return chance, moves


def chains(level: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into chains: table of levels (-1 beyond the end), each chain's first word, each text's first chain."""
    sizes = np.diff(first)
    per_text = -(-sizes // CHAIN)
    text_at = np.concatenate([[0], np.cumsum(per_text)])
    owner = np.repeat(np.arange(len(sizes)), per_text)
    start = first[owner] + CHAIN * (np.arange(len(owner)) - text_at[owner])
    place = start[:, None] + np.arange(CHAIN)
    inside = place < first[owner + 1][:, None]
    return np.where(inside, level[np.minimum(place, max(len(level) - 1, 0))] if len(level) else 0, -1).astype(np.int8), start, text_at


def carried(weight: np.ndarray, opens: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The odds of the toxic state at each word by all words before it in its text; 1 where a text opens.

    The words are cut into rows of equal length that advance side by side.  Each
    row starts from the end of the one before, and is computed again until that end
    no longer changes, so the cuts leave no trace.
    """
    rows = -(-len(weight) // CHAIN)
    fill = rows * CHAIN - len(weight)
    weights = np.pad(weight, (0, fill), constant_values=1).reshape(-1, CHAIN).T
    first = np.pad(opens, (0, fill), constant_values=True).reshape(-1, CHAIN).T
    out, start, end = np.ones((CHAIN, rows)), np.ones(rows), np.ones(rows)
    todo = np.arange(rows)
    while len(todo):
        odds, own, new = start[todo], weights[:, todo], first[:, todo]
        for t in range(CHAIN):
            odds = np.where(new[t], 1, odds)
            out[t, todo] = odds
            odds = own[t] * odds
            odds = (step[0, 1] + step[1, 1] * odds) / (step[0, 0] + step[1, 0] * odds)
        end[todo] = odds
        todo = 1 + np.flatnonzero(np.abs(end[:-1] - start[1:]) > 1e-12 * end[:-1])
        start[todo] = end[todo - 1]
    return out.T.ravel()[: len(weight)]


def tag(level: np.ndarray, first: np.ndarray, emit: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Each word's chance of being toxic, by all words of its text."""
    opens, closes = np.zeros(len(level), bool), np.zeros(len(level), bool)
    filled = np.diff(first) > 0
    opens[first[:-1][filled]] = True
    closes[first[1:][filled] - 1] = True
    before, after = np.where(opens, 0, np.roll(level, 1)), np.where(closes, 0, np.roll(level, -1))
    weight, step = np.exp(emit[0][before] + emit[1][level] + emit[2][after]), np.exp(move)
    odds = weight * carried(weight, opens, step) * carried(weight[::-1], closes[::-1], step.T)[::-1]
    return odds / (1 + odds)


def summary(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: one, the largest chance of a word, and the log of 1 + the expected number of toxic words.

    Chances under a tenth are left out of the sum; else they would add up in long texts.
    """
    total = np.concatenate([[0.0], np.cumsum(np.where(chance >= 0.1, chance, 0))])
    most = np.zeros(len(first) - 1)
    filled = np.diff(first) > 0
    if filled.any():
        most[filled] = np.maximum.reduceat(chance, first[:-1][filled])
    return np.stack([np.ones(len(most)), most, np.log1p(np.maximum(total[first[1:]] - total[first[:-1]], 0))], axis=1)


def associations(w: Words, toxic: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` words tied most to toxic texts, and their levels.

    A word's toxic texts count only as far as it stands between different
    neighbours in them, so that near copies of one text do not add up.  Words
    are listed only where chance would hardly explain a single one of them.
    """
    owner = np.repeat(np.arange(len(toxic), dtype=np.uint64), np.diff(w.first))
    padded = np.pad(w.hash, 1)
    context = mix(padded[:-2]) ^ padded[2:]
    bad_words = toxic[owner.astype(np.int64)]
    terms = np.unique(w.hash)

    def distinct(group: np.ndarray, rows: np.ndarray) -> np.ndarray:
        own = w.hash[rows]
        once = np.unique(own ^ mix(group[rows]), return_index=True)[1]
        return np.bincount(np.searchsorted(terms, own[once]), minlength=len(terms))

    bad = np.minimum(distinct(owner, bad_words), distinct(context, bad_words))
    good = distinct(owner, ~bad_words)
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    seen = np.maximum(bad + good, 1)
    surprise = bad * np.log(np.maximum(bad, 1) / seen / share) + good * np.log(np.maximum(good, 1) / seen / (1 - share))
    level = np.where((bad >= least) & (surprise > np.log(len(terms) + 1)), np.searchsorted(LEVELS, odds, side="right"), 0)
    chosen = np.sort(np.lexsort((terms, -odds * (level > 0)))[: min(most, int((level > 0).sum()))])
    return terms[chosen], level[chosen]


def fit_chain(table: np.ndarray, marks: np.ndarray, rounds: int = 150, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights with the highest likelihood of the marks, with a small penalty on large ones (Adam steps)."""
    n_levels = len(LEVELS) + 1
    real = table >= 0
    padded = np.pad(np.maximum(table, 0), ((0, 0), (1, 1)))
    views = [padded[:, :-2], padded[:, 1:-1], padded[:, 2:]]
    count = lambda x: np.stack([np.bincount(v[real], x[real], n_levels) for v in views])
    both = real[:, 1:]
    code = (2 * marks[:, :-1] + marks[:, 1:])[both].astype(np.int64)
    seen_emit, seen_move = count(marks.astype(float)), np.bincount(code, minlength=4).reshape(2, 2)
    weights = np.zeros(3 * n_levels + 4)
    weights[n_levels] = -4.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):
        emit, move = weights[:-4].reshape(3, n_levels), weights[-4:].reshape(2, 2)
        chance, moves = marginals(table, emit, move)
        slope = np.concatenate([(seen_emit - count(chance)).ravel(), (seen_move - moves).ravel()]) / len(table) - 1e-3 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return weights[:-4].reshape(3, n_levels), weights[-4:].reshape(2, 2)


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w))
        w = w + np.linalg.solve(curvature, x.T @ (y - p) - 0.1 * w)
    return w


def fit(texts: list[str | None], toxic: list[bool], least: int = 3, most_words: int = 20_000, most_chains: int = 1_500) -> Model:
    """Fit the model on labelled texts.

    Equal texts count once, with the label that most of them have (toxic in a
    tie).  The word list and the document curve use all texts; the chain's
    weights are fitted on up to ``most_chains`` chains with listed words and as
    many without, drawn at random with a fixed seed.  With too few toxic or clean texts to fill both halves, every score is
    the share of toxic ones.
    """
    votes: dict[str, int] = {}
    for t, y in zip(texts, toxic):
        votes[t or ""] = votes.get(t or "", 0) + (1 if y else -1)
    distinct = sorted(votes)
    y = np.array([votes[t] >= 0 for t in distinct], bool)
    half = np.arange(len(distinct)) % 2 == 0
    if y[half].all() or y[~half].all() or not y[half].any() or not y[~half].any():
        share = np.clip(y.mean() if len(y) else 0.0, 0.01, 0.99)
        none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((3, len(LEVELS) + 1)), np.zeros((2, 2))
        return Model(*none, np.array([np.log(share / (1 - share)), 0, 0]))
    parts = {side: words(pa.array([t for t, h in zip(distinct, half) if h == side], pa.string()), BY_SIGN) for side in (True, False)}
    tables, marks, tagged = [], [], []
    for side, w in parts.items():
        level = word_levels(w.hash, *associations(parts[not side], y[half != side], least, most_words))
        labels = y[half == side]
        table, start, _ = chains(level.astype(np.int8), w.first)
        toxic_word = (level > 0) & np.repeat(labels, np.diff(w.first))
        tables.append(table)
        marks.append((table >= 0) & toxic_word[np.minimum(start[:, None] + np.arange(CHAIN), len(level) - 1)])
        tagged.append((level, w.first, labels))
    table, mark = np.concatenate(tables), np.concatenate(marks)
    # the chain has few weights: some chains with listed words and some without are enough
    order, has_listed = np.random.default_rng(0).permutation(len(table)), table.max(axis=1) > 0
    chosen = np.concatenate([order[has_listed[order] == listed][:most_chains] for listed in (True, False)])
    emit, move = fit_chain(table[chosen], mark[chosen])
    x = np.concatenate([summary(tag(level, first, emit, move), first) for level, first, _ in tagged])
    curve = fit_curve(x, np.concatenate([labels for _, _, labels in tagged]).astype(float))
    return Model(*associations(words(pa.array(distinct, pa.string()), BY_SIGN), y, least, most_words), emit, move, curve)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    most_toxic: int = 2_000, most_clean: int = 3_000,
) -> Model:
    """Fit on a sample of labelled documents: up to ``most_toxic`` and ``most_clean``, in the order of a hash of the key.

    Only the sampled rows' keys are joined with the documents, so the join
    needs no shuffle of texts, and the driver holds no more than the sample.
    """
    order = F.xxhash64(F.col(key)), F.col(key)
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, (F.col(label) == 1).alias("_toxic"))
    chosen = known.where("_toxic").orderBy(*order).limit(most_toxic).unionByName(
        known.where("not _toxic").orderBy(*order).limit(most_clean))
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(text, "_toxic").collect()
    return fit([r[0] for r in rows], [r[1] for r in rows])


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic_spans``, character ranges of words that are likelier toxic than not.

    Null and empty texts have no words: they get the score of a text without
    toxic words and no spans.  Columns of these names are replaced; everything
    else, repeated rows included, passes through.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        w = words(texts, BY_SIGN)
        chance = tag(word_levels(w.hash, model.terms, model.levels), w.first, model.emit, model.move)
        score = 1 / (1 + np.exp(-np.clip(summary(chance, w.first) @ model.curve, -30, 30)))
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        raw, at = text_offsets(texts)
        hits = np.flatnonzero(chance >= 0.5)
        for k, d in zip(hits.tolist(), (np.searchsorted(w.first, hits, side="right") - 1).tolist()):
            if spans[d] and spans[d][-1]["k"] == k - 1:
                spans[d][-1] |= {"k": k, "end": int(w.end[k])}
            else:
                spans[d].append({"k": k, "start": int(w.start[k]), "end": int(w.end[k])})
        for d, own in enumerate(spans):
            if own:  # bytes to characters: continuation bytes do not count
                chars = np.concatenate([[0], np.cumsum((raw[at[d] : at[d + 1]] & 0xC0) != 0x80)])
                spans[d] = [{c: int(chars[s[c] - at[d]]) for c in ("start", "end")} for s in own]
        return [pa.array(score, pa.float64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]

    return add_columns(docs, text, "score double, toxic_spans array<struct<start:bigint,end:bigint>>", lambda: run)
