"""Score texts for toxicity with a factorization machine over hashed words.

Every word present in a text is a feature.  Beside a weight per word, the
model learns a short vector per word whose products weigh pairs of words, so
that an insult next to a mention of a group can count for more than both alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.llm.texts import map_texts, split_words

HASH_BITS = 20
TRAINING_ROWS = 20_000
BATCH_ROWS = 512


@dataclass(frozen=True)
class FactorizationMachine:
    """``slots`` maps a hashed word to its feature (-1: not seen in training); one weight and one vector per feature."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        """Probability of the positive label for a text's distinct hashed words."""
        x = self.slots[terms]
        x = np.unique(x[x >= 0])
        v = self.factors[x]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())
        return float(_sigmoid(self.bias + float(self.weights[x].sum()) + pairs))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def hashed_words(text: bytes) -> np.ndarray:
    """Distinct words of a text, hashed."""
    words = set(split_words(text))
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) & np.uint32((1 << HASH_BITS) - 1)


def _batches(terms: list[np.ndarray], labels: np.ndarray, slots: np.ndarray, order: np.ndarray) -> list[tuple]:
    """Sparse mini-batches: their words, each entry's word and row, the first entry of each row, and the labels."""
    made = []
    for rows in np.array_split(order, math.ceil(len(order) / BATCH_ROWS)):
        sizes = np.array([len(terms[r]) for r in rows])
        words, at = np.unique(slots[np.concatenate([terms[r] for r in rows])], return_inverse=True)
        made.append((words, at.astype(np.int32), np.repeat(np.arange(len(rows), dtype=np.int32), sizes),
                     np.cumsum(sizes) - sizes, labels[rows]))
    return made


def fit(terms: list[np.ndarray], labels: np.ndarray, factors: int = 4, steps: int = 800, seed: int = 7) -> FactorizationMachine:
    """Fit weights and vectors of all words by proximal Adam over sparse mini-batches.

    Every word of the texts takes part, however little it tells alone.  What
    chance would give a word of its frequency is held back by a penalty, which
    eases as its weight and vector grow; that of the vectors is higher for longer
    texts, which have more pairs.  Without rows of both labels the model gives
    every text the base rate.
    """
    n = len(labels)
    share = float(labels.mean()) if n else 0.0
    prior = min(max(share, 1e-3), 1 - 1e-3)
    bias = float(np.log(prior / (1 - prior)))
    if share in (0.0, 1.0):
        return FactorizationMachine(np.full(1 << HASH_BITS, -1, np.int32), bias, np.zeros(0), np.zeros((0, factors)))
    terms = [np.unique(t) for t in terms]
    seen = np.bincount(np.concatenate(terms), minlength=1 << HASH_BITS)
    slots = np.where(seen > 0, np.cumsum(seen > 0) - 1, -1).astype(np.int32)
    rng = np.random.default_rng(seed)
    batches = _batches(terms, labels, slots, rng.permutation(n))
    spread = np.sqrt(share * (1 - share) * seen[seen > 0])
    params = np.zeros((len(spread), 1 + factors), np.float32)
    params[:, 1:] = rng.normal(0, 0.01, (len(spread), factors))
    # A word's penalty applies only in the batches that have it, so it is larger where these are few.
    turns = np.bincount(np.concatenate([b[0] for b in batches]), minlength=len(spread))
    penalty = (np.stack([2 * (spread + 1), 4 * (seen.sum() / n + spread)]) * len(batches) / (n * turns)).astype(np.float32)
    first, second = np.zeros_like(params), np.zeros_like(params)
    order = np.concatenate([rng.permutation(len(batches)) for _ in range(math.ceil(steps / len(batches)))])
    for step, b in enumerate(order):
        words, at, row, starts, wanted = batches[b]
        rate = 0.02 * (1 - 0.95 * step / len(order))
        p = params[words]
        sums, squares = np.zeros((len(wanted), 1 + factors), np.float32), np.zeros(len(wanted), np.float32)
        full = np.diff(np.append(starts, len(at))) > 0
        if full.any():
            sums[full] = np.add.reduceat(p[at], starts[full])
            squares[full] = np.add.reduceat((p[:, 1:] ** 2).sum(axis=1)[at], starts[full])
        z = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
        error = (_sigmoid(z) - wanted) / len(wanted)
        pull = np.bincount(at, error[row], len(words))
        grads = np.stack([pull, *[np.bincount(at, (error * sums[:, f])[row], len(words)) - pull * p[:, f]
                                  for f in range(1, 1 + factors)]], axis=1)
        first[words] = mean = 0.9 * first[words] + 0.1 * grads
        second[words] = square = 0.99 * second[words] + 0.01 * grads ** 2
        pace = rate / (np.sqrt(square) + 1e-4)
        p = p - pace * mean
        proof = np.stack([np.abs(p[:, 0]), np.sqrt(p[:, 0] ** 2 + 0.1 * (p[:, 1:] ** 2).sum(axis=1))])
        alone, paired = penalty[:, words] * 0.2 / (0.2 + proof)
        p[:, 0] = np.sign(p[:, 0]) * np.maximum(np.abs(p[:, 0]) - pace[:, 0] * alone, 0)
        p[:, 1:] /= 1 + pace[:, 1:] * paired[:, None]
        params[words] = p
        bias -= 5 * rate * float(error.sum())
    return FactorizationMachine(slots, bias, params[:, 0], params[:, 1:])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on a sample of at most ``max_rows`` labelled rows, chosen by a hash of their id.

    Labels must be 0 or 1; rows with another or no label are left out, and so
    are labels whose document is missing.  A document with several labels
    counts once for each; of several documents with one id, one is taken.
    """
    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen.select("_id").distinct()), "_id")
    words = map_texts(rows, "_text", lambda texts: [(np.sort(hashed_words(t)).tobytes(),) for t in texts], "terms binary", ["_id"])
    found = (words.groupBy("_id").agg(F.min("terms").alias("terms")).join(F.broadcast(chosen), "_id")
             .toPandas().sort_values(["_id", "_label"], kind="stable"))
    return fit([np.frombuffer(t, np.uint32) for t in found["terms"]], found["_label"].to_numpy(float))


def score_texts(docs: DataFrame, model: FactorizationMachine, text_col: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """Append ``score``, the probability that a text is toxic, to every row.

    Only the text is an input.  Null and empty texts have no words and get the
    model's base score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: Iterable[bytes]) -> list[tuple]:
        return [(shared.value.score(hashed_words(t)),) for t in texts]

    return map_texts(docs, text_col, scores, "score double", keep)
