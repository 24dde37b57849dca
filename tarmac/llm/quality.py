"""Document quality by a factorisation machine.

The features of a text are its hashed words, statistics of its structure (shares of capitals,
symbols, digits and repeated words, length) and, where given, numeric metadata, each cut into
levels. The machine adds a weight for every feature and, for every pair, the product of their
low-rank factors. It never visits the pairs: their sum is half of (square of the sum - sum of
the squares), factor by factor, so a text costs time in proportion to its words.

Defined results: null and empty texts have length and repetition levels only and are scored like
any other; with no labelled rows every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import CAPITALS, DIGIT, NO_LETTER, SYMBOL, Memo, hash_sample, looked_up, map_texts, word_code

#: Labelled documents that the machine is fitted on at most.
TRAINING_ROWS = 5_000
#: A text's quality counts as good from this score on.
ACCEPT = 0.3

WORD_COLUMNS = 1 << 12
LEVELS = 10
FACTORS = 4
STATISTICS = 9
#: Numeric columns that a machine can take as metadata at most.
METADATA = 4
COLUMNS = WORD_COLUMNS + (STATISTICS + METADATA) * LEVELS


def _level(share: np.ndarray) -> np.ndarray:
    """A share of 0 to 1 as one of ``LEVELS`` levels, finer near 0."""
    return np.clip(np.ceil(np.sqrt(share) * (LEVELS - 1)), 0, LEVELS - 1).astype(np.int64)


class Features:
    """Turns texts into (text number, column, value) triples."""

    def __init__(self) -> None:
        self.memo = Memo(word_code)

    def __call__(self, texts: list[str], *metadata: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(texts)
        doc, code = looked_up(texts, self.memo)
        self.memo.trim()
        total = np.bincount(doc, minlength=n)
        least = np.maximum(total, 1)
        again = np.zeros(len(doc), bool)
        again[1:] = (doc[1:] == doc[:-1]) & (code[1:] == code[:-1])
        pairs, counts = np.unique(doc * WORD_COLUMNS + code % WORD_COLUMNS, return_counts=True)
        row, column = np.divmod(pairs, WORD_COLUMNS)
        chars = np.array([len(t) for t in texts], np.float64)
        lines = [t.split("\n") for t in texts]
        levels = [
            *(_level(np.bincount(doc, (code & mark) > 0, n) / least) for mark in (CAPITALS, SYMBOL, DIGIT, NO_LETTER)),
            _level(np.bincount(doc, again, n) / least),
            _level(1 - np.bincount(row, minlength=n) / least),
            _level(np.array([1 - len(set(x)) / len(x) for x in lines])),
            np.minimum(np.log2(total + 1), LEVELS - 1).astype(np.int64),
            np.minimum(chars / least / 2, LEVELS - 1).astype(np.int64),
            *(np.array([0 if not x or x < 0 else min(1 + int(np.log10(1 + x) * 1.5), LEVELS - 1) for x in m], np.int64) for m in metadata),
        ]
        value = np.log1p(counts)
        value /= np.sqrt(np.bincount(row, value**2, n))[row]
        every = np.arange(n)
        return (
            np.concatenate([row, *[every] * len(levels)]),
            np.concatenate([column, *(WORD_COLUMNS + i * LEVELS + x for i, x in enumerate(levels))]),
            np.concatenate([value, np.ones(n * len(levels))]),
        )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def margins(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of each text, and its sum of factors (which the fit needs again)."""
        sums = np.stack([np.bincount(row, f[column] * value, n) for f in self.factors])
        squares = np.bincount(row, (self.factors**2).sum(axis=0)[column] * value**2, n)
        linear = np.bincount(row, self.weights[column] * value, n)
        return self.bias + linear + ((sums**2).sum(axis=0) - squares) / 2, sums


def _descend(model: FactorisationMachine, x: tuple, good: np.ndarray, steps: int, decay: float) -> None:
    """Lower the log loss by Adam over all rows at once."""
    row, column, value = x
    n, parameters = len(good), np.concatenate([[model.bias], model.weights, model.factors.ravel()])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        margin, sums = model.margins(row, column, value, n)
        error = (1 / (1 + np.exp(-margin)) - good) / n
        pull = error[row] * value
        slopes = [np.bincount(column, pull * (s[row] - f[column] * value), COLUMNS) for s, f in zip(sums, model.factors, strict=True)]
        gradient = np.concatenate([[error.sum()], np.bincount(column, pull, COLUMNS), *slopes])
        gradient[1:] += decay * parameters[1:]
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        parameters -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        model.bias, model.weights = parameters[0], parameters[1 : COLUMNS + 1]
        model.factors = parameters[COLUMNS + 1 :].reshape(FACTORS, COLUMNS)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: tuple[str, ...] = (),
    rows: int = TRAINING_ROWS,
    steps: int = 80,
    decay: float = 1e-3,
) -> FactorisationMachine:
    """Fit on at most ``rows`` of the labelled documents; ``label`` is 1 for good texts, 0 for bad ones.

    ``metadata`` names up to ``METADATA`` numeric columns of ``docs`` that count as features too.
    """
    if len(metadata) > METADATA:
        raise ValueError(f"at most {METADATA} metadata columns")
    model = FactorisationMachine(0.0, np.zeros(COLUMNS), np.random.default_rng(7).normal(0, 0.01, (FACTORS, COLUMNS)), metadata)
    chosen = hash_sample(labels.where(F.col(label).isNotNull()).select("doc_id", label), "doc_id", rows)
    known = {r["doc_id"]: r[label] for r in chosen.collect()}
    texts = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen.select("doc_id")), "doc_id")

    def packed():
        read = Features()

        def work(part: list[str], *numbers: list) -> dict:
            row, column, value = read(part, *numbers)
            order = np.argsort(row, kind="stable")
            cuts = np.cumsum(np.bincount(row, minlength=len(part)))[:-1]
            split = lambda a, kind: [x.astype(kind).tobytes() for x in np.split(a[order], cuts)]
            return {"columns": split(column, np.int32), "amounts": split(value, np.float32)}

        return work

    sample = map_texts(texts, "columns binary, amounts binary", packed, metadata).collect()
    if not sample:
        return model
    columns = [np.frombuffer(r["columns"], np.int32) for r in sample]
    row = np.repeat(np.arange(len(sample)), [len(c) for c in columns])
    value = np.concatenate([np.frombuffer(r["amounts"], np.float32) for r in sample]).astype(np.float64)
    good = np.array([float(known[r["doc_id"]]) for r in sample])
    _descend(model, (row, np.concatenate(columns), value), good, steps, decay)
    return model


def score(docs: DataFrame, model: FactorisationMachine, accept: float = ACCEPT) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from ``accept`` on) of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        read = Features()

        def work(texts: list[str], *numbers: list) -> dict:
            margin, _ = sent.value.margins(*read(texts, *numbers), len(texts))
            scores = 1 / (1 + np.exp(-margin))
            return {"score": scores, "predicted": (scores >= accept).astype(np.int32)}

        return work

    return map_texts(docs, "score double, predicted int", start, model.metadata)
