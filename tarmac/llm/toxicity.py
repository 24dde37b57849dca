"""Severity of toxic language by cumulative-link ordinal regression.

Grades run from 0 (not toxic) to 3. One set of word weights gives a text its position on a single
scale, and ordered thresholds cut the scale into grades, so every grade learns from all the others'
rows. Labels only say toxic or not; the grade of a toxic training text follows from how many words
it has that are typical of toxic texts (``GRADE_WORDS``).

Defined results: null and empty texts sit at the bottom of the scale; without toxic training rows
no text is toxic; a word counts the same in a short and a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import HASH_BITS, Memo, hash_sample, keep_texts, looked_up, map_texts, trainable, word_code

#: Labelled documents that the regression is fitted on at most.
TRAINING_ROWS = 10_000
#: Typical words that a toxic text must have for grades 2 and 3.
GRADE_WORDS = (3, 6)
#: Standard errors by which a word's share of toxic texts must exceed its share of others to be a feature.
TYPICAL = 6.0
#: Distinct words, chosen by hash, that training texts must share to count as copies.
LIKE = 6
#: A text is toxic if a grade above 0 is at least this likely.
REJECT = 0.5

WORDS = 1 << HASH_BITS


@dataclass
class SeverityModel:
    """weights by hashed word; thresholds in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, position: np.ndarray) -> np.ndarray:
        """For every text, the probability of a grade above 0, above 1 and above 2."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - position[:, None], -500, 500)))


class _Words:
    """Distinct hashed words of each text, with log2(1 + count)."""

    def __init__(self) -> None:
        self.memo = Memo(word_code)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        doc, code = looked_up(texts, self.memo)
        self.memo.trim()
        pairs, counts = np.unique(doc * WORDS + code % WORDS, return_counts=True)
        return pairs // WORDS, pairs % WORDS, np.log2(1 + counts)


def typical_words(row: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Hashed words found in a larger share of toxic texts than of others, by ``TYPICAL`` standard errors."""
    bad, all_rows = toxic.sum(), len(toxic)
    if bad in (0, all_rows):
        return np.zeros(0, np.int64)
    among_bad, among_all = np.bincount(word, toxic[row], WORDS), np.bincount(word, minlength=WORDS)
    share = among_all / all_rows
    error = np.sqrt(share * (1 - share) * (1 / bad + 1 / (all_rows - bad)))
    apart = among_bad / bad - (among_all - among_bad) / (all_rows - bad)
    return np.flatnonzero((error > 0) & (apart > TYPICAL * error))


def one_of_copies(row: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
    """Numbers of texts such that of copies and near copies, which would vote for their own rare words
    together, about one is left: the first of those whose ``LIKE`` least scrambled hashes are the same."""
    scrambled = word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.lexsort((scrambled, row))
    row, scrambled = row[order], scrambled[order]
    first = np.searchsorted(row, np.arange(n))
    pair = [np.where(first + i < np.searchsorted(row, np.arange(n), "right"), scrambled[np.minimum(first + i, len(row) - 1)], 0) for i in range(LIKE)]
    return np.sort(np.unique(np.stack(pair, axis=1), axis=0, return_index=True)[1])


def _regress(row, feature, value, grade: np.ndarray, n_features: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, by gradient ascent with momentum."""
    n, weights = len(grade), np.zeros(n_features)
    base, gaps = 2.0, np.zeros(len(GRADE_WORDS))
    moved = np.zeros(n_features + 1 + len(gaps))
    for _ in range(steps):
        thresholds = base + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        position = np.bincount(row, weights[feature] * value, n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        with np.errstate(over="ignore"):
            below = 1 / (1 + np.exp(position - edges[grade]))
            above = 1 / (1 + np.exp(position - edges[grade + 1]))
        likely = np.maximum(above - below, 1e-9)
        toward = above + below - 1
        down, up = below * (1 - below) / likely, above * (1 - above) / likely
        edge = np.bincount(grade, up, len(edges) - 1)[:-1] - np.bincount(grade, down, len(edges) - 1)[1:]
        later = np.cumsum(edge[::-1])[::-1]
        gradient = np.concatenate([np.bincount(feature, toward[row] * value, n_features), [edge.sum()], later[1:] * np.exp(gaps)]) / n
        gradient[:n_features] -= 1e-4 * weights
        moved = 0.9 * moved + gradient
        weights += 2.0 * moved[:n_features]
        base += 0.5 * moved[n_features]
        gaps += 0.5 * moved[n_features + 1 :]
    return weights, base + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on at most ``rows`` of the labelled documents; ``label`` is 1 for toxic texts."""
    chosen = hash_sample(labels.where(F.col(label).isNotNull()).select("doc_id", label), "doc_id", rows)
    known = {r["doc_id"]: r[label] for r in chosen.collect()}
    texts = trainable(docs).select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id")

    def packed():
        read = _Words()

        def work(part: list[str]) -> dict:
            row, word, value = read(part)
            cuts = np.cumsum(np.bincount(row, minlength=len(part)))[:-1]
            split = lambda a, kind: [x.astype(kind).tobytes() for x in np.split(a, cuts)]
            return {"words": split(word, np.int32), "amounts": split(value, np.float32)}

        return work

    sample = map_texts(texts, "words binary, amounts binary", packed).collect()
    nothing = SeverityModel(np.zeros(WORDS, np.float32), np.array([20.0, 21.0, 22.0]))
    if not sample:
        return nothing
    words = [np.frombuffer(r["words"], np.int32) for r in sample]
    row, word = np.repeat(np.arange(len(words)), [len(w) for w in words]), np.concatenate(words)
    value = np.concatenate([np.frombuffer(r["amounts"], np.float32) for r in sample])
    toxic = np.array([float(known[r["doc_id"]]) for r in sample])
    alone = one_of_copies(row, word, len(toxic))
    place = np.full(len(toxic), -1)
    place[alone] = np.arange(len(alone))
    taken = place[row] >= 0
    typical = typical_words(place[row][taken], word[taken], toxic[alone])
    if not len(typical):
        return nothing
    feature = np.searchsorted(typical, word).clip(max=len(typical) - 1)
    held = typical[feature] == word
    row, feature, value = row[held], feature[held], value[held]
    found = np.bincount(row, np.exp2(value) - 1, len(toxic)).round()
    grade = np.where(toxic > 0, 1 + np.searchsorted(GRADE_WORDS, found, side="right"), 0)
    by_feature, thresholds = _regress(row, feature, value, grade, len(typical))
    nothing.weights[typical] = by_feature
    return SeverityModel(nothing.weights, thresholds)


def _grader(sent: Broadcast, reject: float):
    read = _Words()

    def work(texts: list[str]) -> dict:
        row, word, value = read(texts)
        exceeds = sent.value.exceeds(np.bincount(row, sent.value.weights[word] * value, len(texts)))
        return {
            "severity": exceeds.sum(axis=1),
            "grade": (exceeds >= reject).sum(axis=1, dtype=np.int32),
            "toxic": exceeds[:, 0] >= reject,
        }

    return work


def grade(docs: DataFrame, model: SeverityModel, reject: float = REJECT) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 3), grade and toxic of every document.

    The grade is the highest that the text reaches with a probability of ``reject`` or more, so ``toxic`` says whether it is above 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "severity double, grade int, toxic boolean", lambda: _grader(sent, reject))


def without_toxic(docs: DataFrame, model: SeverityModel, reject: float = REJECT) -> DataFrame:
    """The documents that aren't toxic, with all their columns. Nothing is shuffled."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        work = _grader(sent, reject)
        return lambda texts: ~work(texts)["toxic"]

    return keep_texts(docs, start)
