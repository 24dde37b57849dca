"""Language identification by word frequency, backing off to character n-grams.

Each word of a text votes with its log frequency in every language. A word never seen in
training takes the mean log frequency of its character n-grams instead: those of the longest
length of which the model knows any. The language with the highest sum wins. In scripts without
spaces a whole paragraph is one word, so n-grams are taken from all of it.

Defined results: a null text and a text without letters are ``und`` with score 0; so is every
text when nothing could be learned. Equal sums go to the language first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import Memo, hash_sample, looked_up, map_texts, trainable

UNKNOWN = "und"
#: Labelled documents that the model is fitted on at most.
TRAINING_ROWS = 3_000
#: Lengths of character n-grams, tried in this order.
GRAM_LENGTHS = (4, 3, 2, 1)
#: Times that a word must occur in the training texts to be known as a word.
LEAST_COUNT = 2

#: Rows of words by language, the most frequent ones, that the model is made from at most, and letters of the pieces
#: that longer runs (in scripts without spaces) are counted in.
MODEL_WORDS = 500_000
PIECE = 64

_LETTERS = regex.compile(r"\p{L}+")


def letters_of(word: str) -> str:
    return "".join(_LETTERS.findall(word)).lower()


def grams(word: str, n: int) -> Iterator[str]:
    marked = f"^{word}$"
    return (marked[i : i + n] for i in range(len(marked) - n + 1))


@dataclass
class LanguageModel:
    """languages, and for each known word and n-gram its log frequency in each of them."""

    languages: list[str]
    words: dict[str, tuple[float, ...]] = field(default_factory=dict)
    grams: dict[int, dict[str, tuple[float, ...]]] = field(default_factory=dict)

    def votes(self, word: str) -> tuple[float, ...]:
        """Log frequencies of one word, or the means over the longest of its n-grams that are known."""
        if (known := self.words.get(word)) is not None:
            return known
        for n in GRAM_LENGTHS:
            found = [v for g in grams(word, n) if (v := self.grams[n].get(g)) is not None]
            if found:
                return tuple(sum(map(itemgetter(i), found)) / len(found) for i in range(len(self.languages)))
        return (0.0,) * len(self.languages)


def _log_frequencies(names: list[str], counts: np.ndarray) -> dict[str, tuple[float, ...]]:
    """Log of (count + 1/2) in each language over all counts of that language."""
    smooth = counts + 0.5
    return dict(zip(names, map(tuple, np.log(smooth / smooth.sum(axis=0)).tolist()), strict=True))


def _gram_counts(words: list[str], counts: np.ndarray, n: int) -> tuple[list[str], np.ndarray]:
    """Occurrences of every n-gram by language, from those of the words."""
    place: dict[str, int] = {}
    flat = np.fromiter((place.setdefault(g, len(place)) for w in words for g in grams(w, n)), np.int64)
    sizes = [max(len(w) + 3 - n, 0) for w in words]
    return list(place), np.stack([np.bincount(flat, np.repeat(c, sizes), len(place)) for c in counts.T], axis=1)


def fit(docs: DataFrame, language: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on at most ``rows`` documents whose ``language`` isn't null."""
    chosen = hash_sample(docs.where(F.col(language).isNotNull()).select("doc_id", language), "doc_id", rows)
    texts = trainable(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Where Python's split() would: at white space of any script.
    words = texts.select(F.col(language).alias("language"), F.explode(F.split("text", r"(?U)[\s\x1C-\x1F]+")).alias("word"))
    pieces = F.when(F.length("word") <= PIECE, F.array("word")).otherwise(F.regexp_extract_all("word", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)))
    counted = words.select("language", F.explode(pieces).alias("word")).groupBy("language", "word").count()
    words = counted.orderBy(F.desc("count"), "word", "language").limit(MODEL_WORDS).toPandas()
    words["word"] = words["word"].map(letters_of)
    table = words[words["word"] != ""].pivot_table("count", "word", "language", "sum", fill_value=0)
    if table.empty:
        return LanguageModel([])
    names, counts = table.index.tolist(), table.to_numpy(np.float64)
    known = np.flatnonzero(counts.sum(axis=1) >= LEAST_COUNT)
    return LanguageModel(
        table.columns.tolist(),
        _log_frequencies([names[i] for i in known], counts[known]),
        {n: _log_frequencies(*_gram_counts(names, counts, n)) for n in GRAM_LENGTHS},
    )


class _Voter:
    """Looks words up once and sums their votes by text."""

    def __init__(self, model: LanguageModel):
        self.model, self.memo, self.used = model, Memo(self._row), 1
        self.table = np.zeros((1024, max(len(model.languages), 1)))

    def _row(self, word: str) -> int:
        if not (letters := letters_of(word)):
            return 0
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[self.used] = self.model.votes(letters)
        self.used += 1
        return self.used - 1

    def __call__(self, texts: list[str]) -> dict:
        if not self.model.languages:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        doc, row = looked_up(texts, self.memo)
        doc, row = doc[row > 0], row[row > 0]
        empty = np.bincount(doc, minlength=len(texts)) == 0
        sums = np.stack([np.bincount(doc, votes[row], len(texts)) for votes in self.table.T], axis=1)
        likely = np.exp(sums - sums.max(axis=1, keepdims=True))
        names = [UNKNOWN if none else self.model.languages[i] for none, i in zip(empty, sums.argmax(axis=1), strict=True)]
        if self.memo.trim():
            self.used = 1
        return {"lang_pred": names, "score": np.where(empty, 0.0, 1 / likely.sum(axis=1))}


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the language's share of the likelihood, 0 to 1) of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "lang_pred string, score double", lambda: _Voter(sent.value))
