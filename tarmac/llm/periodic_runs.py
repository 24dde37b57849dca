"""Finds stretches of words that repeat with a fixed period, by a dictionary of basic factors.

A basic factor is a stretch of 1, 2, 4, 8, ... words. Each length gets a table of names in which
equal factors of a document share a name; the names of one length are made from pairs of names of
half that length. Occurrences of a factor that start no further apart than it is long lie at equal
steps, and the step is a period of the words they cover. So the distance from each factor to its next
occurrence proposes a period, and neighbouring places with the same distance extend to one whole run.
A run of period q shows up at the least length that isn't below q, and only there; each run is
found once. Places whose factor occurs once in its document are left out of longer lengths.

The texts of a portion are handled together as one array of numbers. The time grows as the number of
words times the logarithm of the longest repeat, whatever the words are.

Defined results: null and empty texts have no runs and an empty collapsed text. Rows with a repeated
or null doc_id each get a row of their own. Further columns of the input are not returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.text import map_texts

#: A run has at least so many words, and repeats its period at least so often (3 times is the least that is always found).
FEWEST_WORDS = 6
FEWEST_PERIODS = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _joined(places: np.ndarray, gaps: np.ndarray, size: int) -> np.ndarray:
    """start, length and period of the stretches over which the distance to the next occurrence stays the same."""
    order = np.argsort(places)
    places, gaps = places[order], gaps[order]
    first = np.flatnonzero(np.r_[True, (np.diff(places) != 1) | (np.diff(gaps) != 0)])
    last = np.r_[first[1:], len(places)] - 1
    return np.stack([places[first], places[last] - places[first] + gaps[first] + size, gaps[first]])


def find_runs(names: np.ndarray) -> np.ndarray:
    """start, length and period of all runs (three rows, a column for each run), by start and then period.

    ``names`` has a number for each word; words of different documents never share one.
    """
    found, size = [np.zeros((3, 0), np.int64)], 1
    places = np.arange(len(names))
    while len(places):
        order = np.argsort(names, kind="stable")
        places, names = places[order], names[order]
        same = names[1:] == names[:-1]
        gaps = np.diff(places)
        near = same & (gaps <= size) & (2 * gaps > size)
        if near.any():
            found.append(_joined(places[:-1][near], gaps[near], size))
        repeated = np.r_[same, False] | np.r_[False, same]
        if not repeated.any():
            break
        ranks = np.cumsum(np.r_[True, ~same])[repeated]
        table = np.zeros(places.max() + size + 1, np.int64)
        table[places[repeated]] = ranks
        places = np.flatnonzero((table[:-size] > 0) & (table[size:] > 0))
        names = table[places] * (ranks[-1] + 1) + table[places + size]
        size *= 2
    runs = np.concatenate(found, axis=1)
    runs = runs[:, runs[1] >= np.maximum(FEWEST_WORDS, FEWEST_PERIODS * runs[2])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapse(texts: list[str]) -> dict:
    words = [t.encode().split() for t in texts]
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    begins = np.r_[0, ends[:-1]]
    numbers: dict[bytes, int] = {}
    names = np.fromiter((numbers.setdefault(w, len(numbers)) for text in words for w in text), np.int64, int(ends[-1]))
    names += np.repeat(np.arange(len(texts)), ends - begins) * len(numbers)

    start, length, period = find_runs(names)
    change = np.zeros(len(names) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    repeats = np.cumsum(change[:-1]) > 0
    left = []
    for text, a, b in zip(words, begins.tolist(), ends.tolist(), strict=True):
        gone = repeats[a:b]
        left.append(b" ".join([w for w, g in zip(text, gone.tolist(), strict=True) if not g] if gone.any() else text))

    owner = np.searchsorted(ends, start, side="right")
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    runs = pa.StructArray.from_arrays([pa.array(start - begins[owner]), pa.array(length), pa.array(period)], fields=list(RUN))
    return {"runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), "collapsed": pa.array(left, pa.binary()).cast(pa.string())}


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed of every document.

    ``runs`` lists all runs with start (number of the first word), length and period, by start and then
    period. ``collapsed`` is the text with one period left of each run, its words joined by single spaces.
    Words are separated by ASCII white space.
    """
    return map_texts(docs, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", lambda: _collapse)
