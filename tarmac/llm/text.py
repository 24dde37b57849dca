"""Reading whole texts in bounded portions, and hashed words with word-level marks."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text that a task turns into arrays at a time. Longer texts make a portion of their own.
PORTION_CHARS = 2_000_000
#: Length of the longest texts that models are fitted on.
MOST_TRAINING_BYTES = 1_000_000
#: Words that a task remembers between portions.
MEMO_WORDS = 400_000

HASH_BITS = 20
CAPITALS, SYMBOL, DIGIT, NO_LETTER = (1 << (HASH_BITS + i) for i in range(4))

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SYMBOL = re.compile(r"[^\w\s.,;:!?'’\"()-]")


def portions(lengths: Iterable[int]) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of runs that hold about ``PORTION_CHARS`` characters each."""
    start = end = held = 0
    for n in lengths:
        if end > start and held + n > PORTION_CHARS:
            yield start, end - start
            start, held = end, 0
        held += n
        end += 1
    if end > start:
        yield start, end - start


def map_texts(docs: DataFrame, columns: str, start: Callable[[], Callable[..., dict]], others: tuple[str, ...] = ()) -> DataFrame:
    """doc_id of every document, with ``columns`` made from its whole text (empty for null).

    ``start`` runs once in each task and returns the function that turns a list of texts into
    the columns, each as an array or list with one value per text. That function also gets the
    values of the columns named in ``others``, a list for each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for first, n in portions(pc.utf8_length(batch.column("text")).to_pylist()):
                rows = batch.slice(first, n)
                made = work(*(rows.column(c).to_pylist() for c in ("text", *others)))
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), **made})

    whole = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), *others)
    return whole.mapInArrow(run, f"doc_id bigint, {columns}")


def keep_texts(docs: DataFrame, start: Callable[[], Callable[[list[str]], np.ndarray]]) -> DataFrame:
    """The documents, all columns as they are, for whose text (empty for null) the function made by ``start`` says true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for first, n in portions(pc.utf8_length(texts).to_pylist()):
                yield batch.slice(first, n).filter(pa.array(work(texts.slice(first, n).to_pylist())))

    return docs.mapInArrow(run, docs.schema)


class Memo(dict):
    """Remembers what ``make`` returns for a word."""

    def __init__(self, make: Callable[[str], int]):
        self.make = make

    def __missing__(self, word: str) -> int:
        value = self[word] = self.make(word)
        return value

    def trim(self) -> bool:
        """Between portions: forgets everything once there is too much of it, and says so."""
        if len(self) <= MEMO_WORDS:
            return False
        self.clear()
        return True


def word_code(word: str) -> int:
    """The hash of a word's lower-case letters, with marks for how it is written."""
    only_letters = word.isalpha()
    letters = word if only_letters else _NOT_LETTERS.sub("", word)
    code = zlib.crc32(letters.lower().encode()) & ((1 << HASH_BITS) - 1)
    if not letters:
        code |= NO_LETTER
    elif len(letters) > 1 and letters.isupper():
        code |= CAPITALS
    if only_letters:
        return code
    if _SYMBOL.search(word):
        code |= SYMBOL
    if any(map(str.isdigit, word)):
        code |= DIGIT
    return code


def looked_up(texts: list[str], memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """For every word of the texts: the number of its text, and what ``memo`` has for it. Each distinct word is looked up once."""
    split = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
    parts = split.flatten()
    held = pc.not_equal(parts, "")  # white space at an end of a text leaves an empty part
    words = parts.filter(held).dictionary_encode()
    values = np.fromiter(map(memo.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(words.dictionary))
    return pc.list_parent_indices(split).filter(held).to_numpy(), values[words.indices]


def scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with all bits mixed; different ones stay different."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def id_remainder(column: str, divisor: int):
    """crc32 of the id as text, modulo ``divisor``; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def hash_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same on every run: those with the least hashes of ``key``."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)


def trainable(docs: DataFrame) -> DataFrame:
    """The documents that a model may learn from: those of at most ``MOST_TRAINING_BYTES``. With a bounded number of
    rows this bounds what a fit gathers on the driver, and the model's size."""
    return docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= MOST_TRAINING_BYTES)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
