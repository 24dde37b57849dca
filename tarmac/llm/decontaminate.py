"""Benchmark items in documents, also with other numbers, names and units, by template windows.

A text becomes a sequence of lower-case words in which every number, unit of measurement and name
(a capitalised word inside a sentence) is a typed placeholder. Items and documents that share a
window of ``WINDOW`` such words are joined on the window's hash, if it has ``LEAST_WORDS`` plain words.
Every window is also joined on a hash of its words as they are: one that is copied word for word always
counts, also if it is dense in numbers, units or names. Where words behind the placeholders differ, each of the item's must have become one and
the same within a window: "3 km in 3 hours" is not found in "5 km in 7 hours", but it is in "5 km in 5 hours". Each
window is judged by itself, since quantities further apart may be equal by chance. Different ones may become equal, as small numbers often do.

Instructions and the like stand in many items and don't give one away: a window that more than
``SHARED_ITEMS`` items have is only telling for items that have no other, such as variants of one question, and then
for the one with the least id. Documents with other such windows are reported too, once for all items that share
them, and marked as not telling. So no window leads to many items, and no match is lost.

The documents are read once. A bit table of fixed size tells which windows can't be in any item, so
that only likely ones leave their task, however many items there are.

In scripts without spaces between words, each character is a word, but says only half as much: a window
that mostly has such characters is twice as long, since any text on a subject shares eight of them with others.

Defined results: items too short for a window match as a whole. Those with fewer than ``LEAST_WORDS``
words (twice as many characters) match only where they make up whole sentences, since a phrase like "who won" is in many texts;
items without words match nothing. A document that repeats an item has one row for it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.staging import stored
from tarmac.llm.text import Memo, map_texts, scrambled

WINDOW = 8
#: Plain words that a window must have beside its placeholders to match with others in their place.
LEAST_WORDS = 5
#: Items that may share a window which gives each of them away.
SHARED_ITEMS = 5
#: Bits of the table of windows that occur in items, as a power of two.
TABLE_BITS = 24

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l litre litres liter liters gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees".split()
)
NUMBER, UNIT, NAME = 1, 2, 3
STOP = 0
WORD_BITS = (1 << 48) - 1

#: Ranges of letters of scripts without spaces: Thai and Lao, Burmese, Khmer, Japanese kana, Chinese characters.
UNSPACED = "\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
ENDS = ".!?:\n。！？："

_PARTS = re.compile(rf"(?=[^\W\d_])[{UNSPACED}]|[^\W\d_{UNSPACED}]+|\d+(?:[.,]\d+)*|[{ENDS}]")
_UNSPACED = re.compile(f"[{UNSPACED}]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def part_code(part: str) -> int:
    """A hash of the word (the low 48 bits), whether it is capitalised (bit 48), whether it is a number or
    unit (bits 49 and 50), and whether it is a character of a script without spaces (bit 51)."""
    if part[0] in ENDS:
        return STOP
    low = part.lower()
    code = ((zlib.crc32(low.encode()) << 16 | zlib.adler32(low.encode()) & 0xFFFF) & WORD_BITS) | 4
    if part[0].isdigit():
        return code | NUMBER << 49
    if low in UNITS:
        return code | UNIT << 49
    if _UNSPACED.match(part):
        return code | 1 << 51
    return code | (len(part) > 1 and part[0].isupper() and not part.isupper()) << 48


class Words(NamedTuple):
    """The words of several texts in a row, without the marks between them."""

    parts: list[str]  #: words and marks
    place: np.ndarray  #: of each word among the parts
    text: np.ndarray  #: the number of its text
    plain: np.ndarray  #: its hash
    code: np.ndarray  #: its hash, or the type of its placeholder
    unspaced: np.ndarray  #: of the words before each place and of all, how many are characters of scripts without spaces


def templates(texts: list[str], memo: Memo) -> Words:
    parts = [_PARTS.findall(t) for t in texts]
    counts = np.fromiter(map(len, parts), np.int64, len(parts))
    words = list(chain.from_iterable(parts))
    text = np.repeat(np.arange(len(texts)), counts)
    code = np.fromiter(map(memo.__getitem__, words), np.int64, len(words))
    first = np.ones(len(code), bool)  # of a sentence, where a capital doesn't make a name
    first[1:] = (code[:-1] == STOP) | (text[1:] != text[:-1])
    kept = np.flatnonzero(code != STOP)
    code, first = code[kept], first[kept]
    plain, kind = code & WORD_BITS, code >> 49 & 3
    kind[(code >> 48 == 1) & ~first] = NAME
    unspaced = np.concatenate([[0], np.cumsum(code >> 51)])
    return Words(words, kept, text[kept], plain, np.where(kind > 0, kind, plain), unspaced)


def window_hashes(code: np.ndarray, length: int) -> np.ndarray:
    n = len(code) - length + 1
    mixed, hashed = scrambled(code.astype(np.uint64)), np.full(n, length, np.uint64)
    for i in range(length):
        hashed *= _MULTIPLIER
        hashed += mixed[i : i + n]
    return scrambled(hashed).view(np.int64)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of ``length`` words begin, their hashes, and whether these are of the words as they are.

    A window with placeholders and enough plain words has a second hash, of its template.
    """
    n = len(words.code) - length + 1
    if n <= 0 or not length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    inside = words.text[:n] == words.text[length - 1 :]
    says_little = 2 * length - (words.unspaced[length:] - words.unspaced[:n]) < 2 * LEAST_WORDS
    if says_little.any():
        edge = np.ones(len(words.code) + 1, bool)  # a sentence or text ends before the word
        edge[1:-1] = (np.diff(words.place) > 1) | (np.diff(words.text) > 0)
        inside &= ~says_little | edge[:n] & edge[length:]
    sums = np.concatenate([[0], np.cumsum(words.code > NAME)])
    n_plain = sums[length:] - sums[:n]
    literal, template = np.flatnonzero(inside), np.flatnonzero(inside & (n_plain >= LEAST_WORDS) & (n_plain < length))
    hashed = np.concatenate([window_hashes(words.plain, length)[literal], window_hashes(words.code, length)[template]])
    return np.concatenate([literal, template]), hashed, np.arange(len(hashed)) < len(literal)


def slot_values(words: Words, at: int, length: int) -> list[str]:
    """The words behind the placeholders of one window, as type:word."""
    return [f"{words.code[i]}:{words.parts[words.place[i]].lower()}" for i in range(at, at + length) if words.code[i] <= NAME]


_FOUND = pa.list_(pa.struct([("hash", pa.int64()), ("place", pa.int32()), ("length", pa.int32()), ("literal", pa.bool_()), ("slots", pa.list_(pa.string()))]))
_FOUND_SQL = "windows array<struct<hash: bigint, place: int, length: int, literal: boolean, slots: array<string>>>"


def listed(words: Words, n_texts: int, lengths: Iterable[int], wanted: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> list[list[dict]]:
    """For each text its windows of the given lengths, of those that ``wanted`` names by their begins, hashes and length."""
    begins = np.searchsorted(words.text, np.arange(n_texts))
    found: list[list[dict]] = [[] for _ in range(n_texts)]
    for length in lengths:
        at, hashed, literal = windows(words, length)
        kept = wanted(at, hashed, length)
        for i, h, same in zip(at[kept].tolist(), hashed[kept].tolist(), literal[kept].tolist(), strict=True):
            text = words.text[i]
            found[text].append({"hash": h, "place": i - int(begins[text]), "length": length, "literal": same, "slots": slot_values(words, i, length)})
    return found


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """item_id, hash, place, length, literal and slots of every window of the items; of the whole item if it is too short for one."""

    def start():
        memo = Memo(part_code)

        def windows_of(text: str) -> list[dict]:
            words = templates([text], memo)
            mostly_unspaced = lambda at, length: 2 * (words.unspaced[at + length] - words.unspaced[at]) > length
            (found,) = listed(words, 1, (window, 2 * window), lambda at, _, length: mostly_unspaced(at, length) == (length > window))
            return found or listed(words, 1, [len(words.code)], lambda at, *_: np.ones(len(at), bool))[0]

        return lambda texts: {"windows": pa.array([windows_of(t) for t in texts], _FOUND)}

    read = map_texts(items.select(F.col("item_id").alias("doc_id"), "text"), _FOUND_SQL, start)
    return read.select(F.col("doc_id").alias("item_id"), F.explode("windows").alias("w")).select("item_id", "w.*")


def bit_table(found: DataFrame, bits: int = TABLE_BITS) -> np.ndarray:
    """2**bits bits, set at the low bits of every hash. Its size doesn't depend on the number of items."""
    low = F.col("hash").bitwiseAND(F.lit((1 << bits) - 1))
    word, bit = F.shiftright(low, 6).cast("int"), F.expr("shiftleft(1L, cast(hash & 63 as int))")
    rows = found.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("held")).toPandas()
    table = np.zeros(1 << max(bits - 6, 0), np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["held"].to_numpy(np.int64)
    return table


def judged_windows(found: DataFrame, most: int = SHARED_ITEMS) -> DataFrame:
    """The rows of ``item_windows`` with their ``template`` (of the words themselves if they have no placeholder) and
    whether they are ``telling``: whether they give the item away.

    What counts is how many items share a window's template: at most ``most``, or the item has no other window and the least id.
    """
    by_place = found.groupBy("item_id", "place", "length").agg(F.min_by("hash", "literal").alias("template"))
    items_of = by_place.select("item_id", "template").distinct().groupBy("template").agg((F.count(F.lit(1)) > most).alias("shared"))
    judged = by_place.join(items_of, "template")
    plain = judged.groupBy("item_id").agg(F.bool_and("shared").alias("only_shared"))
    told = judged.join(plain, "item_id")
    first = told.where("only_shared").groupBy("template").agg(F.min("item_id").alias("first"))
    telling = ~F.col("shared") | F.coalesce(F.col("only_shared") & (F.col("item_id") == F.col("first")), F.lit(False))
    kept = told.join(first, "template", "left").select("item_id", "place", "length", "template", telling.alias("telling"))
    return found.join(kept, ["item_id", "place", "length"])


def known_windows(judged: DataFrame) -> DataFrame:
    """What documents are compared with: each telling window of each item, and every other window once for all items that
    have it, under the least of their ids.

    Those have no place, and their slots only say which of them are equal, which is all that a comparison asks. So a
    window leads to few rows, however many items share it.
    """
    columns = ["hash", "item_id", "length", "slots", "telling", "template"]
    telling = judged.where("telling").select(*columns, F.col("place").cast("bigint").alias("place"))
    equal = F.transform("slots", lambda s: F.array_position("slots", s).cast("string"))
    others = judged.where(~F.col("telling")).groupBy("hash", "template", "length", equal.alias("slots")).agg(F.min("item_id").alias("item_id"))
    return telling.unionByName(others.withColumns({"telling": F.lit(False), "place": F.lit(None).cast("bigint")}))


def items_sharing(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """template and item_id of every window that doesn't give its item away: the items behind ``shared`` of ``contaminated``."""
    return judged_windows(stored(item_windows(items, window), "item_windows")).where(~F.col("telling")).select("template", "item_id").distinct()


def contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, item_id, n_windows (of the item found in the document), n_slots (placeholders of the fullest of them), telling and shared of every match.

    A match that isn't ``telling`` only has windows that many items share, such as an instruction or a passage that
    several questions are about. It stands for all of these items: ``items_sharing`` has them for each template in ``shared``.
    """
    known = stored(known_windows(judged_windows(stored(item_windows(items, window), "item_windows"))), "known_windows")
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())  # at most 2 * window
    sent = docs.sparkSession.sparkContext.broadcast(bit_table(known))

    def start():
        table, low = sent.value, np.int64((1 << TABLE_BITS) - 1)
        likely = lambda _, hashed, __: (table[(hashed & low) >> 6] >> (hashed & 63) & 1).astype(bool)
        memo = Memo(part_code)

        def work(texts: list[str]) -> dict:
            words = templates(texts, memo)
            memo.trim()
            # Only windows in scripts without spaces are longer than ``window``.
            met = lengths if words.unspaced[-1] else [n for n in lengths if n <= window]
            return {"windows": pa.array(listed(words, len(texts), met, likely), _FOUND)}

        return work

    read = map_texts(docs, _FOUND_SQL, start)
    met = read.select("doc_id", F.explode("windows").alias("w")).select(
        "doc_id", F.col("w.hash").alias("hash"), F.col("w.place").alias("doc_place"), F.col("w.literal").alias("same"), F.col("w.slots").alias("doc_slots")
    )
    pairs = met.join(known.drop("length"), "hash").withColumn("shift", F.col("doc_place") - F.col("place"))
    # Equal words can be a name in one text and begin a sentence in the other, so a window with the item's own words needs no check.
    became = F.array_distinct(F.arrays_zip(F.col("slots").alias("theirs"), F.col("doc_slots").alias("ours")))
    consistent = F.col("same") | (F.size(became) == F.size(F.array_distinct("slots")))
    matches = pairs.where(consistent).groupBy("doc_id", "item_id", "shift").agg(
        F.countDistinct(F.coalesce("place", "template")).alias("n_windows"),
        F.max(F.size("slots")).cast("bigint").alias("n_slots"),
        F.bool_or("telling").alias("telling"),
        F.collect_set(F.when(~F.col("telling"), F.col("template"))).alias("shared"),
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("n_windows").alias("n_windows"),
        F.max("n_slots").alias("n_slots"),
        F.bool_or("telling").alias("telling"),
        F.flatten(F.collect_list("shared")).alias("shared"),
    )
