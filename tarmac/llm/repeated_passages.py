"""Removes passages that occur earlier in the corpus, by longest-previous-factor arrays.

A byte goes if a string of ``LENGTH`` bytes over it also starts earlier: in a document with a
smaller doc_id, or before in the same one. The first copy stays. The longest previous factor of a
position is the longest string there that also starts earlier. In suffix order, the nearest suffix
on either side that starts earlier shares it. What it has beyond ``LENGTH`` bytes doesn't matter, so
suffixes are ordered and compared by that many.

One suffix array of a whole corpus fits no task, so the text is dealt out such that copies meet:

1. Each string of ``LENGTH`` bytes belongs to the anchor (run of ``GRAM`` bytes) of least hash in it.
   Equal strings have equal anchors. Neighbouring strings of one anchor form a segment, about one
   for every 40 bytes. Segments are rows of numbers, not text.
2. A segment that equals an earlier one goes whole. A segment whose anchor occurs nowhere else stays.
   What is left are segments that share an anchor but differ: the edges of repeated passages.
3. Only these are cut out of the texts. Their suffixes are sorted, and previous factors found, anchor
   by anchor. Anchors with more than ``CROWD`` different segments are too large for one task; their
   strings are aggregated by hash instead.

Equal segments are merged in the task that reads them first, so a passage that a third of all
documents share is sent on about once for each ``PORTION_CHARS`` of text.

Defined results: null, empty and short texts stay whole. Rows without a doc_id stay whole and take
nothing from others. Rows that repeat a doc_id are one document and treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.staging import stored
from tarmac.llm.text import portions, scrambled

LENGTH = 100
GRAM = 40
CROWD = 2_000
#: Bytes that are hashed at a time, and bytes of segments that are sorted at a time.
BLOCK_BYTES = 1 << 18
SORT_BYTES = 1 << 20

_SEGMENT = "doc_id bigint, start int, windows int, anchor bigint, content bigint, gone boolean"
_STRETCH = "doc_id bigint, start int, windows int"


class RollingHash:
    """Polynomial hashes modulo 2**64 of any stretches of a byte array."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self.of_byte = random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(random.integers(0, 2**61)) * 8 + 5
        self.powers = self.inverses = np.ones(1, np.uint64)

    def over(self, data: np.ndarray) -> np.ndarray:
        """What ``between`` needs: sums over all prefixes."""
        if len(data) >= len(self.powers):
            size = max(len(data) + 1, BLOCK_BYTES)
            grow = lambda b: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))])
            self.powers, self.inverses = grow(self.base), grow(pow(self.base, -1, 1 << 64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.of_byte[data] * self.powers[: len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scrambled((sums[end] - sums[start]) * self.inverses[start])


def text_blocks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, all bytes, where each text begins and the last one ends) of about ``BLOCK_BYTES`` each."""
    first = held = 0
    for i, text in enumerate([*texts, None]):
        if text is None or i > first and held + len(text) > BLOCK_BYTES:
            if i > first:
                yield first, np.frombuffer(b"".join(texts[first:i]), np.uint8), np.cumsum([0, *map(len, texts[first:i])])
            first, held = i, 0
        held += len(text or b"")


def segments(data: np.ndarray, edges: np.ndarray, hashes: RollingHash) -> tuple[np.ndarray, ...]:
    """text number, start in the text, number of strings, anchor and content of every segment."""
    n, reach = len(data), LENGTH - GRAM + 1
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 5
    sums = hashes.over(data)
    at = np.arange(n - GRAM + 1)
    gram = scrambled((sums[GRAM:] - sums[:-GRAM]) * hashes.inverses[at])
    least, span = (gram & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64), 1
    while span * 2 <= reach:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    windows = n - LENGTH + 1
    anchor = (np.minimum(least[:windows], least[reach - span :][:windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    size = np.diff(edges)
    inside = np.zeros(windows + 1, np.int64)  # strings that lie in one text
    long = size >= LENGTH
    np.add.at(inside, edges[:-1][long], 1)
    np.add.at(inside, edges[1:][long] - LENGTH + 1, -1)
    where = np.flatnonzero(np.cumsum(inside)[:-1] > 0)
    if not len(where):
        return (np.zeros(0, np.int64),) * 5
    anchor, text = anchor[where], np.searchsorted(edges, where, side="right") - 1
    opens = np.ones(len(where), bool)
    opens[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(opens)
    count = np.diff(np.append(begin, len(where)))
    start, anchor, text = where[begin], anchor[begin], text[begin]
    content = hashes.between(sums, start, start + count - 1 + LENGTH) + scrambled((anchor - start).astype(np.uint64))
    return text, start - edges[text], count, gram[anchor].view(np.int64), content.view(np.int64)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All segments of the texts; those that equal an earlier one of the same portion are marked as gone."""
    hashes = RollingHash(1)
    for batch in batches:
        for first, n in portions(pc.utf8_length(batch.column("text")).to_pylist()):
            rows = batch.slice(first, n)
            texts = [t.encode() for t in rows.column("text").to_pylist()]
            found = [(text + i, *rest) for i, data, edges in text_blocks(texts) for text, *rest in [segments(data, edges, hashes)]]
            text, start, count, anchor, content = (np.concatenate(x) for x in zip(*found, strict=True))
            doc = rows.column("doc_id").to_numpy()[text]
            order = np.lexsort((start, doc, content, anchor))
            doc, start, count, anchor, content = (x[order] for x in (doc, start, count, anchor, content))
            leads = np.ones(len(doc), bool)
            leads[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
            lead = np.maximum.accumulate(np.where(leads, np.arange(len(doc)), 0))
            gone = (doc != doc[lead]) | (start != start[lead])
            # These rows only pass through the exchange; a key of their own spreads them over tasks.
            own = scrambled(doc.view(np.uint64) * np.uint64(31) + start.astype(np.uint64)).view(np.int64)
            columns = (doc, start.astype(np.int32), count.astype(np.int32), np.where(gone, own, anchor), content, gone)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "windows", "anchor", "content", "gone"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every segment in column ``looks``."""
    for batch in batches:
        for doc_id, text, looks in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "looks")), strict=True):
            data = text.encode()
            part = [data[s["start"] : s["start"] + s["windows"] - 1 + LENGTH] for s in looks]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_id] * len(looks), pa.int64()),
                    pa.array([s["start"] for s in looks], pa.int32()),
                    pa.array([s["anchor"] for s in looks], pa.int64()),
                    pa.array([s["crowd"] for s in looks], pa.int64()),
                    pa.array(part, pa.binary()),
                ],
                ["doc_id", "start", "anchor", "crowd", "part"],
            )


def first_eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number, in the order of the bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
    return np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)


def string_ranks(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The rank of every string of ``LENGTH`` bytes, equal for equal strings; 0 where fewer bytes are ``left`` in the part."""
    rank, known = np.zeros(len(words), np.int64), 8
    here = np.flatnonzero(left >= known)
    rank[here] = np.unique(words[here], return_inverse=True)[1]
    while known < LENGTH:
        step = min(known, LENGTH - known)
        known += step
        here = here[left[here] >= known]
        rank[here] = np.unique(rank[here] * len(words) + rank[here + step], return_inverse=True)[1]
    return rank


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For every value, where the nearest smaller one before it stands; -1 if there is none."""
    least = [values]  # least[k][i]: the least of the 2**k values from i on
    while 2 << len(least) - 1 <= len(values):
        half = 1 << len(least) - 1
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    after = np.arange(len(values))  # from here to the value, none is smaller
    for k in reversed(range(len(least))):
        back = after - (1 << k)
        clear = (back >= 0) & (least[k][np.maximum(back, 0)] >= values)
        after[clear] = back[clear]
    return after - 1


def common_prefixes(words: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many of their first ``LENGTH`` bytes the suffixes at ``one`` and ``two`` share."""
    shared, alike = np.zeros(len(one), np.int64), np.arange(len(one))
    for at in range(0, LENGTH, 8):
        differ = words[one[alike] + at] ^ words[two[alike] + at]
        for byte in range(8):
            shared[alike] += differ < np.uint64(1 << 8 * byte)
        alike = alike[differ == 0]
    return np.minimum(shared, LENGTH)


def previous_factors(words: np.ndarray, at: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Length, up to ``LENGTH``, of the longest string at each suffix that also starts at a smaller position.

    ``at`` says where the suffixes stand in the bytes, in suffix order, and ``position`` where in the corpus.
    """
    before = previous_smaller(position)
    after = len(position) - 1 - previous_smaller(position[::-1])[::-1]
    longest = np.zeros(len(position), np.int64)
    for near, found in ((before, before >= 0), (after, after < len(position))):
        longest[found] = np.maximum(longest[found], common_prefixes(words, at[found], at[near[found]]))
    return longest


def earlier_matches(parts: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, start and length in strings of every stretch of the parts that also starts earlier."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    words = first_eight(np.frombuffer(b"".join(parts), np.uint8))
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(parts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[owner] + offset
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
    order = np.argsort(string_ranks(words, left)[at], kind="stable")
    at, doc, place = at[order], doc[owner][order], (start[owner] + offset)[order]
    by_place = np.lexsort((place, doc))
    moves = (np.diff(doc[by_place]) != 0) | (np.diff(place[by_place]) != 0)
    position = np.empty(len(at), np.int32)
    position[by_place] = np.concatenate([[0], np.cumsum(moves)])
    later = previous_factors(words, at, position) >= LENGTH
    return stretches(doc[later], place[later])


def stretches(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring places of a document in one: doc_id, first place, number of places."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    opens = np.ones(len(doc), bool)
    opens[1:] = (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)
    begin = np.flatnonzero(opens)
    end = np.append(begin[1:], len(doc)) - 1
    return doc[begin], place[begin], place[end] - place[begin] + 1 if len(doc) else place


def _stretch_rows(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(count, pa.int32())], ["doc_id", "start", "windows"])


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Earlier matches among the parts of each anchor. Rows come in order of anchors, whole anchors are sorted together."""
    held: list[pa.RecordBatch] = []
    size = 0

    def work(rows: pa.Table) -> pa.RecordBatch:
        return _stretch_rows(*earlier_matches(rows["part"].to_pylist(), rows["doc_id"].to_numpy(), rows["start"].to_numpy()))

    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SORT_BYTES:
            rows = pa.Table.from_batches(held)
            anchors = rows["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield work(rows.slice(0, whole))
                held = rows.slice(whole).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield work(pa.Table.from_batches(held))


def _hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes and the place of every string of the parts."""
    pair = RollingHash(2), RollingHash(3)
    for batch in batches:
        for i, part in enumerate(batch.column("part").to_pylist()):
            data = np.frombuffer(part, np.uint8)
            at = np.arange(len(data) - LENGTH + 1)
            columns = [pa.array(h.between(h.over(data), at, at + LENGTH).view(np.int64)) for h in pair]
            doc = pa.array(np.full(len(at), batch.column("doc_id")[i].as_py()))
            yield pa.RecordBatch.from_arrays([*columns, doc, pa.array((batch.column("start")[i].as_py() + at).astype(np.int32))], ["one", "two", "doc_id", "start"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """doc_id, start and windows: the strings start, start + 1, ... of the document also start earlier."""
    read = docs.where(F.col("doc_id").isNotNull() & (F.length("text") >= LENGTH // 4)).mapInArrow(_read_segments, _SEGMENT)
    same = W.partitionBy("anchor", "content").orderBy("doc_id", "start")
    shared = W.partitionBy("anchor")
    judged = (
        read.repartition("anchor")
        .withColumn("later", F.col("gone") | (F.rank().over(same) > 1))
        .withColumn("differ", F.min("content").over(shared) != F.max("content").over(shared))
        .withColumn("crowd", F.sum((~F.col("later")).cast("bigint")).over(shared))
        .where("later or differ")
        .drop("content", "gone", "differ")
    )
    judged = stored(judged, "segments")
    looks = judged.where("not later").groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows", "anchor", "crowd")).alias("looks"))
    parts = docs.join(looks, "doc_id", "left").where(F.col("looks").isNotNull())
    cut = stored(parts.mapInArrow(_cut_out, "doc_id bigint, start int, anchor bigint, crowd bigint, part binary"), "parts")
    sorted_parts = cut.where(F.col("crowd") <= CROWD).drop("crowd").repartition("anchor").sortWithinPartitions("anchor")
    strings = cut.where(F.col("crowd") > CROWD).mapInArrow(_hash_strings, "one bigint, two bigint, doc_id bigint, start int")
    first = strings.groupBy("one", "two").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = strings.join(first, ["one", "two"]).where(F.struct("doc_id", "start") > F.col("first"))
    return (
        judged.where("later")
        .select("doc_id", "start", "windows")
        .unionByName(sorted_parts.mapInArrow(_sort_suffixes, _STRETCH))
        .unionByName(later.select("doc_id", "start", F.lit(1).alias("windows")))
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, spans, kept = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist(), strict=True):
            data = text.encode()
            found, whole, at = [], [], 0
            for s in sorted((s["start"], s["start"] + s["windows"] - 1 + LENGTH) for s in gone or ()):
                if found and s[0] <= found[-1]["end"]:
                    found[-1]["end"] = max(found[-1]["end"], s[1])
                else:
                    found.append({"start": s[0], "end": s[1]})
            for s in found:
                whole.append(data[at : s["start"]])
                at = s["end"]
            sizes.append(len(data))
            spans.append(found)
            kept.append(b"".join([*whole, data[at:]]))
        removed = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), removed, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed (spans in bytes, end exclusive) and kept (the other bytes) of every document."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    gone = repeated_stretches(texts).groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("gone"))
    return texts.join(gone, "doc_id", "left").mapInArrow(_remove, "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary")
