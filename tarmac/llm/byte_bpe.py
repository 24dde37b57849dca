"""Byte-level BPE encoding and decoding of whole texts.

A text of up to ``CHUNK`` characters is encoded in place. A longer one is cut into overlapping
chunks, which tasks pre-tokenise in parallel, each from its own first character. The first
pre-tokens of a chunk may be wrong, as it can begin inside one, but once two neighbours put a
boundary at the same place they agree from there on. There the text is stitched, and the pieces
between such places are encoded in parallel. Where neighbours don't agree within
the overlap (one pre-token as long as that), the rest of the text stays in one piece. Decoding concatenates the tokens' raw bytes.

Defined results: null and empty texts have no ids and decode to no bytes. Rows that repeat are
encoded each on its own.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm import pretokens
from tarmac.llm.text import free_name, map_texts

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 50_000
OVERLAP = 2_000
#: White space as long as this makes the library's pattern overflow its stack.
LONG_SPACE = re.compile(r"\s{5000}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a token in base 64 and its id on each line."""
    with open(os.path.expanduser(path), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Encoder:
    """Encodes one text at a time to ids in 32 bits each, lowest byte first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        if len(text) < 5000 or not LONG_SPACE.search(text):
            return self.split.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        joined, starts, _ = pretokens.starts([text])
        stops = [*starts[1:].tolist(), len(text)]
        ids = [self.whole.encode_ordinary(joined[a:b]) for a, b in zip(starts.tolist(), stops, strict=True)]
        return np.concatenate(ids).astype("<u4").tobytes()


def boundaries(text: str, start: int, stop: int, offset: int) -> list[int]:
    """Where pre-tokens of ``text``, read from its first character, begin in [start, stop), less ``offset``.

    Only places after something other than white space count: how white space is split depends on
    what follows it, so a piece that ended there would be encoded in another way than the whole.
    """
    begins = (m.start() for m in regex.finditer(PATTERN, text))
    return [i - offset for i in begins if start <= i < stop and not text[i - 1 : i].isspace()]


def _chunks(batches: Iterator[pa.RecordBatch], chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """One row for each overlapping chunk of a text."""
    for batch in batches:
        for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True):
            for i, at in enumerate(range(0, len(text), chunk)):
                part = [[row], [doc_id], [i], [text[at : at + chunk + overlap]]]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(part, kinds, strict=True)], ["row", "doc_id", "chunk", "text"])


def _bounded(batches: Iterator[pa.RecordBatch], chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Adds the boundaries in a chunk's first characters and in those it shares with the next chunk."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        kind = pa.list_(pa.int32())
        head = pa.array([boundaries(t, 0, min(overlap, len(t)), 0) for t in texts], kind)
        tail = pa.array([boundaries(t, chunk, len(t), chunk) for t in texts], kind)
        yield pa.RecordBatch.from_arrays([*batch.columns, head, tail], [*batch.schema.names, "head", "tail"])


def stitched_pieces(long: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Texts cut into pieces that can be encoded one by one: row, doc_id, piece and text."""
    cut = long.withColumn("row", F.monotonically_increasing_id()).mapInArrow(partial(_chunks, chunk=chunk, overlap=overlap), "row bigint, doc_id bigint, chunk int, text string")
    known = cut.repartition("row", "chunk").mapInArrow(partial(_bounded, chunk=chunk, overlap=overlap), "row bigint, doc_id bigint, chunk int, text string, head array<int>, tail array<int>")
    order = W.partitionBy("row").orderBy("chunk")
    common = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    # A chunk's own boundaries are right from where it agreed with the one before. Once two neighbours
    # don't agree, later agreement proves nothing, so the rest of the text stays in one piece.
    agreed = known.withColumn("next_cut", common).withColumn("sure", F.min(F.col("next_cut").isNotNull()).over(order))
    agreed = agreed.withColumn("next_cut", F.when(F.col("sure"), F.col("next_cut")))
    pieces = agreed.withColumn("cut", F.lag("next_cut").over(order)).withColumn("piece", F.count("cut").over(order))
    begin = F.coalesce("cut", F.lit(0))
    own = F.substring("text", begin + 1, F.lit(chunk) + F.coalesce("next_cut", F.lit(0)) - begin)
    parts = F.array_sort(F.collect_list(F.struct("chunk", own.alias("text"))))
    return pieces.groupBy("row", "doc_id", "piece").agg(F.array_join(parts["text"], "").alias("text"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = [b"".join(parts) for parts in batch.column("parts").to_pylist()]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array(whole, pa.binary())})


def encode(docs: DataFrame, ranks: dict[bytes, int], chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id and ids (32 bits each, lowest byte first, in one binary value) of every document.

    ``chunk`` is the length of chunks in characters, ``overlap`` (not more) what each shares with the next.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encoder = Encoder(sent.value)
        return lambda texts: {"ids": pa.array(map(encoder, texts), pa.binary())}

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value)
        for batch in batches:
            ids = pa.array(map(encoder, batch.column("text").to_pylist()), pa.binary())
            yield batch.drop_columns(["text"]).append_column("ids", ids)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    pieces = stitched_pieces(texts.where(is_long), chunk, overlap).mapInArrow(encode_pieces, "row bigint, doc_id bigint, piece bigint, ids binary")
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ids")))["ids"]
    gathered = pieces.groupBy("row", "doc_id").agg(in_order.alias("parts")).select("doc_id", "parts")
    return map_texts(texts.where(~is_long), "ids binary", start).unionByName(gathered.mapInArrow(_joined, "doc_id bigint, ids binary"))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Adds the raw bytes that the ids in column ``ids`` stand for. Unknown ids are an error."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)
    into = free_name(encoded, into)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_id = {i: token for token, i in sent.value.items()}.__getitem__
        for batch in batches:
            packed = batch.column(ids).to_pylist()
            texts = [None if x is None else b"".join(map(of_id, np.frombuffer(x, "<u4").tolist())) for x in packed]
            yield batch.append_column(into, pa.array(texts, pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(work, f"{fields}, `{into}` binary")
