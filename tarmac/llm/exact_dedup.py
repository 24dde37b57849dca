"""Exact de-duplication against a history, by minimal perfect hashing.

Texts are equal if they are the same after lower-casing A-Z. The distinct SHA-256 digests of the
history are dealt into shards, each with a minimal perfect hash: n digests have n slots and no
two share one. A slot holds the whole digest, where its winner is (the largest doc_id) and how
many rows have it. A text that isn't in the history lands on some slot too, so a lookup compares
the digest's bytes; texts that fail that comparison are grouped among themselves.

Work is dealt out by digest and, where many rows share one shard, by a hash of the row as well,
so that no task gets a large group of copies whole.

Defined results: null texts equal empty ones. A null doc_id wins only where all of a group are null,
and such rows are kept. Rows that repeat a doc_id are one document and kept or dropped together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.staging import stored
from tarmac.llm.text import map_texts

#: Distinct digests of one shard, and rows that look them up in one task, on average.
SHARD_ROWS = 20_000
#: Bits of a level of the hash for each digest that is still without a slot.
BITS_PER_KEY = 2.0


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and digest (SHA-256 of the text, A-Z lower-cased, in UTF-8) of every document."""

    def start():
        return lambda texts: {"digest": pa.array((hashlib.sha256(t.encode().lower()).digest() for t in texts), pa.binary())}

    return map_texts(docs, "digest binary", start)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of ``size`` bits puts each digest (given as four 64-bit numbers)."""
    mixed = (keys[:, 0] + np.uint64(level) * keys[:, 1]) ^ (keys[:, 2] >> np.uint64(level % 13))
    return (mixed % np.uint64(size)).astype(np.int64)


def _keys(digest: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digest), "<u8").reshape(-1, 4)


def build_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash: each level takes the digests that it puts alone in a
    place; the others go on to the next."""
    levels = []
    while len(keys):
        size = int(len(keys) * BITS_PER_KEY) + 1
        place = _places(keys, len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 for some that aren't in the hash, any slot for the others."""
    found, before = np.full(len(keys), -1), 0
    for i, taken in enumerate(levels):
        place = _places(keys, i, len(taken))
        here = (found < 0) & taken[place]
        found[here] = before + np.cumsum(taken)[place[here]] - 1
        before += int(taken.sum())
    return found


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """shard, rows (of the history) and the hash with its slots: levels, held digests, winners, sizes."""
    groups = history.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("size"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        keys = _keys(frame["digest"].tolist())
        levels = build_levels(keys)
        order = np.argsort(slots(levels, keys))
        return pd.DataFrame(
            {
                "shard": frame["shard"].iloc[:1],
                "rows": [int(frame["size"].sum())],
                "levels": [[np.packbits(x).tobytes() for x in levels]],
                "lengths": [[len(x) for x in levels]],
                "held": [keys[order].tobytes()],
                "winners": [[None if pd.isna(x) else int(x) for x in frame["winner"].iloc[order]]],
                "sizes": [frame["size"].iloc[order].tolist()],
            }
        )

    kinds = "shard int, rows bigint, levels array<binary>, lengths array<int>, held binary, winners array<bigint>, sizes array<bigint>"
    return groups.withColumn("shard", shard_of(shards)).groupBy("shard").applyInPandas(build, kinds)


def shard_of(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def look_up(arrivals: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """doc_id, digest, and winner and size of the equal group in the history (null size: not in it)."""
    parts = F.ceil(F.col("rows") / SHARD_ROWS).cast("int")
    sizes = index.select("shard", parts.alias("parts"))
    asked = arrivals.withColumn("shard", shard_of(shards)).join(sizes, "shard", "left")
    asked = asked.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.coalesce("parts", F.lit(1))).cast("int")).drop("parts")
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("rows")

    def find(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = asked[["doc_id", "digest"]].copy()
        out["winner"], out["size"] = pd.array([None] * len(out), "Int64"), pd.array([None] * len(out), "Int64")
        if len(index) and len(out):
            row, keys = index.iloc[0], _keys(out["digest"].tolist())
            levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(row["levels"], row["lengths"], strict=True)]
            slot = slots(levels, keys)
            member = (slot >= 0) & (_keys([row["held"]])[slot] == keys).all(axis=1)
            for column, values in (("winner", row["winners"]), ("size", row["sizes"])):
                out.loc[member, column] = pd.array(values, "Int64")[slot[member]]
        return out

    kinds = "doc_id bigint, digest binary, winner bigint, size bigint"
    return asked.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInPandas(find, kinds)


def deduplicate(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """doc_id, digest, keep_id (doc_id of the row that stays), group_size and kept of every document.

    With a ``history`` of documents, a text that is in it is a repeat of its winner there. Without one
    the documents are their own history.
    """
    new = stored(digests(docs), "digests")
    old = new if history is None else stored(digests(history), "digests")
    shards = max(1, old.count() // SHARD_ROWS)
    index = stored(build_index(old, shards), "digest_index")
    found = look_up(new, index, shards)
    columns = ("doc_id", "digest", F.col("winner").alias("keep_id"), F.col("size").alias("group_size"))
    if history is not None:
        found = stored(found, "lookups")
    repeats = found.where(F.col("size").isNotNull()).select(*columns)
    if history is not None:
        strangers = found.where(F.col("size").isNull()).select("doc_id", "digest")
        groups = strangers.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("size"))
        repeats = repeats.unionByName(strangers.join(groups, "digest").select(*columns))
    return repeats.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)))
