"""Near-duplicate documents by SimHash, with pivot distance tables.

A fingerprint has a bit for each bit position set in more than half of the hashes of a text's
shingles (runs of words). Two texts are linked if their fingerprints differ in few bits.

Every distinct fingerprint gets a row of Hamming distances to a fixed set of reference fingerprints,
the pivots. By the triangle inequality the distances of two fingerprints to the same pivot differ
by no more than the fingerprints themselves do, so a pair with a larger difference anywhere is
discarded; the rest is verified bit by bit.

Which pairs are looked at: fingerprints are cut into blocks, of which a linked pair must share all
but as many as it has differing bits, so only fingerprints that share such a choice of blocks meet.
Where more than ``CROWD`` distinct fingerprints share one, pairs would grow with the square of
their number. There each fingerprint is filed under itself and all numbers half the distance away:
two fingerprints are linked exactly if they have such a number in common, and no number has more
than a few holders.

Defined results: texts without words have fingerprint zero, linked like any other. A null doc_id keeps
its fingerprint and takes part in links, but is never a component's id; where a component has no
other, the id is null.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.staging import stored
from tarmac.llm.text import map_texts

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
BLOCKS = 5
#: Distinct fingerprints that share blocks and are still compared pair by pair.
CROWD = 100
PIVOTS = 16

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included; of all words if there are fewer."""
    parts = text.encode().lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(begins[: max(1, len(parts) - words + 1)].tolist(), ends[min(words, len(parts)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number."""
    hashes = shingle_hashes(text, words)
    set_bits = np.zeros(64, np.int64)
    for byte, seen in enumerate(hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T):
        set_bits[byte * 8 : byte * 8 + 8] = np.bincount(seen, minlength=256) @ _BYTE_BITS
    return int(np.packbits(set_bits * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (bigint) of every document."""
    return map_texts(docs, "fingerprint bigint", lambda: lambda texts: {"fingerprint": pa.array([fingerprint(t, words) for t in texts], pa.int64())})


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(blocks: int, most_bits: int) -> list[int]:
    """Masks of all choices of ``blocks - most_bits`` blocks of the 64 bits."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(single, blocks - most_bits)]


def bit_choices(most: int) -> list[int]:
    """All 64-bit numbers with at most ``most`` bits set."""
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(64), n)]


def links(distinct: DataFrame, most_bits: int = MOST_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs a, b of different fingerprints that connect all those within ``most_bits`` bits.

    ``distinct`` has each fingerprint once. In crowded blocks a pair may be linked through others
    that lie within the same distance of both instead of directly; no component is lost or joined.
    """
    masks = block_masks(blocks, most_bits)
    pivots = np.random.default_rng(64).integers(-(2**63), 2**63, PIVOTS, np.int64).tolist()
    table = distinct.withColumn("distances", F.array(*[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte") for p in pivots]))
    choice = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("choice", "shared")
    filed = table.select("fingerprint", "distances", choice)
    crowds = filed.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    met = stored(filed.join(crowds, ["choice", "shared"]), "filed")

    few = met.where(F.col("holders") <= CROWD)
    other = few.select("choice", "shared", F.col("fingerprint").alias("b"), F.col("distances").alias("distances_b"))
    near = [F.abs(F.col("distances")[i] - F.col("distances_b")[i]) <= most_bits for i in range(PIVOTS)]
    pairs = few.withColumnRenamed("fingerprint", "a").join(other, ["choice", "shared"]).where(F.col("a") < F.col("b"))
    for condition in near:
        pairs = pairs.where(condition)
    pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits).select("a", "b")

    reach = most_bits // 2
    flips = [(_signed(m), True) for m in bit_choices(reach)]
    if most_bits % 2:
        flips += [(_signed(m), False) for m in bit_choices(reach + 1) if m.bit_count() > reach]
    flip = F.explode(F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(close).alias("close")) for m, close in flips]))
    keys = met.where(F.col("holders") > CROWD).select("fingerprint").distinct().select("fingerprint", flip.alias("flip"))
    holders = keys.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("key")).agg(
        F.min(F.when(F.col("flip.close"), F.col("fingerprint"))).alias("a"), F.collect_list("fingerprint").alias("all")
    )
    through = holders.where((F.size("all") > 1) & F.col("a").isNotNull()).select("a", F.explode("all").alias("b")).where("a <> b")
    return pairs.unionByName(through).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id (the least doc_id reachable over links) of every document."""
    marked = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = connected_components(links(distinct.select("fingerprint"), most_bits))
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
