"""Near-duplicate vectors by a subspace pigeonhole join.

Vectors of length 1 whose cosine is at least c lie within a squared distance of 2 - 2c. All vectors
are rotated alike, which spreads what they hold evenly, and cut into blocks of few dimensions. If
the squared distance of a pair were over its share (by dimensions) in every block, the sum would be
over the whole budget; so each pair that has to be found is within budget in some block.

In each block, vectors are joined by range: the leading dimensions of the block are cut into a grid,
each vector is at home in one cell and visits those later cells that hold a point within its budget.
How many dimensions the grid has follows from the number of vectors, so that cells hold some thousands.
Pairs that meet in a cell within the block's budget are candidates; a pair counts only in the first of the blocks in which it
is one, and is then verified by its exact cosine. Vectors come with their pairs' cells, so a task
returns only how many links each vector has and the links that hold its groups together, never pairs.

Cells with very many vectors are split into parts; each two parts meet in a group of their own.
Equal vectors are handled once, with their number.

Defined results: a vector that is null, zero, without a label, or with null or non-finite entries links
with nothing and is its own component. Vectors of different dimensions don't link. Rows with equal
vec_id stay rows of their own and count as each other's links. A null vec_id takes part in links, but
is never a component's id and is never kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.staging import stored

LEAST_COSINE = 0.98
BLOCK_DIMS = 8
#: Vectors that a cell of the grid should hold on average, and the most that meet in one group.
CELL_VECTORS = 4000
PART_VECTORS = 8000
#: Width of a cell over the greatest distance within a block's budget.
CELL_WIDTH = 3
#: Added to budgets and reaches for the rounding of sums.
SLACK = 1e-9
#: Vectors compared with each other at a time.
TILE = 2000


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same for each number of dimensions."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def blocks_of(dims: int) -> list[slice]:
    edges = [*range(0, dims, BLOCK_DIMS), dims]
    return [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]


def _directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turned: dict[int, np.ndarray] = {}
    for batch in batches:
        made = []
        for entries in batch.column("entries"):
            values = entries.values
            if values is None or not len(values) or values.null_count:
                made.append(None)
                continue
            v = values.to_numpy(zero_copy_only=False).astype(np.float64)
            largest = np.abs(v).max()
            if not np.isfinite(largest) or not largest:
                made.append(None)
                continue
            v = v / largest
            if len(v) not in turned:
                turned[len(v)] = rotation(len(v))
            made.append(((v / np.sqrt(v @ v)) @ turned[len(v)] + 0.0).tobytes())
        yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "label": batch.column("label"), "direction": pa.array(made, pa.binary())})


def grid_dims(vectors: int, dims: int, budget: float) -> int:
    """How many dimensions of a block are cut, so that cells hold about ``CELL_VECTORS`` of ``vectors`` evenly spread ones."""
    share = min(1.0, CELL_WIDTH * math.sqrt(budget) * math.sqrt(dims / (4 * math.pi)))
    if vectors <= CELL_VECTORS or share == 1:
        return 0
    return min(BLOCK_DIMS, math.ceil(math.log(CELL_VECTORS / vectors) / math.log(share)))


def cells(part: np.ndarray, cut: int, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, at home) of the cells of every row of ``part``: its own, and later ones within ``reach``.

    A cell's number holds its place in each of the first ``cut`` dimensions.
    """
    width = CELL_WIDTH * reach
    radix = int(2 / width) + 3
    rows, places, left = np.arange(len(part)), np.zeros(len(part), np.int64), np.full(len(part), reach * reach)
    home = np.zeros(len(part), np.int64)
    for d in range(cut):
        at = (part[:, d] + 1) / width
        own = np.floor(at).astype(np.int64)
        home = home * radix + own + 1
        x, mine = at[rows], own[rows]
        more = [(rows, places * radix + mine + 1, left)]
        for step, away in ((-1, x - mine), (1, mine + 1 - x)):
            near = (away * width) ** 2 <= left
            more.append((rows[near], places[near] * radix + mine[near] + 1 + step, left[near] - (away[near] * width) ** 2))
        rows, places, left = (np.concatenate(c) for c in zip(*more, strict=True))
    kept = places >= home[rows]
    rows, places = rows[kept], places[kept]
    return rows, places, places == home[rows]


def _filer(most: int, least_cosine: float, with_vectors: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(b.as_buffer()) // 8 for b in batch.column("direction")], np.int64)
            for dims in np.unique(lengths).tolist():
                rows_of_dims = np.flatnonzero(lengths == dims)
                own = batch.take(pa.array(rows_of_dims))
                v = np.frombuffer(b"".join(own.column("direction").to_pylist()), np.float64).reshape(-1, dims)
                for number, block in enumerate(blocks_of(dims)):
                    budget = (2 - 2 * least_cosine) * (block.stop - block.start) / dims
                    cut = min(grid_dims(most, dims, budget), block.stop - block.start)
                    rows, places, home = cells(v[:, block], cut, math.sqrt(budget) + SLACK)
                    for first in range(0, len(rows), 10_000):
                        taken = slice(first, first + 10_000)
                        there = own.take(pa.array(rows[taken]))
                        columns = {
                            "label": there.column("label"),
                            "dims": pa.array(np.full(there.num_rows, dims), pa.int32()),
                            "block": pa.array(np.full(there.num_rows, number), pa.int32()),
                            "cell": pa.array(places[taken]),
                        }
                        if with_vectors:
                            columns |= {"home": pa.array(home[taken]), "node": there.column("node"), "copies": there.column("copies"), "direction": there.column("direction")}
                        yield pa.RecordBatch.from_pydict(columns)

    return run


def _held_together(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each of ``n`` vectors to the first of its group, which connect what the links a-b connect."""
    first = np.arange(n)
    while True:
        low = np.minimum(first[a], first[b])
        new = first.copy()
        np.minimum.at(new, first[a], low)
        np.minimum.at(new, first[b], low)
        new = new[new]
        if (new == first).all():
            moved = np.flatnonzero(first != np.arange(n))
            return moved, first[moved]
        first = new


def _meeting(least_cosine: float):
    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, dims, number, _, part_a, part_b = key
        group = group.sort_values("home", ascending=False, kind="stable")
        v = np.frombuffer(b"".join(group["direction"]), np.float64).reshape(-1, dims)
        homes, part, copies = int(group["home"].sum()), group["part"].to_numpy(), group["copies"].to_numpy()
        blocks = blocks_of(dims)
        budgets = [(2 - 2 * least_cosine) * (b.stop - b.start) / dims + SLACK for b in blocks]
        block = np.ascontiguousarray(v[:, blocks[number]], np.float32)
        norms = (block * block).sum(1)
        found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in range(0, homes, TILE):
            one = slice(i, min(i + TILE, homes))
            for j in range(i, len(v), TILE):
                other = slice(j, min(j + TILE, len(v)))
                apart = norms[one, None] + norms[None, other] - 2 * (block[one] @ block[other].T)
                a, b = np.nonzero(apart <= budgets[number] + 1e-5)
                a, b = a + i, b + j
                taken = (a < b) & ((part_a == part_b) | (part[a] != part[b]))
                a, b = a[taken], b[taken]
                for first in range(0, len(a), 100_000):
                    x, y = a[first : first + 100_000], b[first : first + 100_000]
                    for earlier in range(number + 1):
                        within = np.square(v[x, blocks[earlier]] - v[y, blocks[earlier]]).sum(1) <= budgets[earlier]
                        counts = within if earlier == number else ~within
                        x, y = x[counts], y[counts]
                    close = np.einsum("ij,ij->i", v[x], v[y]) >= least_cosine
                    found_a.append(x[close])
                    found_b.append(y[close])
        a, b = np.concatenate(found_a), np.concatenate(found_b)
        links = np.bincount(a, copies[b], len(v)) + np.bincount(b, copies[a], len(v))
        moved, first = _held_together(a, b, len(v))
        linked, node = np.flatnonzero(links), group["node"].to_numpy()
        return pd.DataFrame(
            {
                "a": np.r_[node[linked], node[moved]],
                "b": np.r_[node[linked], node[first]],
                "n_links": np.r_[links[linked], np.zeros(len(moved))].astype(np.int64),
            }
        )

    return compare


def near_duplicates(vectors: DataFrame, least_cosine: float = LEAST_COSINE, column: str = "embedding") -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, label, ``column``).

    ``n_links`` counts the other rows of the same label with a cosine of ``least_cosine`` or more,
    ``component_id`` is the least vec_id reachable over such links, and ``kept`` marks the row with that id.
    """
    entries = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.col(column).cast("array<double>").alias("entries"))
    rows = stored(entries.mapInArrow(_directions, "vec_id bigint, label string, direction binary"), "directions")
    usable = rows.where("label is not null and direction is not null")
    grouped = usable.groupBy("label", "direction").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
    distinct = stored(grouped.withColumn("node", F.monotonically_increasing_id()), "distinct_directions")

    most = distinct.groupBy("label", F.octet_length("direction")).count().agg(F.max("count")).first()[0] or 0
    place = ["label", "dims", "block", "cell"]
    sizes = distinct.mapInArrow(_filer(most, least_cosine, False), "label string, dims int, block int, cell bigint").groupBy(place).count()
    crowded = sizes.where(F.col("count") > PART_VECTORS).select(*place, F.ceil(F.col("count") * 2 / PART_VECTORS).cast("int").alias("parts"))
    filed = distinct.mapInArrow(
        _filer(most, least_cosine, True),
        "label string, dims int, block int, cell bigint, home boolean, node bigint, copies bigint, direction binary",
    ).join(crowded, place, "left")
    parts = F.coalesce("parts", F.lit(1))
    split = filed.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    met = split.withColumn("part_a", F.least("part", "other")).withColumn("part_b", F.greatest("part", "other")).drop("parts", "other")
    found = stored(met.groupBy(*place, "part_a", "part_b").applyInPandas(_meeting(least_cosine), "a bigint, b bigint, n_links bigint"), "vector_links")

    counts = found.where("n_links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    groups = connected_components(found.where("n_links = 0").select("a", "b")).withColumnRenamed("node", "member")
    placed = distinct.join(counts, "node", "left").join(groups, F.col("node") == F.col("member"), "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    marked = placed.join(least, "component").select("label", "direction", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.join(marked, ["label", "direction"], "left")
    alone = F.col("label").isNull() | F.col("direction").isNull()
    return linked.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
