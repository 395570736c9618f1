"""Nearest neighbours by cosine: inverted lists, scanned over a growing number of dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from saldo.llm.storage import written

# Vectors, about, that the list centres are fitted on; every vector is then put in a list and can be found.
SAMPLE_VECTORS = 20_000
# Vectors per list, and the most lists there are; beyond that lists grow with the table.
LIST_ROWS, MOST_LISTS = 12, 4_096
# Share of the lists that a query probes, what is added each time that lists are twice as long, and the least number.
# Vectors without clusters need so many, as their neighbours lie in any direction: of 10,000 to 50,000 such vectors with
# 64 dimensions, these shares held 95% or more of the nearest five.  Clustered vectors need fewer.
PROBED_SHARE, SHARE_PER_DOUBLING, LEAST_PROBES = 0.4, 0.05, 64
# Rows of neighbouring lists, and queries probing them, that one task group takes at most; longer lists are cut.
# Small tables are dealt to so many groups.
GROUP_ROWS, LEAST_GROUPS = 8_192, 32
# Vectors that are compared with all centres at a time.
SLICE_ROWS = 1_024
# Dimensions added between two tests, and how many standard errors a partial distance may mislead by.
STEP_DIMENSIONS = 16
SURENESS = 2.1


def _matrix(vectors: pa.Array, dtype=np.float64) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _closest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each row's closest centre."""
    slices = [(rows[start : start + SLICE_ROWS] @ centres.T).argmax(axis=1) for start in range(0, len(rows), SLICE_ROWS)]
    return np.concatenate([np.zeros(0, np.int64), *slices])


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means on unit vectors, started from evenly spaced rows."""
    distinct = np.unique(sample, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        nearest = _closest(distinct, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, distinct)
        norms = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, after which any first dimensions tell about all of a distance."""
    return np.linalg.qr(np.random.default_rng(1).normal(size=(dimensions, dimensions)))[0]


def lists_to_probe(lists: int, rows: int) -> int:
    """How many of the lists that hold `rows` vectors a query probes."""
    doublings = max(0.0, np.log2(rows / lists / LIST_ROWS))
    return max(LEAST_PROBES, int(np.ceil(lists * min(1.0, PROBED_SHARE + SHARE_PER_DOUBLING * doublings))))


def scan(blocks: list[np.ndarray], query: np.ndarray, k: int, alive: np.ndarray) -> np.ndarray:
    """Those of the candidates `alive` that may be among the `k` nearest, by adaptive scan of column blocks.

    After each block, a candidate leaves when its distance so far, carried on to all dimensions, is
    farther than the k-th nearest known by more than chance explains.
    """
    dimensions = sum(len(block) for block in blocks)
    if len(alive) <= k:
        return alive
    first = alive[np.linspace(0, len(alive) - 1, min(len(alive), 16 * k)).astype(np.int64)]
    place = 0
    known = np.zeros(len(first))
    partial = np.zeros(len(alive))
    for block in blocks:
        known += ((block[:, first] - query[place : place + len(block), None]) ** 2).sum(axis=0)
        place += len(block)
    bound, place = np.partition(known, k - 1)[k - 1], 0
    for block in blocks:
        partial += ((block[:, alive] - query[place : place + len(block), None]) ** 2).sum(axis=0)
        place += len(block)
        slack = 1.0 if place == dimensions else (1 + SURENESS / np.sqrt(place)) ** 2 * place / dimensions
        stay = partial <= bound * slack + 1e-9
        alive, partial = alive[stay], partial[stay]
    if len(alive) <= k:
        return alive
    return alive[partial <= np.partition(partial, k - 1)[k - 1] + 1e-9]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Find each query's `k` nearest other vectors by cosine.

    Both tables have `vec_id` and `embedding`; other columns are ignored.  Returns query_id, rank (from 1), vec_id
    and score (the cosine of the original vectors in double precision); ties go to the smaller vec_id.  Vectors
    that are null, zero, of another length than most, or hold null or non-finite components take no part.  Of
    equal vectors only the k + 1 smallest ids can be among the nearest, so the others leave early; rows that repeat
    a vec_id count once.  With fewer than `k` candidates, all are returned.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    points, lengths = _usable(vectors), _usable(vectors).groupBy(F.size("v").alias("n")).count()
    common = lengths.orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], result)
    size, total = common["n"], common["count"]
    points = points.filter(F.size("v") == size)
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_VECTORS / total) * (1 << 30))
    sample = np.array([row.v for row in points.filter(share).select("v").toLocalIterator()], dtype=np.float64)
    if not len(sample):
        sample = np.array([points.first()["v"]], dtype=np.float64)
    centres, turn = fit_centres(_unit(sample), min(MOST_LISTS, -(-total // LIST_ROWS))), rotation(size)

    same = Window.partitionBy("v").orderBy("id")
    few = points.distinct().withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).select("id", "v")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _closest(_unit(_matrix(batch.column("v"))), centres) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], names=["id", "v", "list"])

    listed = written(few.mapInArrow(place, "id long, v array<double>, list int"), "vector-lists")
    held = np.zeros(len(centres), dtype=np.int64)
    for row in listed.groupBy("list").count().collect():
        held[row["list"]] = row["count"]

    # Lists that lie close together are searched in one group.
    filled = np.flatnonzero(held)
    regions = _closest(centres[filled], fit_centres(centres[filled], int(np.sqrt(len(filled)))))
    filled = filled[np.argsort(regions, kind="stable")]
    group_rows = min(GROUP_ROWS, -(-int(held.sum()) // LEAST_GROUPS))
    groups = np.unique((np.cumsum(held[filled]) - held[filled]) // group_rows, return_inverse=True)[1]
    firsts, probes = np.flatnonzero(np.diff(groups, prepend=-1)), lists_to_probe(len(filled), int(held.sum()))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(start, SLICE_ROWS) for batch in batches for start in range(0, batch.num_rows, SLICE_ROWS)):
            close = _unit(_matrix(batch.column("v"))) @ centres[filled].T
            order = np.argsort(-close, axis=1, kind="stable")
            # More lists than usual are probed where the nearest hold too few vectors.
            before = np.cumsum(held[filled][order], axis=1) - held[filled][order]
            last = ((np.arange(len(filled)) < probes) | (before <= k)).sum(axis=1) - 1
            reach = np.take_along_axis(close, np.take_along_axis(order, last[:, None], 1), 1) - 1e-12
            query, group = np.nonzero(np.logical_or.reduceat(close >= reach, firsts, axis=1))
            columns = [*(column.take(pa.array(query)) for column in batch.columns), pa.array(reach[query, 0]), pa.array(group, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "v", "reach", "group"])

    asked = _usable(queries).filter(F.size("v") == size).distinct().mapInArrow(probe, "id long, v array<double>, reach double, group int")
    asked = written(asked, "vector-probes")
    asking = {row["group"]: row["count"] for row in asked.groupBy("group").count().collect()}
    sizes = np.add.reduceat(held[filled], firsts)
    cuts = [(i, -(-int(rows) // GROUP_ROWS), -(-asking.get(i, 1) // GROUP_ROWS)) for i, rows in enumerate(sizes)]
    # One row per group and one per list, of which there are at most MOST_LISTS.
    cut = F.broadcast(spark.createDataFrame(cuts, "group int, row_cuts int, query_cuts int"))
    group_of = F.broadcast(spark.createDataFrame(list(zip(filled.tolist(), groups.tolist(), strict=True)), "list int, group int"))

    def dealt(frame: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        mine, every = F.pmod(F.xxhash64("id"), F.col(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        rows = frame.join(cut, "group").withColumn("mine", mine).withColumn("every", every)
        a, b = ("every", "mine") if asks else ("mine", "every")
        return rows.withColumns({"row_cut": F.col(a), "query_cut": F.col(b), "asks": F.lit(asks)}).drop("mine", "every", "row_cuts", "query_cuts")

    candidates = dealt(listed.join(group_of, "list"), "row_cuts", "query_cuts", False)
    both = candidates.unionByName(dealt(asked, "query_cuts", "row_cuts", True), allowMissingColumns=True)

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, rows = group.column("id").to_numpy(), _matrix(group.column("v").combine_chunks())
        candidates, wanted = np.flatnonzero(~asks), np.flatnonzero(asks)
        found: list[tuple] = []
        if len(candidates) and len(wanted):
            units = _unit(rows)
            lists, member = np.unique(group.column("list").drop_null().to_numpy(), return_inverse=True)
            probed = units[wanted] @ centres[lists].T >= group.column("reach").drop_null().to_numpy()[:, None]
            turned = units @ turn
            columns = np.ascontiguousarray(turned[candidates].T)
            blocks = [columns[start : start + STEP_DIMENSIONS] for start in range(0, size, STEP_DIMENSIONS)]
            for query, own in zip(wanted, probed, strict=True):
                near = candidates[scan(blocks, turned[query], k + 1, np.flatnonzero(own[member]))]
                near = near[ids[near] != ids[query]]
                a, b = rows[near], rows[query]
                scores = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum()))
                best = np.lexsort((ids[near], -scores))[:k]
                found += zip(np.full(len(best), ids[query]), ids[near][best], scores[best], strict=True)
        query_ids, vec_ids, scores = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    hits = both.groupBy("group", "row_cut", "query_cut").applyInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    """Ids with vectors, as doubles, that have a cosine with others."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
    return rows.filter(F.col("id").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))
