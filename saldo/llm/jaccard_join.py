"""Link documents whose sets of word shingles are alike: an exact join in Jaccard's metric space.

The Jaccard distance of two sets is a metric, so regions around pivots, widened by the triangle inequality,
hold every pair of close documents.  Unrelated documents are all at distance 1 from each other, which leaves
documents useless as pivots for a whole corpus.  The first pivots are therefore single shingles: a document's
nearest pivots are its own rarest shingles, and two documents closer than `1 - likeness` share one of the
first few.  Sketches rule out most pairs there.  What is left falls into small regions of near copies, which
documents as pivots then split again and again until the pairs in them are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.components import connected_components, local_components
from saldo.llm.storage import id_column, key_filter, passes, slot_of, written
from saldo.llm.words import bounded_slices, per_slice, split_words

# Hash buckets in which the corpus is counted to tell frequent shingles from rare ones.
LOAD_BUCKETS = 1 << 16
# Members of a region, and shingles of its sets, that one comparison holds at once; larger regions are cut.
REGION_ROWS = 4_096
REGION_SHINGLES = 1 << 22
# Sets up to which a region is compared directly, and pivots for splitting larger ones.
SMALL_REGION = 64
PIVOTS = 8


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words per text, A to Z in lower case, and the texts' offsets.

    A text of fewer words is one run as a whole; a text without words has none.
    """
    words, codes, offsets = split_words(pc.ascii_lower(texts))
    known = pd.util.hash_array(np.array(words.to_pylist(), dtype=object), categorize=False) if len(words) else np.zeros(0, np.uint64)
    running = np.concatenate((known[codes], np.zeros(width, np.uint64)))
    counts = np.diff(offsets)
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    hashes = np.zeros(len(codes), dtype=np.uint64)
    left = np.repeat(offsets[1:], counts) - np.arange(len(codes))
    for place in range(width):
        inside = np.where(left > place, running[place : place + len(codes)], np.uint64(0))
        hashes = (hashes ^ inside) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    starts = np.arange(len(codes)) - np.repeat(offsets[:-1], counts) < np.repeat(sizes, counts)
    return hashes[starts], np.concatenate(([0], np.cumsum(sizes)))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and the texts' offsets."""
    hashes, offsets = shingle_hashes(texts, width)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        hashes[start:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[offsets]


def sketch(shingles: np.ndarray) -> bytes:
    """A bitmap whose bits flip with every shingle, about one bit a shingle and 256 at least.

    Two sets' bitmaps differ in at most as many bits as the sets differ in shingles.
    """
    bits = max(256, 1 << int(len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(20)) & np.uint64(bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def close_sketches(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a region whose sketches do not rule out a likeness of `percent`."""
    order = np.argsort(sizes, kind="stable")
    left, right = [], []
    folded: dict[int, np.ndarray] = {}
    for place, item in enumerate(order[:-1]):
        # Sorted by size, the partners of a set end where another is too large for it.
        end = np.searchsorted(sizes[order], 100 * sizes[item] // percent, side="right")
        width = len(sketches[item])
        if width not in folded:
            folded = {width: np.array([np.bitwise_xor.reduce(sketches[i].reshape(-1, width), axis=0) if len(sketches[i]) >= width else np.zeros(width, np.uint64) for i in order])}
        others = folded[width][place + 1 : end]
        apart = np.bitwise_count(others ^ folded[width][place]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero((100 + percent) * apart <= (100 - percent) * (sizes[order[place + 1 : end]] + sizes[item]))
        left.append(np.full(len(near), item))
        right.append(order[place + 1 + near])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2


def _compare(sets: list[np.ndarray], members: np.ndarray, percent: int) -> list[np.ndarray]:
    """Links among the members of a region, each as (a, b), found by counting the shingles that they share."""
    sizes = np.array([len(sets[i]) for i in members])
    owner = np.repeat(np.arange(len(members)), sizes)
    _, shingle = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders, starts = owner[order], np.concatenate(([0], np.cumsum(np.bincount(shingle))))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    links = []
    for item in range(len(members) - 1):
        own = shingle[bounds[item] : bounds[item + 1]]
        lengths = starts[own + 1] - starts[own]
        places = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(holders[places], minlength=len(members))
        near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[item] - shared))
        near = near[near > item]
        links.append(np.stack((np.full(len(near), members[item]), members[near]), axis=1))
    return links


def join_region(sets: list[np.ndarray], percent: int, members: np.ndarray | None = None) -> list[np.ndarray]:
    """All links of a region, which is split around pivots for as long as that makes it smaller.

    A set within the allowed distance of another lies at most twice that distance farther from the other's
    pivot than from its own, and is copied to the regions of such pivots.
    """
    members = np.arange(len(sets)) if members is None else members
    if len(members) <= SMALL_REGION:
        return _compare(sets, members, percent)
    pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(np.int64)]
    distances = np.empty((len(members), PIVOTS))
    every, sizes = np.concatenate([sets[i] for i in members]), np.array([len(sets[i]) for i in members])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    for column, pivot in enumerate(pivots):
        held = np.concatenate(([0], np.cumsum(np.isin(every, sets[pivot]))))
        shared = held[bounds[1:]] - held[bounds[:-1]]
        distances[:, column] = 1 - shared / (sizes + len(sets[pivot]) - shared)
    near = distances <= distances.min(axis=1, keepdims=True) + 2 * (1 - percent / 100) + 1e-9
    home = np.bincount(distances.argmin(axis=1), minlength=PIVOTS)
    regions = [members[near[:, column]] for column in np.flatnonzero(home)]
    if sum(len(region) ** 2 for region in regions) > len(members) ** 2 / 2:
        return _compare(sets, members, percent)
    return [link for region in regions for link in join_region(sets, percent, region)]


def _grouped(function: Callable[[pa.Table], pa.Table]) -> Callable:
    """Apply a function to each run of rows with equal first column, within sorted partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            table = pa.Table.from_batches(held)
            edges = np.flatnonzero(np.diff(table.column(0).to_numpy(), prepend=table.column(0)[0].as_py() - 1))
            yield from _joined(function(table.slice(a, b - a)) for a, b in zip(edges[:-1], edges[1:], strict=True))
            held = table.slice(edges[-1]).combine_chunks().to_batches()
        if held:
            yield from function(pa.Table.from_batches(held)).to_batches()

    return run


def _joined(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    found = [table for table in tables if table.num_rows]
    return iter(pa.concat_tables(found).combine_chunks().to_batches() if found else ())


def _spanning(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """As few links as join the same nodes: each to the first of its component."""
    first = local_components(len(nodes), left, right)
    joined = np.flatnonzero(first != np.arange(len(nodes)))
    return pa.table({"a": pa.array(nodes[joined], pa.int64()), "b": pa.array(nodes[first[joined]], pa.int64())})


def _cut(rows: DataFrame, key: str, cuts: F.Column, columns: list[str]) -> DataFrame:
    """Deal a region's rows to pairs of cuts, so that any two rows meet, and sort partitions by them.

    One hash stands for region and cuts.  Should two be equal, more rows than needed are compared.  Rows are also sorted by
    node, so that a task that runs again finds the same links.
    """
    mine = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("long")
    dealt = rows.withColumn("cuts", cuts).withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
    keyed = dealt.select(F.xxhash64(key, F.least("mine", "other"), F.greatest("mine", "other")).alias("key"), *columns)
    return keyed.repartition("key").sortWithinPartitions("key", "node")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Find the groups of documents that links of at least `percent` Jaccard similarity connect.

    A document's set holds the distinct runs of `width` words, A to Z in lower case; fewer words are one run.  The
    join misses no link: hashes of 64 bits stand for shingles and for equal sets.

    Takes `doc_id`, of any type with an order, and `text`; other columns are ignored.  Returns one row per input row:
    doc_id, n_shingles (size of its set) and component_id (the smallest doc_id that links lead to, its own included).  Null texts and texts
    without words have no shingles and no links.  Repeated rows are linked as equal texts are; null doc_ids are
    passed over when a component gets its id, which is null if it has no other.
    """
    texts = docs.select(id_column(docs), F.coalesce("text", F.lit("")).alias("text"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LOAD_BUCKETS, dtype=np.int64)
        for batch in bounded_slices(batches):
            hashes, _ = shingle_hashes(batch.column("text"), width)
            counts += np.bincount(hashes & np.uint64(LOAD_BUCKETS - 1), minlength=LOAD_BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(LOAD_BUCKETS), "hits": counts})

    loads = np.zeros(LOAD_BUCKETS, dtype=np.int64)
    for row in texts.select("text").mapInArrow(load, "bucket long, hits long").groupBy("bucket").agg(F.sum("hits").alias("hits")).toLocalIterator():
        loads[row["bucket"]] = row["hits"]
    # Shingles are ranked by how full their bucket is, then by hash: any order is right, and this one is short.
    fullness = np.log2(1 + loads / max(1.0, loads.mean())).astype(np.float32)
    shared_order = docs.sparkSession.sparkContext.broadcast(np.where(fullness < 1.2, 0, np.ceil(fullness * 8)).astype(np.uint8))

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = shingle_sets(batch.column("text"), width)
        ranks = shared_order.value[shingles & np.uint64(LOAD_BUCKETS - 1)]
        nodes, firsts, sketches = [], [], []
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            own, size = shingles[start:end], end - start
            nodes.append(int(pd.util.hash_array(own).sum(dtype=np.uint64)) >> 1 if size else None)
            few = size - -(-percent * size // 100) + 1 if size else 0
            rank = ranks[start:end]
            order = np.argsort(rank, kind="stable") if rank.any() else slice(None)
            firsts.append(own[order][:few].view(np.int64))
            sketches.append(sketch(own) if size else None)
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(np.diff(offsets)),
                "node": pa.array(nodes, pa.int64()),
                "firsts": pa.array(firsts, pa.list_(pa.int64())),
                "sketch": pa.array(sketches, pa.binary()),
            }
        )

    described = texts.mapInArrow(per_slice(describe), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long, firsts array<long>, sketch binary")
    rows = written(described, "shingle-sets")

    # Most shared shingles belong to two documents, whose pair is then known without another look at the corpus.
    pivots = rows.select("node", F.explode("firsts").alias("pivot")).groupBy("pivot")
    regions = written(pivots.agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("held")).filter("a < b"), "regions")
    pairs = regions.filter("held = 2").select("a", "b").distinct()
    two = pairs.select(F.xxhash64("a", "b").alias("region"), F.lit(2).cast("long").alias("held"), F.explode(F.array("a", "b")).alias("node"))
    larger = regions.filter("held > 2").select("pivot")
    frequent = key_filter(larger)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = batch.filter(pa.array(passes(batch.column("slot").to_numpy(), frequent)))
            yield close.select(["node", "pivot"])

    slots = rows.select("node", F.explode("firsts").alias("pivot")).withColumn("slot", slot_of("pivot"))
    members = written(slots.mapInArrow(holders, "node long, pivot long").join(larger, "pivot").distinct(), "region-members")
    # Near copies share many shingles: of regions with the same members, one is enough.
    content = members.groupBy("pivot").agg(
        F.count("*").alias("held"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")
    )
    single = content.groupBy("held", "x", "y").agg(F.min("pivot").alias("pivot")).select("pivot", "held")
    many = members.join(single, "pivot").select(F.col("pivot").alias("region"), "held", "node")
    sketches = rows.filter("node is not null").groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    near = two.union(many).join(sketches, "node")

    def sift(region: pa.Table) -> pa.Table:
        nodes, sizes = region.column("node").to_numpy(), region.column("size").to_numpy()
        bitmaps = [np.frombuffer(bits, dtype=np.uint64) for bits in region.column("sketch").to_pylist()]
        return _spanning(nodes, *close_sketches(bitmaps, sizes, percent))

    cut = _cut(near, "region", F.ceil(F.col("held") / REGION_ROWS), ["node", "size", "sketch"])
    maybe = connected_components(cut.mapInArrow(_grouped(sift), "a long, b long"))

    # Only documents in such groups are read again, for their whole sets: one of each set.
    chosen = rows.join(maybe, "node").groupBy("node", "component").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    chosen = written(chosen, "near-copies")
    wanted = key_filter(chosen.select("doc_id"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = batch.filter(pa.array(passes(batch.column("slot").to_numpy(), wanted)))
            for part in bounded_slices(iter([close])) if close.num_rows else ():
                shingles, offsets = shingle_sets(part.column("text"), width)
                sets = [shingles[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                nodes = [int(pd.util.hash_array(own).sum(dtype=np.uint64)) >> 1 if len(own) else None for own in sets]
                yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "shingles": pa.array([own.tobytes() for own in sets], pa.binary())})

    sets = texts.select("text", slot_of("doc_id").alias("slot")).mapInArrow(whole_sets, "node long, shingles binary")
    weights = chosen.groupBy("component").agg(F.ceil(F.sum("size") / REGION_SHINGLES).alias("parts"))
    one_each = sets.groupBy("node").agg(F.first("shingles").alias("shingles"))
    grouped = one_each.join(chosen.select("node", "component"), "node").join(weights, "component")

    def compare(region: pa.Table) -> pa.Table:
        nodes = region.column("node").to_numpy()
        links = join_region([np.frombuffer(own, dtype=np.uint64) for own in region.column("shingles").to_pylist()], percent)
        found = np.concatenate([np.zeros((0, 2), np.int64), *links])
        return _spanning(nodes, found[:, 0], found[:, 1])

    links = _cut(grouped, "component", F.col("parts"), ["node", "shingles"]).mapInArrow(_grouped(compare), "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "linked")
    # Documents without shingles get numbers below zero, which no set has, so that they do not meet in one task.
    alone = -1 - F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    placed = rows.select("doc_id", "n_shingles", F.coalesce("node", alone).alias("node")).join(linked, F.col("node") == F.col("linked"), "left")
    placed = placed.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    ids = placed.filter("component >= 0").groupBy(F.col("component").alias("c")).agg(F.min("doc_id").alias("least_id"))
    return placed.join(ids, F.col("component") == F.col("c"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("component") < 0, F.col("doc_id")).otherwise(F.col("least_id")).alias("component_id")
    )
