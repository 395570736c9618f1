"""Mix documents from several sources to target weights by a low-discrepancy schedule."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from saldo.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
# Words that one slot of the schedule takes from its source.
BLOCK_WORDS = 128
# Bits of a schedule point; source shares are rounded to as many.
POINT_BITS = 40


def share_targets(sizes: Sequence[int], weights: Sequence[int], most: int = 3) -> list[float]:
    """Share the total size by weight, holding each target at `most` times its source's size.

    What a held source leaves over is shared anew by weight until no target lies above its bound.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] >= most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def points_below(slots: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """How many of the first `slots` van der Corput points lie below `bound` (in units of 2**-POINT_BITS).

    The points below a bound form one dyadic interval per set bit of it, and each interval is met at every
    2**k-th slot, so the count needs no list of points.
    """
    slots, bound = np.broadcast_arrays(np.asarray(slots, np.int64), np.asarray(bound, np.int64))
    count = np.where(bound >> POINT_BITS, slots, 0)
    residue = np.zeros(slots.shape, np.int64)
    for depth in range(1, POINT_BITS + 1):
        bit = bound >> (POINT_BITS - depth) & 1
        count += np.where((bit == 1) & (bound >> POINT_BITS == 0), (slots - residue + (1 << depth) - 1) >> depth, 0)
        residue += bit << (depth - 1)
    return count


def schedule_points(slots: np.ndarray) -> np.ndarray:
    """The van der Corput point of each slot: its bits in reverse, in units of 2**-POINT_BITS."""
    points, slots = np.zeros(len(slots), np.int64), slots.astype(np.int64)
    for bit in range(POINT_BITS):
        points |= (slots >> bit & 1) << (POINT_BITS - 1 - bit)
    return points


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Plan a mixture as large as the input in which every source takes its target share.

    Sources, in code point order with null last, take the weights in turn.  Each source's documents are
    shuffled by a hash and laid end to end, again and again, in blocks of BLOCK_WORDS words.  The schedule's
    slots go to sources by their van der Corput points, and the n-th slot of a source takes its n-th block, so
    that any stretch of the schedule holds the sources in proportion.  What the schedule leaves of a source's
    target follows in closing slots, so that every source gets its target to the word, and a word at least if
    its target is above zero.  Reruns agree.

    Takes `doc_id`, `text` and `source`; other columns are ignored.  Returns two tables.  The first has one row
    per input row: doc_id, size (words), source, source_size, target, taken (words the mixture takes,
    repeats counted) and passes (how often it takes the document's first word).  The second is the mixture:
    slot, doc_id, first_word and words of every stretch.  Empty and null texts have size 0 and are never
    taken; repeated rows count each; one number per source passes through the driver.  `row` may name a column of
    distinct row numbers, which the first table then has as well.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
    )
    part = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(9)), 54)
    rows = written(sized.withColumn("part", part), "document-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [source["size"] for source in sources]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], most)
    total = sum(sizes)
    slots = -(-total // BLOCK_WORDS)
    edges = np.round(np.cumsum([0.0, *targets]) / max(total, 1) * (1 << POINT_BITS)).astype(np.int64)
    edges[-1] = 1 << POINT_BITS
    # A slot takes what is left of its source's target, which may be less than a block or nothing.
    ends = [min(max(round(target), int(target > 0)), most * size) for target, size in zip(targets, sizes, strict=True)]
    given = np.diff(points_below(np.full(len(edges), slots), edges))
    blocks = -(-np.array(ends, np.int64) // BLOCK_WORDS)
    closing = np.cumsum([0, *np.maximum(blocks - given, 0)])
    known = [(s["source"], i, s["size"], targets[i], ends[i]) for i, s in enumerate(sources)]
    table = spark.createDataFrame(known, "source string, number int, source_size long, target double, end long")

    def deal(batches):
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            number = np.searchsorted(edges, schedule_points(slot), side="right") - 1
            block = points_below(slot, edges[number + 1]) - points_below(slot, edges[number])
            late = slot >= slots
            number[late] = np.searchsorted(closing, slot[late] - slots, side="right") - 1
            block[late] = given[number[late]] + slot[late] - slots - closing[number[late]]
            yield pa.RecordBatch.from_pydict({"slot": slot, "number": pa.array(number, pa.int32()), "block": block})

    dealt = spark.range(slots + int(closing[-1])).toDF("slot").mapInArrow(deal, "slot long, number int, block long")

    # Where each document lies in its source: words in earlier parts, and before it in its own part.
    by_part = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    parts = by_part.select(F.col("source").alias("s"), F.col("part").alias("p"), before.alias("before"))
    inside = F.sum("size").over(
        Window.partitionBy("source", "part").orderBy(F.xxhash64("doc_id"), "doc_id", "row").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = (
        rows.withColumn("inside", inside - F.col("size"))
        .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .drop("s", "p")
        .join(table.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("begin", F.col("before") + F.col("inside"))
        .select("row", "doc_id", "source", "size", "source_size", "number", "target", "end", "begin")
    )
    placed = written(placed, "document-places")
    laps = placed.filter("size > 0 and begin < end").select(
        "row", "doc_id", "number", "size", "end", F.explode(F.expr("sequence(begin, end - 1, source_size)")).alias("from")
    )
    cut = F.least(F.col("from") + F.col("size"), F.col("end"))
    stretches = laps.withColumn("to", cut).withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("from") / BLOCK_WORDS), F.floor((F.col("to") - 1) / BLOCK_WORDS)))
    )
    first = F.greatest("from", F.col("block") * BLOCK_WORDS)
    last = F.least("to", (F.col("block") + 1) * BLOCK_WORDS)
    mixture = stretches.join(dealt, ["number", "block"]).select(
        "slot", "row", "doc_id", (first - F.col("from")).alias("first_word"), (last - first).alias("words")
    )
    taken = mixture.groupBy("row").agg(F.sum("words").alias("taken"), F.count_if(F.col("first_word") == 0).alias("passes"))
    plan = placed.join(taken, "row", "left").select(
        "doc_id",
        "size",
        "source",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("passes", F.lit(0)).alias("passes"),
        *([F.col("row").alias(row)] if row else []),
    )
    return plan, mixture.drop("row")
