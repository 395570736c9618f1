"""Locate the rows in which two large tables differ, comparing checksums before rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDES = ("stored", "delivered")


def differing_rows(stored: DataFrame, delivered: DataFrame, columns: Sequence[str], part: str) -> DataFrame:
    """Distinct rows whose number of copies differs between two tables, with both numbers.

    Rows are equal when all ``columns`` are, null with null.  Both tables are first summed up per value of ``part``, one of
    the columns: rows counted, and two sums of hashes, which order does not change and copies do.  Only parts whose
    sums differ are then compared row by row, so that equal parts are read but never shuffled.
    """
    both = [side.select(*columns, F.lit(i).alias("side")) for i, side in enumerate((stored, delivered))]
    rows = both[0].unionByName(both[1])
    way = F.col("side") * 2 - 1
    hashes = [F.xxhash64(*columns, F.lit(seed)).cast("decimal(20,0)") for seed in (0, 1)]
    sums = [F.sum(way).alias("rows"), *[F.sum(way * value).alias(f"sum{i}") for i, value in enumerate(hashes)]]
    parts = rows.groupBy(F.col(part).alias("part")).agg(*sums).where("rows <> 0 or sum0 <> 0 or sum1 <> 0").select("part")
    suspects = rows.join(parts, rows[part].eqNullSafe(parts.part), "left_semi")
    copies = [F.count_if(F.col("side") == i).alias(f"{side}_copies") for i, side in enumerate(SIDES)]
    return suspects.groupBy(*columns).agg(*copies).where("stored_copies <> delivered_copies")
