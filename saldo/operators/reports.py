"""Reports built on Form 101 rows: roll-up, month-over-month change, reconciliation, round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.ledger import side_sign
from saldo.schemas import MONEY, WIDE_MONEY

TOTALS = ("balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total")
LINE_KEY = ("chapter", "ledger_account", "characteristic")


def form_rollup(form: DataFrame) -> DataFrame:
    """Sums of the four totals per chapter and first-order account, per chapter, and overall."""
    grouped = (form.withColumn("ledger1", F.substring("ledger_account", 1, 3))
               .rollup("chapter", "ledger1")
               .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("form_rows"),
                    *[F.sum(c).cast(WIDE_MONEY).alias(c) for c in TOTALS]))
    level = (F.when(F.col("_gid") == 0, "ledger1").when(F.col("_gid") == 1, "chapter").otherwise("total"))
    return grouped.select(level.alias("rollup_level"), "chapter", "ledger1", "form_rows", *TOTALS)


def month_over_month(forms: DataFrame) -> DataFrame:
    """Each line's closing total against the same line of the period before.

    One row per line of every period that follows another period in ``forms``.
    """
    periods = forms.select("from_date", "to_date").distinct()
    later = periods.alias("l").join(
        periods.alias("e"), F.col("e.to_date") == F.date_sub(F.col("l.from_date"), 1), "left_semi")
    cur = forms.join(later, ["from_date", "to_date"], "left_semi").alias("c")
    prev = forms.alias("p")
    joined = cur.join(
        prev,
        (F.col("p.to_date") == F.date_sub(F.col("c.from_date"), 1))
        & F.col("p.chapter").eqNullSafe(F.col("c.chapter"))
        & F.col("p.ledger_account").eqNullSafe(F.col("c.ledger_account"))
        & F.col("p.characteristic").eqNullSafe(F.col("c.characteristic")),
        "left")
    return joined.select(
        F.col("c.to_date").alias("to_date"),
        F.col("c.chapter").alias("chapter"),
        F.col("c.ledger_account").alias("ledger_account"),
        F.col("c.characteristic").alias("characteristic"),
        F.col("p.balance_out_total").alias("balance_out_total_prev"),
        F.col("c.balance_out_total").alias("balance_out_total"),
        (F.col("c.balance_out_total") - F.col("p.balance_out_total")).cast(T.DecimalType(24, 8)).alias("change"),
    )


def reconciliation(form: DataFrame) -> DataFrame:
    """Closing total minus (opening total plus signed turnover), nulls as 0; null for unknown sides."""
    z = {c: F.coalesce(F.col(c), F.lit(0).cast(MONEY)) for c in TOTALS}
    expected = z["balance_in_total"] + side_sign(F.col("characteristic")) * (
        z["turn_deb_total"] - z["turn_cre_total"])
    return form.select(
        *LINE_KEY, *TOTALS,
        (z["balance_out_total"] - expected).cast(T.DecimalType(26, 8)).alias("difference"))


def roundtrip_counts(form: DataFrame, copy: DataFrame, exported_rows: int) -> DataFrame:
    """One row comparing the form and its re-imported copy as multisets of rows."""
    spark = form.sparkSession
    missing = form.exceptAll(copy).count()
    extra = copy.exceptAll(form).count()
    imported = copy.count()
    schema = "exported_rows bigint, imported_rows bigint, missing_rows bigint, extra_rows bigint"
    return spark.createDataFrame([(exported_rows, imported, missing, extra)], schema)
