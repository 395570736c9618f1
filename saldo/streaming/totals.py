"""Daily turnover as the state of a stream: no posting is stored or read twice.

Spark keeps the sums of every open day and account as streaming state, and each batch hands on the totals that it
changed.  A day closes once postings arrive for days so much later that none of its own can still count; its state
then goes.  Postings that come later than allowed take no part; the stream of late postings lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from saldo.operators.turnover import posting_legs, priced_turnover
from saldo.plans.jobs import LedgerRun
from saldo.schemas import MONEY

CHANGES = "stream.turnover_totals"
COLUMNS = ("on_date", "account_rk", "credit_amount", "debet_amount")
CHANGE = T.StructType([T.StructField("on_date", T.DateType()), T.StructField("account_rk", T.LongType()), T.StructField("credit_amount", MONEY),
                       T.StructField("debet_amount", MONEY), T.StructField("batch", T.LongType())])


def start_total_stream(run: LedgerRun, postings: DataFrame, checkpoint: str, late_days: int, disorder_days: int = 0,
                       available_now: bool = True) -> StreamingQuery:
    """Sum turnover per day and account from a streaming DataFrame of postings.

    Postings count that arrive up to ``late_days`` after their operation day.  ``disorder_days`` says how far the
    stream may hand postings on out of the order in which they arrived; days stay open so much longer.
    """
    in_time = postings.where(F.datediff(F.to_date("loaded_at"), "oper_date") <= late_days)
    timed = in_time.withColumn("oper_date", F.col("oper_date").cast("timestamp")).withWatermark("oper_date", f"{late_days + disorder_days + 1} days")
    totals = posting_legs(timed).groupBy("oper_date", "account_rk").agg(
        F.sum("credit_amount").cast(MONEY).alias("credit_amount"), F.sum("debet_amount").cast(MONEY).alias("debet_amount"))

    def keep(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(F.to_date("oper_date").alias("on_date"), *COLUMNS[1:], F.lit(batch_id).cast("long").alias("batch"))
        run.warehouse.replace_slices(CHANGES, rows, ["batch"], [(batch_id,)])

    writer = totals.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_turnover(run: LedgerRun) -> DataFrame:
    """The turnover mart rows of everything that :func:`start_total_stream` has counted so far."""
    changes = run.warehouse.read(CHANGES, CHANGE)
    latest = changes.groupBy("on_date", "account_rk").agg(F.max_by(F.struct(*COLUMNS[2:]), "batch").alias("total"))
    return priced_turnover(latest.select("on_date", "account_rk", "total.*"), run.ledger.snapshots(), run.ledger.rates())
