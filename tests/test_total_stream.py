"""Turnover kept as streaming state, over a restart and with postings that come too late."""

from __future__ import annotations

import datetime as dt

from helpers import normalized
from ledger_builder import POSTINGS_STORED, posting, snapshot, write_ledger
from saldo.operators.turnover import account_turnover
from saldo.plans.jobs import LedgerRun
from saldo.streaming.totals import start_total_stream, streamed_turnover


def test_streamed_totals_equal_turnover_after_a_restart(spark, tmp_path):
    in_time = [posting("2018-01-03", 1, 2, 5, None), posting("2018-01-03", 1, 1, 7, 8), posting("2018-01-20", 2, 1, 3, 4), posting("2018-01-15", 1, 2, 1, 1, "2018-01-24T10:00:00"), posting("2018-02-20", 1, 3, 1, 1)]
    too_late = posting("2018-01-03", 1, 2, 100, 100, "2018-02-21T10:00:00")
    batches = [in_time[:2], in_time[2:3], in_time[3:4], [in_time[4], too_late]]
    folder = write_ledger(spark, tmp_path / "ledger", postings=[row for batch in batches for row in batch], balance_snapshots=[snapshot(1, 1, 0), snapshot(2, 1, 0)])
    run, source = LedgerRun.fresh(spark, folder, "totals"), str(tmp_path / "arrivals")
    for rows in batches:  # each run goes on where the one before stopped
        spark.createDataFrame(rows, POSTINGS_STORED).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(POSTINGS_STORED).parquet(source)
        start_total_stream(run, stream, str(tmp_path / "checkpoint"), late_days=10).awaitTermination()
    kept = run.ledger.postings().where(f"loaded_at < '{dt.datetime(2018, 2, 21)}'")
    expected = account_turnover(kept, run.ledger.snapshots(), run.ledger.rates())
    assert normalized(streamed_turnover(run).collect()) == normalized(expected.collect())


def test_totals_are_kept_on_disk_rather_than_on_the_heap(spark, tmp_path):
    folder = write_ledger(spark, tmp_path / "ledger", postings=[posting("2018-01-03", 1, 2, 5, 6)], balance_snapshots=[snapshot(1, 1, 0)])
    stream = spark.readStream.schema(POSTINGS_STORED).parquet(f"{folder}/postings.parquet")
    query = start_total_stream(LedgerRun.fresh(spark, folder, "totals"), stream, str(tmp_path / "checkpoint"), late_days=10)
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
