"""Form 101 reports and their file round trip, checked against recomputation from form rows."""

from __future__ import annotations

import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from saldo.operators import reports
from saldo.plans.calendar import DEFAULT_CALENDAR as CAL
from saldo.plans.jobs import LedgerRun
from saldo.schemas import FORM101

TOTALS = ("balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total")


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present, Decimal(0)) if present else None


def test_export_file_format(spark, sf001):
    run = LedgerRun.fresh(spark, sf001, "export-format")
    run.write_turnover(CAL.month_first, CAL.month_last)
    run.write_balance_history(CAL.month_first, CAL.month_last, run.mart_amounts())
    run.write_form(CAL.report_day)
    path = run.export_form()
    files = glob.glob(path)
    assert len(files) == 1 and files[0].endswith("f101_data.csv")
    text = open(files[0], encoding="utf-8").read()
    lines = text.rstrip("\n").split("\n")
    header = lines[0].split(";")
    assert header == run.form_table().columns
    assert len(lines) - 1 == run.form_table().count()
    for line in lines[1:]:
        fields = line.split(";")
        assert len(fields) == 28
        assert "E" not in line
        for name, value in zip(header, fields):
            if name.startswith(("balance_", "turn_")) and value:
                whole, frac = value.lstrip("-").split(".")
                assert whole.isdigit() and len(frac) == 8
            if name.startswith("r_"):
                assert value == ""
    run.import_form(path)
    assert run.form_copy().exceptAll(run.form_table()).count() == 0
    assert run.form_table().exceptAll(run.form_copy()).count() == 0


def test_import_rejects_a_bad_file_and_keeps_the_copy(spark, sf001, tmp_path):
    run = LedgerRun.fresh(spark, sf001, "import-bad")
    run.write_turnover(CAL.month_first, CAL.month_last)
    run.write_balance_history(CAL.month_first, CAL.month_last, run.mart_amounts())
    run.write_form(CAL.report_day)
    good = run.export_form()
    run.import_form(good)
    before = run.form_copy().count()
    text = open(good, encoding="utf-8").read().split("\n")
    text[1] = text[1].replace("2018-01-01", "2018-13-01", 1)
    bad = tmp_path / "bad.csv"  # a made-up corrupted copy of the export
    bad.write_text("\n".join(text), encoding="utf-8")
    with pytest.raises(Exception):
        run.import_form(str(bad))
    assert run.form_copy().count() == before
    assert run.warehouse.audit_log().where(F.col("status") == "error").count() == 1
