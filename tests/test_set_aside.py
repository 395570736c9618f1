"""Loading a delivery's good lines and setting the bad ones aside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import normalized
from saldo.operators.loading import judged_lines, parse_extract
from saldo.plans.loading import Loader, load_good_lines
from saldo.schemas import ACCOUNTS, DETAIL_TABLES, POSTINGS
from saldo.session import new_workdir
from saldo.sources.detail import Ledger
from saldo.sources.warehouse import Warehouse

HEADER = b"DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE"
# Lines of an account extract made up for the test, each with the fault that it was given.
LINES = [
    (b"2018-01-01;2050-12-31;1;30102;\xd0\x90;34;643", None),
    (b"2018-02-30;2050-12-31;1;30102;\xd0\x90;34;643", "DATA_ACTUAL_DATE is not a date"),
    (b"2018-01-01;2050-12-31;x;30102;\xd0\x90;34;", "ACCOUNT_RK is not a number of its type; CURRENCY_CODE is empty"),
    (b"2018-01-01;2050-12-31;1;30102;\xd0;34;643", "not UTF-8"),
    (b"2018-01-01;2050-12-31;1;301028100000000000012;\xd0\x90;34;643", "ACCOUNT_NUMBER is longer than 20 characters"),
]


def loader(spark, folder: str) -> Loader:
    return Loader(spark, Ledger(spark, folder), Warehouse(spark, new_workdir(spark, "aside")))


def extract(spark, *files: tuple[str, list[bytes]]):
    rows = [(name, i, bytearray(line)) for name, lines in files for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, raw binary")


def test_faults_are_those_that_fail_a_load(spark):
    found = judged_lines(extract(spark, ("md_account_d__1.csv", [HEADER, *[line for line, _ in LINES]])), ACCOUNTS)
    assert {row["line_no"]: row["fault"] for row in found.collect()} == {i: fault for i, (_, fault) in enumerate(LINES, start=2)}
    for line, fault in LINES:
        alone = extract(spark, ("md_account_d__1.csv", [HEADER, line]))
        if fault is None:
            assert parse_extract(alone, ACCOUNTS).count() == 1
        else:
            with pytest.raises(Exception):
                parse_extract(alone, ACCOUNTS).collect()


def test_files_without_a_needed_column_are_set_aside(spark, sf0001):
    good, lacking, bare = "md_account_d__1.csv", "md_account_d__2.csv", "md_account_d__3.csv"
    lines = extract(spark, (good, [HEADER, LINES[0][0]]), (lacking, [HEADER.replace(b"CHAR_TYPE", b"SIDE"), LINES[0][0]]), (bare, [HEADER, LINES[0][0]]))
    lines = lines.where(~((F.col("file_name") == bare) & (F.col("line_no") == 1)))
    run = loader(spark, sf0001)
    assert run.load_good(ACCOUNTS, lines) == (3, 2)
    assert {row["file_name"]: row["fault"].split(",")[0] for row in run.set_aside().collect()} == {lacking: "header lacks CHAR_TYPE", bare: "header lacks DATA_ACTUAL_DATE"}
    # The files come again, mended.
    assert run.load_good(ACCOUNTS, extract(spark, (lacking, [HEADER, LINES[0][0]]), (bare, [HEADER, LINES[0][0]]))) == (2, 0)
    assert run.set_aside().count() == 0


def test_a_good_delivery_loads_as_ever(spark, sf0001):
    strict, tolerant = loader(spark, sf0001), loader(spark, sf0001)
    lines = strict.ledger.extract_lines()
    strict.load_all(lines)
    report = load_good_lines(tolerant, lines).collect()
    assert [row["lines_quarantined"] for row in report] == [0] * 6
    for spec in DETAIL_TABLES:
        assert normalized(tolerant.table(spec).collect()) == normalized(strict.table(spec).collect())


def test_bad_lines_do_not_stop_the_rest(spark, sf0001):
    run = loader(spark, sf0001)
    cut = (F.col("line_no") > 1) & (F.col("line_no") % 7 == 0)
    whole = run.ledger.extract_lines()
    lines = whole.withColumn("raw", F.when(cut, F.substring("raw", 1, 5)).otherwise(F.col("raw")))
    report = {row["table_name"]: row for row in load_good_lines(run, lines).collect()}
    clean = loader(spark, sf0001)
    clean.load_all(whole.where(~cut))
    for spec in DETAIL_TABLES:
        row, rows = report[spec.audit_name], run.table(spec).collect()
        assert normalized(rows) == normalized(clean.table(spec).collect()) and row["rows_after"] == len(rows)
        assert row["lines_quarantined"] == whole.where(cut & F.col("file_name").startswith(f"{spec.extract}__")).count()
    again = {row["table_name"]: row for row in load_good_lines(run, lines).collect()}
    assert again == report


def test_stored_postings_outlive_a_delivery_without_good_lines(spark, sf0001):
    run = loader(spark, sf0001)
    before = run.stored(POSTINGS).count()
    lines = run.ledger.extract_lines().withColumn("raw", F.when(F.col("line_no") > 1, F.substring("raw", 1, 3)).otherwise(F.col("raw")))
    read, set_aside = run.load_good(POSTINGS, lines)
    assert read == set_aside > 0 and run.stored(POSTINGS).count() == before
