"""Load jobs: extract deliveries into the detail tables, with an audit row per load."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators.differences import differing_rows
from saldo.operators.extract_checks import parsed_dates, quality_findings
from saldo.operators.loading import judged_lines, key_changes, lines_read, merged_load, parse_extract, typed_records
from saldo.plans.audit import SCRIPT_METHOD, audited
from saldo.schemas import ACCOUNTS, BALANCES, CHART, CURRENCIES, DETAIL_TABLES, POSTINGS, RATES, SET_ASIDE_LINES, TableSpec
from saldo.session import new_workdir
from saldo.sources.detail import Ledger, read_in_order
from saldo.sources.extracts import csv_cells, legacy_lines
from saldo.sources.warehouse import SLICE, Warehouse

# Bad lines of deliveries loaded without them, one slice per file.
SET_ASIDE = "ds.set_aside_lines"


def detail_path(spec: TableSpec) -> str:
    return spec.audit_name


class Loader:
    """Loads extract lines into the detail tables of a warehouse.

    The first load of a table merges with the rows stored in ``ledger``; once
    the warehouse holds the table, later loads merge with that.
    """

    def __init__(self, spark: SparkSession, ledger: Ledger, warehouse: Warehouse):
        self.spark = spark
        self.ledger = ledger
        self.warehouse = warehouse

    def stored(self, spec: TableSpec) -> DataFrame:
        """Current rows of the table with their table order."""
        path = self.warehouse.path(detail_path(spec))
        if self.warehouse.exists(path):
            return read_in_order(self.spark, path, spec.columns, spec.schema)
        return self.ledger.ordered(spec)

    def table(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.read(detail_path(spec), spec.schema)

    def load(self, spec: TableSpec, lines: DataFrame) -> int:
        """Validate and load the extract's lines; returns the data lines read."""
        with audited(self.warehouse, spec.audit_name, SCRIPT_METHOD, [None], f"load {spec.extract}") as step:
            self._store(spec, parse_extract(lines, spec))
            step.counts = [(None, lines_read(lines, spec))]
        return step.counts[0][1]

    def load_good(self, spec: TableSpec, lines: DataFrame) -> tuple[int, int]:
        """Load the extract's good lines and set the bad ones aside; returns the data lines read and those set aside.

        Bad lines replace what was set aside of their files before.  A full reload of which no line is good would
        leave an empty table, so the stored one stays.
        """
        with audited(self.warehouse, spec.audit_name, SCRIPT_METHOD, [None], f"load good lines of {spec.extract}") as step:
            read = lines_read(lines, spec)
            own = lines.where(F.col("file_name").startswith(f"{spec.extract}__"))
            files = [row["file_name"] for row in own.select("file_name").distinct().collect()]
            judged = judged_lines(lines, spec)
            bad = judged.where(F.col("fault").isNotNull()).select(*SET_ASIDE_LINES.fieldNames())
            self.warehouse.replace_slices(SET_ASIDE, bad, ["file_name"], [(name,) for name in files])
            set_aside = self.set_aside().where(F.col("file_name").isin(files)).count()
            if spec.key or read == 0 or set_aside < read:
                self._store(spec, typed_records(judged.where(F.col("fault").isNull()), spec))
            step.counts = [(None, read)]
        return read, set_aside

    def set_aside(self) -> DataFrame:
        """Lines that loads have set aside, with their faults."""
        return self.warehouse.read(SET_ASIDE, SET_ASIDE_LINES)

    def _store(self, spec: TableSpec, parsed: DataFrame) -> None:
        """Merge parsed lines into the table, rewriting only the slices that their keys fall in."""
        table = detail_path(spec)
        if not spec.key:
            self.warehouse.replace(table, merged_load(self.stored(spec), parsed, spec))
            return
        number = F.pmod(F.xxhash64(*spec.key), F.lit(spec.slices)).cast("int")
        path = self.warehouse.path(table)
        if not self.warehouse.exists(path):
            merged = merged_load(self.stored(spec), parsed, spec)
            self.warehouse.replace(table, merged.withColumn(SLICE, number), [SLICE])
            return
        touched = [row[0] for row in parsed.select(number).distinct().collect()]
        stored = read_in_order(self.spark, path, spec.columns, spec.schema, F.col(SLICE).isin(touched))
        merged = merged_load(stored, parsed, spec)
        self.warehouse.replace_slices(table, merged.withColumn(SLICE, number), [SLICE], [(n,) for n in touched])

    def loaded(self) -> Ledger:
        """The ledger with every table that the warehouse holds in place of the stored one."""
        ledger = self.ledger
        for spec in DETAIL_TABLES:
            if self.warehouse.exists(self.warehouse.path(detail_path(spec))):
                ledger = ledger.with_table(spec.name, self.stored(spec))
        return ledger

    def load_all(self, lines: DataFrame) -> list[tuple[int, str, str, int | None]]:
        """Run the six loads in order, stopping at the first failure; one outcome per load run."""
        outcomes = []
        for order, spec in enumerate(DETAIL_TABLES, start=1):
            try:
                count = self.load(spec, lines)
            except Exception:
                outcomes.append((order, spec.audit_name, "error", None))
                break
            outcomes.append((order, spec.audit_name, "success", count))
        return outcomes

    def preview(self, spec: TableSpec, lines: DataFrame) -> tuple[int | None, ...]:
        """Keys that loading the lines would add, change, leave and partly ignore; nothing is written.

        The counts are null for a table that is reloaded whole and for a delivery that the load would reject.
        """
        if not spec.key:
            return (None,) * 4
        try:
            return tuple(key_changes(self.stored(spec), parse_extract(lines, spec), spec).first())
        except ValueError:
            return (None,) * 4
        except PySparkException as error:
            if "USER_RAISED_EXCEPTION" not in str(error):
                raise
            return (None,) * 4


def _loader(spark: SparkSession, folder: str) -> tuple[Loader, DataFrame]:
    ledger = Ledger(spark, folder)
    loader = Loader(spark, ledger, Warehouse(spark, new_workdir(spark, "load")))
    return loader, ledger.extract_lines()


def _load_one(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    loader, lines = _loader(spark, folder)
    loader.load(spec, lines)
    return loader.table(spec)


def load_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balance snapshot deliveries merged into the snapshot table."""
    return _load_one(spark, folder, BALANCES)


def load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The posting table fully reloaded from its deliveries."""
    return _load_one(spark, folder, POSTINGS)


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account version deliveries merged into the account table."""
    return _load_one(spark, folder, ACCOUNTS)


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy-encoded currency delivery merged into the currency table."""
    return _load_one(spark, folder, CURRENCIES)


def load_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange rate deliveries merged into the rate table."""
    return _load_one(spark, folder, RATES)


def load_ledger_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Chart-of-accounts deliveries merged into the chart table."""
    return _load_one(spark, folder, CHART)


def load_detail_layer(spark: SparkSession, folder: str) -> DataFrame:
    """All six loads in order, stopping at the first failure; one outcome row per load run."""
    loader, lines = _loader(spark, folder)
    outcomes = loader.load_all(lines)
    schema = "run_order int, table_name string, status string, records_count bigint"
    return spark.createDataFrame(outcomes, schema)


def load_good_lines(loader: Loader, lines: DataFrame) -> DataFrame:
    """Load a whole delivery despite bad lines; one row per table with its lines read and set aside, and its rows afterwards."""
    rows = []
    for spec in DETAIL_TABLES:
        read, set_aside = loader.load_good(spec, lines)
        rows.append((spec.audit_name, read, set_aside, loader.stored(spec).count()))
    return loader.spark.createDataFrame(rows, "table_name string, lines_read bigint, lines_quarantined bigint, rows_after bigint")


def delivery_preview(spark: SparkSession, folder: str) -> DataFrame:
    """What a delivery would change in each detail table, before it is loaded; one row per table."""
    loader, lines = _loader(spark, folder)
    rows = [(spec.audit_name, lines_read(lines, spec), *loader.preview(spec, lines)) for spec in DETAIL_TABLES]
    counts = "keys_added bigint, keys_changed bigint, keys_unchanged bigint, keys_ignored bigint"
    return spark.createDataFrame(rows, f"table_name string, lines_read bigint, {counts}")


def delivered_postings(ledger: Ledger) -> DataFrame:
    """The postings that the delivered files would put in place of the stored ones; a bad line fails the job."""
    return parse_extract(ledger.extract_lines(), POSTINGS).select(*POSTINGS.columns)


def reload_changes(ledger: Ledger, delivered: DataFrame) -> DataFrame:
    """Postings of which a full reload would lose or bring copies, with the number on each side; nothing is written."""
    return differing_rows(ledger.postings().select(*POSTINGS.columns), delivered, POSTINGS.columns, "oper_date")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract data field by its header column name."""
    return csv_cells(Ledger(spark, folder).extract_lines())


def csv_scan_legacy_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """The currency extract's lines decoded from Windows-1252."""
    return legacy_lines(Ledger(spark, folder).extract_lines())


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty extract date field parsed by its file's format."""
    return parsed_dates(Ledger(spark, folder).extract_lines())


def extract_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines with findings loads absorb silently, written as a side table."""
    warehouse = Warehouse(spark, new_workdir(spark, "extract-quality"))
    findings = quality_findings(Ledger(spark, folder).extract_lines())
    warehouse.replace("ds.extract_findings", findings)
    return warehouse.read("ds.extract_findings", findings.schema)

