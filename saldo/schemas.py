"""Table layouts: column types, keys and the merge rule of every stored table.

The detail tables (``ds.*``) are loaded from extract files and merged on their
key; the marts (``dm.*``) are computed; ``logs.logs`` is the audit trail.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(23, 8)
RATE = T.DecimalType(14, 8)
WIDE_MONEY = T.DecimalType(38, 8)

# Side markers of an account: Cyrillic capital A (active) and Cyrillic capital Pe (passive).
ACTIVE = "А"
PASSIVE = "П"

# ISO numeric codes that both denote the rouble, the home currency.
ROUBLE_CODES = ("643", "810")

# Length of the second-order ledger account prefix of an account number.
LEDGER_PREFIX_LEN = 5
# Length of the first-order group within it.
LEDGER_GROUP_LEN = 3


@dataclass(frozen=True)
class TableSpec:
    """A detail table as stored and as delivered in extract files.

    ``kept`` columns keep the value of a key's first row when rows are merged,
    ``updated`` columns take the value of its last row.  ``extract`` is the
    file-name prefix of the table's deliveries, ``date_format`` the pattern of
    its strict date fields, ``lenient_dates`` the date fields that turn into
    null instead of failing a load.  A table with a key is stored in ``slices``
    slices by the key's hash, a number that must not change while it exists.
    """

    name: str
    audit_name: str
    extract: str
    schema: T.StructType
    key: tuple[str, ...]
    kept: tuple[str, ...]
    updated: tuple[str, ...]
    required: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    date_format: str = "yyyy-M-d"
    lenient_dates: tuple[str, ...] = ()
    cut_to: dict[str, int] = field(default_factory=dict)
    slices: int = 1

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POSTINGS = TableSpec(
    name="postings",
    audit_name="ds.ft_posting_f",
    extract="ft_posting_f",
    schema=_struct(
        ("oper_date", T.DateType()),
        ("credit_account_rk", T.LongType()),
        ("debet_account_rk", T.LongType()),
        ("credit_amount", MONEY),
        ("debet_amount", MONEY),
    ),
    key=(),
    kept=(),
    updated=(),
    required=("oper_date", "credit_account_rk", "debet_account_rk"),
    date_format="d-M-yyyy",
)

BALANCES = TableSpec(
    name="balance_snapshots",
    audit_name="ds.ft_balance_f",
    extract="ft_balance_f",
    schema=_struct(
        ("on_date", T.DateType()),
        ("account_rk", T.LongType()),
        ("currency_rk", T.LongType()),
        ("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
    kept=("currency_rk",),
    updated=("balance_out",),
    required=("on_date", "account_rk"),
    date_format="d.M.yyyy",
    slices=32,
)

ACCOUNTS = TableSpec(
    name="accounts",
    audit_name="ds.md_account_d",
    extract="md_account_d",
    schema=_struct(
        ("data_actual_date", T.DateType()),
        ("data_actual_end_date", T.DateType()),
        ("account_rk", T.LongType()),
        ("account_number", T.StringType()),
        ("char_type", T.StringType()),
        ("currency_rk", T.LongType()),
        ("currency_code", T.StringType()),
    ),
    key=("account_rk", "data_actual_date"),
    kept=("data_actual_end_date",),
    updated=("account_number", "char_type", "currency_rk", "currency_code"),
    required=(
        "data_actual_date", "data_actual_end_date", "account_rk", "account_number",
        "char_type", "currency_rk", "currency_code",
    ),
    max_length={"account_number": 20, "char_type": 1, "currency_code": 3},
    slices=32,
)

CURRENCIES = TableSpec(
    name="currencies",
    audit_name="ds.md_currency_d",
    extract="md_currency_d",
    schema=_struct(
        ("currency_rk", T.LongType()),
        ("data_actual_date", T.DateType()),
        ("data_actual_end_date", T.DateType()),
        ("currency_code", T.StringType()),
        ("code_iso_char", T.StringType()),
    ),
    key=("currency_rk", "data_actual_date"),
    kept=("data_actual_end_date",),
    updated=("currency_code", "code_iso_char"),
    required=("currency_rk", "data_actual_date"),
    max_length={"currency_code": 3, "code_iso_char": 3},
    cut_to={"currency_code": 3, "code_iso_char": 3},
)

RATES = TableSpec(
    name="exchange_rates",
    audit_name="ds.md_exchange_rate_d",
    extract="md_exchange_rate_d",
    schema=_struct(
        ("data_actual_date", T.DateType()),
        ("data_actual_end_date", T.DateType()),
        ("currency_rk", T.LongType()),
        ("reduced_cource", RATE),
        ("code_iso_num", T.StringType()),
    ),
    key=("currency_rk", "data_actual_date"),
    kept=("data_actual_end_date",),
    updated=("reduced_cource", "code_iso_num"),
    required=("currency_rk", "data_actual_date"),
    max_length={"code_iso_num": 3},
)

CHART = TableSpec(
    name="ledger_accounts",
    audit_name="ds.md_ledger_account_s",
    extract="md_ledger_account_s",
    schema=_struct(
        ("chapter", T.StringType()),
        ("chapter_name", T.StringType()),
        ("section_number", T.IntegerType()),
        ("section_name", T.StringType()),
        ("subsection_name", T.StringType()),
        ("ledger1_account", T.IntegerType()),
        ("ledger1_account_name", T.StringType()),
        ("ledger_account", T.IntegerType()),
        ("ledger_account_name", T.StringType()),
        ("characteristic", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
    ),
    key=("ledger_account", "start_date"),
    kept=(),
    updated=(
        "chapter", "chapter_name", "section_number", "section_name", "subsection_name",
        "ledger1_account", "ledger1_account_name", "ledger_account_name", "characteristic",
        "end_date",
    ),
    required=("ledger_account", "start_date"),
    max_length={
        "chapter": 1, "chapter_name": 16, "section_name": 22, "subsection_name": 21,
        "ledger1_account_name": 47, "ledger_account_name": 153, "characteristic": 1,
    },
    lenient_dates=("end_date",),
)

# Load order of the detail layer.
DETAIL_TABLES = (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART)

# Lines that a load has set aside, and why.
SET_ASIDE_LINES = _struct(("file_name", T.StringType()), ("line_no", T.LongType()), ("text", T.StringType()), ("fault", T.StringType()))

TURNOVER_MART = _struct(
    ("on_date", T.DateType()),
    ("account_rk", T.LongType()),
    ("credit_amount", MONEY),
    ("credit_amount_rub", MONEY),
    ("debet_amount", MONEY),
    ("debet_amount_rub", MONEY),
)

BALANCE_MART = _struct(
    ("on_date", T.DateType()),
    ("account_rk", T.LongType()),
    ("balance_out", MONEY),
    ("balance_out_rub", MONEY),
)

# The twelve form measures in table order; every one but the last has a null ``r_`` twin.
FORM_MEASURES = tuple(
    f"{m}_{c}"
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for c in ("rub", "val", "total")
)


def _form_fields() -> list[tuple[str, T.DataType]]:
    fields: list[tuple[str, T.DataType]] = [
        ("from_date", T.DateType()),
        ("to_date", T.DateType()),
        ("chapter", T.StringType()),
        ("ledger_account", T.StringType()),
        ("characteristic", T.StringType()),
    ]
    for measure in FORM_MEASURES:
        fields.append((measure, MONEY))
        if measure != FORM_MEASURES[-1]:
            fields.append((f"r_{measure}", MONEY))
    return fields


FORM101 = _struct(*_form_fields())

AUDIT_LOG = T.StructType([
    T.StructField("log_id", T.LongType(), False),
    T.StructField("start_time", T.TimestampNTZType(), False),
    T.StructField("end_time", T.TimestampNTZType(), True),
    T.StructField("records_count", T.LongType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("message", T.StringType(), True),
    T.StructField("table_name", T.StringType(), True),
    T.StructField("method", T.StringType(), True),
    T.StructField("on_date", T.DateType(), True),
])
