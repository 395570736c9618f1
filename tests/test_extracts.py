"""Extract scans against a plain-Python reading of the same raw lines."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from saldo.plans import loading


def _decode(file_name: str, raw: bytes) -> str:
    if file_name.startswith("md_currency_d"):
        text = raw.decode("cp1252", errors="ignore")
    else:
        text = raw.decode("utf-8", errors="replace")
    return text[:-1] if text.endswith("\r") else text


def _split(line: str) -> list[str | None]:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            end = line.find(";", j)
            value = "".join(buf)
            i = n if end < 0 else end
        else:
            end = line.find(";", i)
            value = line[i:] if end < 0 else line[i:end]
            i = n if end < 0 else end
        fields.append(value or None)
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def _files(folder: str) -> dict[str, list[tuple[int, str]]]:
    table = pq.read_table(Path(folder) / "extract_lines.parquet").to_pylist()
    files: dict[str, list[tuple[int, str]]] = {}
    for row in table:
        files.setdefault(row["file_name"], []).append((row["line_no"], _decode(row["file_name"], row["raw"])))
    return {f: sorted(lines) for f, lines in files.items()}


def _records(folder: str):
    for name, lines in _files(folder).items():
        header = _split(lines[0][1])
        for line_no, text in lines[1:]:
            fields = _split(text)
            values = {h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header)}
            yield name, line_no, text, values


def test_csv_scan_matches_plain_reading(spark, sf001):
    expected = sorted((f, n, c, v) for f, n, _, values in _records(sf001) for c, v in values.items())
    actual = sorted(tuple(r) for r in loading.csv_scan(spark, sf001).collect())
    assert actual == expected


def _date(text: str, order: str) -> dt.date | None:
    shape = {"dmy.": r"(\d{1,2})\.(\d{1,2})\.(\d{4})", "dmy-": r"(\d{1,2})-(\d{1,2})-(\d{4})",
             "ymd": r"(\d{4})-(\d{1,2})-(\d{1,2})"}[order]
    m = re.fullmatch(shape, text)
    if not m:
        return None
    a, b, c = (int(x) for x in m.groups())
    try:
        return dt.date(a, b, c) if order == "ymd" else dt.date(c, b, a)
    except ValueError:
        return None


DATE_FIELDS = {
    "ft_balance_f": {"ON_DATE": "dmy."},
    "ft_posting_f": {"OPER_DATE": "dmy-"},
}


def test_parse_dates_matches_plain_reading(spark, sf001):
    expected = []
    for name, line_no, _, values in _records(sf001):
        extract = name.split("__")[0]
        fields = DATE_FIELDS.get(extract) or {c: "ymd" for c in
                                              ("DATA_ACTUAL_DATE", "DATA_ACTUAL_END_DATE", "START_DATE", "END_DATE")}
        for col, order in fields.items():
            text = values.get(col)
            if text is not None:
                strict = not (extract == "md_ledger_account_s" and col == "END_DATE")
                expected.append((name, line_no, col, text, _date(text, order), strict))
    actual = [tuple(r) for r in loading.parse_dates(spark, sf001).collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)


KEYS = {
    "ft_balance_f": ("ON_DATE", "ACCOUNT_RK"),
    "md_account_d": ("ACCOUNT_RK", "DATA_ACTUAL_DATE"),
    "md_currency_d": ("CURRENCY_RK", "DATA_ACTUAL_DATE"),
    "md_exchange_rate_d": ("CURRENCY_RK", "DATA_ACTUAL_DATE"),
    "md_ledger_account_s": ("LEDGER_ACCOUNT", "START_DATE"),
}


@pytest.mark.parametrize("ledger", ["sf0.01", "odd"])
def test_quality_report_matches_plain_reading(spark, data_dir, ledger):
    folder = str(data_dir / ledger)
    records = sorted(_records(folder), key=lambda r: (r[0], r[1]))
    found = set()
    seen_text: dict[tuple, bool] = {}
    seen_keys: dict[tuple, list[str]] = {}
    for name, line_no, text, v in records:
        extract = name.split("__")[0]
        if (extract, text) in seen_text:
            found.add((name, line_no, "repeated_line"))
        seen_text[(extract, text)] = True
        if extract in KEYS:
            key = (extract, tuple(v.get(k) or "" for k in KEYS[extract]))
            if any(t != text for t in seen_keys.get(key, [])):
                found.add((name, line_no, "repeated_key"))
            seen_keys.setdefault(key, []).append(text)
        amounts = {"ft_posting_f": ("CREDIT_AMOUNT", "DEBET_AMOUNT"), "ft_balance_f": ("BALANCE_OUT",)}
        if any(v.get(c) is None for c in amounts.get(extract, ())):
            found.add((name, line_no, "empty_amount"))
        if extract == "md_currency_d" and any(len(v.get(c) or "") > 3 for c in ("CURRENCY_CODE", "CODE_ISO_CHAR")):
            found.add((name, line_no, "code_cut"))
        if extract == "md_account_d":
            if v.get("CHAR_TYPE") not in ("А", "П"):
                found.add((name, line_no, "unknown_side"))
            if not re.fullmatch(r"[0-9]{5}", (v.get("ACCOUNT_NUMBER") or "")[:5]):
                found.add((name, line_no, "prefix_not_digits"))
        if extract == "md_ledger_account_s" and v.get("END_DATE") and _date(v["END_DATE"], "ymd") is None:
            found.add((name, line_no, "end_date_dropped"))
    actual = {tuple(r) for r in loading.extract_quality_report(spark, folder).collect()}
    assert actual == found


def test_legacy_decoding_matches_the_codec(spark, sf001):
    table = pq.read_table(Path(sf001) / "extract_lines.parquet").to_pylist()
    expected = sorted((r["file_name"], r["line_no"], _decode(r["file_name"], r["raw"]))
                      for r in table if r["file_name"].startswith("md_currency_d"))
    actual = sorted(tuple(r) for r in loading.csv_scan_legacy_encoding(spark, sf001).collect())
    assert actual == expected and expected
