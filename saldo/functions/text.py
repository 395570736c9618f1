"""Decoding and splitting of raw extract lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _windows_1252_upper_half() -> tuple[str, str]:
    """Translate table from Latin-1 code points U+0080..U+009F to Windows-1252.

    Latin-1 maps every byte to the code point of the same number; Windows-1252
    differs only in bytes 0x80..0x9F, where it places punctuation and letters
    and leaves five bytes undefined.  The table is derived from Python's codec:
    defined bytes map to their character, undefined ones come last in the
    source string with no target, so ``translate`` deletes them.
    """
    defined_src, defined_dst, undefined = [], [], []
    for byte in range(0x80, 0xA0):
        try:
            char = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            undefined.append(chr(byte))
            continue
        defined_src.append(chr(byte))
        defined_dst.append(char)
    return "".join(defined_src + undefined), "".join(defined_dst)


_CP1252_SRC, _CP1252_DST = _windows_1252_upper_half()


def decode_windows_1252(raw: Column) -> Column:
    """Decode bytes as Windows-1252, dropping the five bytes it leaves undefined."""
    return F.translate(F.decode(raw, "ISO-8859-1"), _CP1252_SRC, _CP1252_DST)


def drop_trailing_cr(text: Column) -> Column:
    """Remove one carriage return at the end of a line."""
    return F.regexp_replace(text, r"\r\z", "")


def decode_line(raw: Column, legacy: Column) -> Column:
    """Decoded text of an extract line: UTF-8, or Windows-1252 where ``legacy`` holds."""
    text = F.when(legacy, decode_windows_1252(raw)).otherwise(F.decode(raw, "UTF-8"))
    return drop_trailing_cr(text)


# One field: a quoted run (two quotes inside stand for one), or anything up to the next ';'.
# Every field follows a ';', one of which is put before the line, so that an empty first field counts too.
_FIELD = r';("(?:[^"]++|"")*+"|[^;]*+)'


def split_fields(line: Column) -> Column:
    """Split a ``;``-separated line into its fields, unquoting quoted ones.

    Empty fields become null.  A field starting with a double quote runs to the
    next unpaired quote, so it may hold ``;``.
    """
    raw_fields = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), 1)

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(field)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw_fields, unquote)
