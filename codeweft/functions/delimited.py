"""Column expressions for parsing and formatting delimited text.

Lines end in LF or CRLF. A field that starts with a double quote may contain separators, line
breaks and escaped (doubled) quotes; anywhere else a quote is a literal character. All regex
quantifiers are possessive, so matching takes linear time and constant stack space on any input.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ENCODINGS = ("utf-8", "windows-1252")

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_EMPTY_LINES = r"(?:\r?\n)*+"
_LINE_END = r"(?:\r?\n|\z)"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# The only bytes that decode differently in windows-1252 and Latin-1.
_WINDOWS_1252_BYTES = bytes(range(0x80, 0xA0))
# SQL template for a TSV field: quote only when required, and write null as an empty string.
_QUOTE_FIELD_SQL = r"""
    if(contains({0}, '\t') OR contains({0}, '"') OR contains({0}, '\r') OR contains({0}, '\n'),
       '"' || replace({0}, '"', '""') || '"', coalesce({0}, ''))
"""


def _build_field_regex(separator: str) -> str:
    unquoted_regex = rf"(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+"
    return rf'(?:"{_QUOTED_CONTENT}"|(?!")){unquoted_regex}'


def _record(separator: str) -> str:
    return rf"{_build_field_regex(separator)}(?:{re.escape(separator)}{_build_field_regex(separator)})*+"


def decode_structure(content: Column, encoding: str) -> Column:
    """Decode bytes enough to parse separators and quotes; return null for invalid input.

    :func:`finish_decoding` corrects the remaining characters. That step is slow, so it can be
    deferred until a large text has been split.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, not {encoding!r}")
    if encoding == "utf-8":
        return F.try_validate_utf8(content.cast("string"))
    return F.decode(content, "ISO-8859-1")


def finish_decoding(text: Column, encoding: str) -> Column:
    """Finish decoding the output of :func:`decode_structure`. Undefined bytes become U+FFFD."""
    if encoding == "utf-8":
        return text
    from_chars, to_chars = (
        _WINDOWS_1252_BYTES.decode(codec, "replace") for codec in ("latin-1", encoding)
    )
    return F.translate(text, from_chars, to_chars)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def ends_inside_quotes(text: Column, separator: str) -> Column:
    """Return whether the text ends in an unterminated quoted field."""
    well_formed_regex = rf"\A(?:{_record(separator)}{_LINE_END})*+\z"
    return text.contains('"') & ~text.rlike(well_formed_regex)


def split_pieces(text: Column, separator: str, records: int) -> Column:
    """Split text into chunks of up to ``records`` records, stopping at an unterminated quote."""
    chunk_regex = (
        rf"\G(?:{_EMPTY_LINES}{_record(separator)}{_LINE_END}){{1,{records}}}+"
    )
    return F.array_remove(F.regexp_extract_all(text, F.lit(chunk_regex), 0), "")


def first_record(text: Column, separator: str) -> Column:
    """Return the first record, skipping leading empty lines and preserving quotes."""
    return F.regexp_extract(text, rf"\A{_EMPTY_LINES}({_record(separator)})", 1)


def split_records(text: Column, separator: str) -> Column:
    """Split text into records, preserving quotes and dropping line endings and empty lines."""
    record_regex = rf"\G({_record(separator)}){_LINE_END}"
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_regex), 1), "")


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into fields, preserving quotes."""
    field_regex = rf"\G({_build_field_regex(separator)}){re.escape(separator)}"
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(field_regex), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, re.escape(separator))
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Text after the closing quote is kept unchanged."""
    quoted_regex = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_regex, 1), F.lit('""'), F.lit('"')
    )
    value = F.concat(unescaped, F.regexp_extract(field, quoted_regex, 2))
    return F.when(field.startswith('"'), value).otherwise(field)


def format_tsv_line(columns: Iterable[str], end: str = "\n") -> Column:
    """Format the named columns as a TSV record terminated by ``end``."""
    fields_sql = ", ".join(
        _QUOTE_FIELD_SQL.format(f"string(`{name}`)") for name in columns
    )
    return F.concat(F.expr(rf"concat_ws('\t', {fields_sql})"), F.lit(end))


def format_tsv_array(column: str) -> Column:
    """Format a string array column as a newline-terminated TSV record."""
    fields_sql = f"transform(`{column}`, value -> {_QUOTE_FIELD_SQL.format('value')})"
    return F.expr(rf"concat_ws('\t', {fields_sql}) || '\n'")
