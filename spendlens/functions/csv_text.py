"""Strict RFC 4180 parsing of CSV text stored in a column.

Spark's CSV reader applies one schema to all files and silently repairs invalid quoting. Uploads must
instead be parsed using each file's own header, and rejected if malformed. The regexes use possessive
quantifiers, so matching takes linear time and constant stack space regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{_QUOTED}|{_UNQUOTED})"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark (BOM), if present."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def has_valid_quoting(text: Column) -> Column:
    """Check that every quote opens a field, closes a field or is escaped by doubling inside one."""
    return text.rlike(rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z")


def split_records(text: Column) -> Column:
    """Split validly quoted text into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'), 0)


def extract_record_continuation(text: Column) -> Column:
    """Return the rest of the record from text that starts inside a quoted field, or null if unterminated."""
    return F.regexp_substr(text, F.lit(r'\A[^"]*+"(?:[^"\n]++|"[^"]*+")*+\n'))


def concat_ordered(text_col: str, order_col: str) -> Column:
    """Aggregate a group by concatenating its ``text_col`` values in ``order_col`` order."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ""
    )


def field_count(record: Column) -> Column:
    """Count the fields in a record as the number of unquoted commas plus one."""
    return F.length(F.regexp_replace(record, r'(?:[^",]++|"[^"]*+")++', "")) + 1


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
