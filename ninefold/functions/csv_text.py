"""Split the text of whole CSV files into records and fields.

Spark's CSV reader applies one header to all files and does not expose a record's field count. These
expressions handle deliveries in which each file has its own schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional quoted part, then anything up to a comma or line end. Possessive quantifiers keep
# matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\A\uFEFF)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def split_records(text: Column | str) -> Column:
    """Split file text into records, dropping the BOM and empty lines. Quoted line breaks do not end a record."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
