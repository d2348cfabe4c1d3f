"""CSV field parsing and blank-line detection, shared by the loader and the audits."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import as_column

# Matches a comma and the field after it. Inside quotes, a backslash escapes the next character.
# An unterminated quote extends to the end of the line.
_FIELD_PATTERN = r'(?s),((?:"(?:[^"\\]++|\\.?)*+"?)*+[^,]*+)'
_OUTER_QUOTES_PATTERN = r'(?s)^"|"(?!.)'


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving quotes and empty fields, including trailing ones."""
    line = as_column(line)
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Strip the outer quotes and unescape the inner quotes of a field from `split_fields`."""
    stripped = F.regexp_replace(field, _OUTER_QUOTES_PATTERN, "")
    unescaped = F.replace(stripped, F.lit('\\"'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_fields(line: Column | str) -> Column:
    """Parse a line into an array of unquoted fields."""
    line = as_column(line)
    unquoted = F.transform(split_fields(line), unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ",", -1))


def parse_header(header: str) -> list[str]:
    """Parse a header line in plain Python, using the same rules as `parse_fields`."""
    return [
        (
            re.sub(_OUTER_QUOTES_PATTERN, "", field).replace('\\"', '"')
            if field.startswith('"')
            else field
        )
        for field in re.findall(_FIELD_PATTERN, f",{header}")
    ]
