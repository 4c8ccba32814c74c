"""Strict parsing of CSV fields.

Spark's CSV reader and casts repair stray quotes, trim numbers and accept partial dates. Loaders
need to detect those cases, so these expressions validate the text before casting it.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# One RFC 4180 field. Possessive quantifiers keep matching linear in the field length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted text format for each data type.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_anchor_pattern(f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")),
        transform(raw_fields, _unquote),
    )


def parse_value(text: Column, type_name: str) -> Column:
    """Parse ``text`` as the given type, or return null if it is empty or invalid."""
    if type_name == "string":
        return when(text != "", text)
    return when(
        text.rlike(_anchor_pattern(TYPE_PATTERNS[type_name])), text.try_cast(type_name)
    )


def infer_narrowest_type(text: Column) -> Column:
    """Return the first of bigint, double, boolean and string to parse ``text``; null if empty."""
    inferred_type = when(text == "", None)
    for type_name in ("bigint", "double", "boolean"):
        inferred_type = inferred_type.when(
            parse_value(text, type_name).isNotNull(), type_name
        )
    return inferred_type.otherwise("string")


def is_header_for(line: Column, column_names: Sequence[str]) -> Column:
    """Check whether a line lists exactly these column names, ignoring case and quoting."""
    header_pattern = ",".join(
        f'(?:{name}|"{name}")' for name in map(re.escape, column_names)
    )
    return line.rlike(_anchor_pattern(rf"\x{{FEFF}}?(?i:{header_pattern})"))
