"""Column expressions that parse text lines in the CSV dialect of the landed files.

A record is one line of comma-separated fields. A field may be double-quoted, with ``""`` as an escaped quote, and
spaces outside quotes are trimmed. Spark's CSV reader is unsuitable here: it assumes one column order for all files in
a read, supports only one null token, and accepts lines with an unclosed quote.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NULL", "null", "NA")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_AND_COMMA_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_NO_QUOTED_COMMA_PATTERN = r'\A(?:[^"]*+"[^",]*+")*+[^"]*+\z'


def split_fields(line_col: str) -> Column:
    """Split a line into raw fields, preserving quotes and spaces. Returns null if a quote is unclosed."""
    line = col(line_col)
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return when(
        ~line.contains('"') | line.rlike(_NO_QUOTED_COMMA_PATTERN), split(line, ",")
    ).when(
        quote_count % 2 == 0,
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN)),
    )


def _unquote(trimmed: Column) -> Column:
    unquoted = replace(substring(trimmed, 2, length(trimmed) - 2), lit('""'), lit('"'))
    return when(trimmed.startswith('"') & trimmed.endswith('"'), unquoted).otherwise(
        trimmed
    )


def _clean_field(field: Column) -> Column:
    trimmed = trim(field)
    return when(
        ~trimmed.isin(*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)),
        _unquote(trimmed),
    )


def parse_fields(line_col: str) -> Column:
    """Parse a line into trimmed, unquoted field values, converting null tokens to null.

    Most lines only need empty fields converted to null, so they take a fast path that skips the other cleaning.
    """
    markers = ('"', " ", *filter(None, NULL_TOKENS))
    needs_cleaning = expr(
        " OR ".join(f"contains({line_col}, '{marker}')" for marker in markers)
    )
    fast_path = expr(
        f"transform(split({line_col}, ','), field -> if(field = '', NULL, field))"
    )
    return when(
        needs_cleaning, transform(split_fields(line_col), _clean_field)
    ).otherwise(fast_path)


def parse_header(line_col: str) -> Column:
    """Parse a header line into unquoted, trimmed, lowercase column names."""
    return transform(
        split_fields(line_col), lambda field: lower(trim(_unquote(trim(field))))
    )
