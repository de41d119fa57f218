"""Strict parsing of individual CSV records, for line-by-line validation.

Spark's CSV reader tolerates stray quotes and accepts "NaN" or "1e5" as numbers. These functions
reject them.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Accepted numeric formats: no plus sign, exponent, spaces or thousands separators.
INTEGER = r"-?[0-9]++"
DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"


def split_record(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null for a stray or unclosed quote."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def fields_match(fields: Column, patterns: Mapping[int, str]) -> Column:
    """Check that the field at each given index is empty or matches its pattern.

    Patterns must not match commas.
    """
    # A single regex match on the joined fields is several times faster than one match per field.
    joined = F.concat_ws(",", *(F.get(fields, index) for index in patterns))
    return joined.rlike(
        r"\A" + ",".join(f"(?:{regex})?" for regex in patterns.values()) + r"\z"
    )
