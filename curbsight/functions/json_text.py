"""Strict JSON parsing, and serialization to the single-line JSON format of stored results."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Random key that is very unlikely to collide with any key in the input.
_SENTINEL = secrets.token_hex(8)

# Matches a comma or colon along with any preceding key, so separators inside keys are skipped.
_SEPARATOR_PATTERN = r'((?:"(?:[^"\\]++|\\.)*+")?+[,:])'


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse JSON as ``data_type``. Return null unless the whole text is valid and matches the type.

    On its own, ``from_json`` ignores trailing content and returns partial results. The text is
    therefore wrapped in a larger document and followed by a sentinel key, which the parser reads
    next only if the text is exactly one value.
    """
    wrapped = F.concat(
        F.lit('{"parts":{"text":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    parsed = F.from_json(
        wrapped, f"parts map<string,{data_type}>, fault string", _STRICT_JSON_OPTIONS
    )

    def unwrap(result: Column) -> Column:
        parts = result.parts
        has_sentinel = F.get(F.map_keys(parts), 1) == _SENTINEL
        return F.when(F.isnull(result.fault) & has_sentinel, parts["text"])

    # Aggregating an empty array passes the initial value to ``unwrap``, so it is parsed only once.
    return F.aggregate(F.array(), parsed, lambda acc, _: acc, unwrap)


def with_parsed_column(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add an expensive column so that downstream filters don't re-evaluate it.

    Predicate pushdown inlines a regular column's expression into filters, but not a generator's.
    """
    return df.withColumn(name, parsed).withColumn(name, F.explode(F.array(name)))


def to_stored_json(class_map: Column) -> Column:
    """Serialize a count or box map as single-line JSON, with a space after each comma and colon."""
    return F.regexp_replace(F.to_json(class_map), _SEPARATOR_PATTERN, "$1 ")
