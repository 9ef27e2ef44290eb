"""Strict parsing of JSON Lines records (one object per line)."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from playlake.functions.columns import ColumnOrName, as_column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized to avoid collisions with field names in the input.
_SENTINEL = f"end_{secrets.token_hex(8)}"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def parse_object(line: ColumnOrName, schema: StructType | MapType) -> Column:
    """Parse a line using ``schema``, returning null unless it is exactly one JSON object.

    A field with a type mismatch becomes null without affecting other fields. Spark's parser ignores
    anything after the first value, so the line is wrapped in an array with a trailing sentinel. The
    sentinel is parsed as the second and last element only if the line contains exactly one value.
    """
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema, StructField(_SENTINEL, StringType())])
        if is_struct
        else schema
    )
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['),
            as_column(line),
            F.lit(f',{{"{_SENTINEL}":""}}]}}'),
        ),
        StructType([StructField(_SENTINEL, ArrayType(element_type))]),
        STRICT_JSON,
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        is_single_value = (F.size(values) == 2) & F.get(values, 1)[
            _SENTINEL
        ].isNotNull()
        return F.when(
            is_single_value,
            F.get(values, 0).dropFields(_SENTINEL) if is_struct else F.get(values, 0),
        )

    # Explode a single-element array so each line is parsed once, however many filters use the result.
    return F.explode(F.transform(F.array(envelope), unwrap))


def parse_tagged_fields(line: ColumnOrName) -> Column:
    """Parse any JSON object into a string map, prefixing every key and string value with ``s``.

    The prefix distinguishes the string "7" from the number 7, which Spark would parse to the same string.
    """
    return parse_object(
        F.regexp_replace(line, _JSON_STRING, '"s$1"'),
        MapType(StringType(), StringType()),
    )


def infer_json_type(value: Column) -> Column:
    """Infer the type of a ``parse_tagged_fields`` value from its string form. Return null for null input."""
    return (
        F.when(value.startswith("s"), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$"), "long")
        .when(value.isNotNull(), "double")
    )
