"""Strict parsing of JSON records inside the JVM.

Spark's typed JSON reader is permissive: it turns a quoted number into null, accepts a single object
as an array and ignores content after the first value. Defaults would then mask the corrupt data.
This module validates the JSON structure, reads numbers as strings and casts them individually.
"""

import math
import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    get,
    lit,
    nanvl,
    split,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Randomly generated on every run so that it can't collide with the input.
_SENTINEL = f"s{secrets.token_hex(12)}"


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so predicate pushdown can't duplicate its evaluation."""
    return explode(F.array(value))


def objects_of_array(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a JSON array, returning null unless the entire text is an array of objects.

    ``fields`` maps the keys to keep to their SQL types. The first must be string or variant.
    """
    return _parse_json_arrays(F.array(text), fields, singles=False)


def objects_of_lines(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse JSON Lines, returning null unless every non-blank line is exactly one object."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    wrapped_lines = transform(lines, lambda line: concat(lit("["), line, lit("]")))
    return _parse_json_arrays(wrapped_lines, fields, singles=True)


def _parse_json_arrays(
    texts: Column, fields: Mapping[str, str], singles: bool
) -> Column:
    """Parse each text as a JSON array of objects and flatten them, or return null if any is invalid.

    With ``singles``, each array must contain exactly one object.

    The texts are parsed together as one list, each followed by a sentinel. Every second element of
    that list is a sentinel only if each text contains exactly one complete JSON value.
    """
    record_ddl = ", ".join(f"{key}: {dtype}" for key, dtype in fields.items())
    sentinel_key = [*fields][0]
    sentinel_json = lit(f',[{{"{sentinel_key}":"{_SENTINEL}"}}]')
    joined_json = array_join(
        transform(texts, lambda text: concat(text, sentinel_json)), ","
    )
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), joined_json, lit("]}")),
        f"{_SENTINEL} array<array<struct<{record_ddl}>>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid_element(array: Column, index: Column) -> Column:
        is_sentinel = get(array, 0)[sentinel_key].cast("string") == _SENTINEL
        has_only_objects = forall(array, lambda item: item.isNotNull())
        has_valid_size = array_size(array) == 1 if singles else lit(True)
        return when(index % 2 == 1, is_sentinel).otherwise(
            has_only_objects & has_valid_size
        )

    def extract_objects(parsed: Column) -> Column:
        arrays = parsed[_SENTINEL]
        expected_count = 2 * array_size(texts)
        valid_count = array_size(F.filter(arrays, is_valid_element))
        is_well_formed = (array_size(arrays) == expected_count) & (
            valid_count == expected_count
        )
        objects = flatten(F.filter(arrays, lambda _, index: index % 2 == 0))
        return when(parsed["damaged"].isNull() & is_well_formed, objects)

    # Bind the envelope to a lambda argument so it is parsed once, however often it is referenced.
    return transform(F.array(envelope), extract_objects)[0]


def finite_number(text: Column) -> Column:
    """Parse a quoted or unquoted JSON value as a finite double; return null for anything else."""
    # A plain cast would also accept Java literals such as 1d, 2f and 0x1p3.
    number = when(~text.rlike("[dDfFxX]"), text.try_cast("double"))
    # Modulo infinity leaves finite values unchanged and turns infinite ones into NaN.
    return nanvl(number % math.inf, lit(None))


def whole_number(text: Column) -> Column:
    """Parse a finite number, truncate it toward zero and clamp it to the signed 64-bit range."""
    number = finite_number(text)
    nearest_bound = when(number > 0, 2**63 - 1).when(number < 0, -(2**63))
    return coalesce(number.try_cast("long"), nearest_bound)
