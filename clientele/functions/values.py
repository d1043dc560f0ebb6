"""Column helpers for null handling, monetary sums and literals."""

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientele.schemas import MONEY


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, passed to Spark as one JSON string regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_value(
    key_col: Column, mapping: Mapping[str, object], data_type: str
) -> Column:
    """Look up a string key in ``mapping`` in constant time per row, returning null if absent.

    Spark map lookups are linear scans, so the entries are hashed into about one bucket per entry
    and each row scans only one bucket. CRC32 gives the same hash in Python and Spark.
    """
    buckets = [{} for _ in range(len(mapping) | 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_idx = (F.crc32(key_col) % len(buckets)).cast("int")
    return collection_literal(buckets, f"array<map<string,{data_type}>>")[bucket_idx][
        key_col
    ]


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has none."""
    return zero_if_null(F.sum(amount)).cast(MONEY)


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinity with null. Spark sorts NaN above infinity."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
