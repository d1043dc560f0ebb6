"""Quantile cut points for numeric and monetary columns, either exact (sort-free) or approximate.

Spark's exact ``percentile`` collects every distinct value in one task. Here each pass only
builds a histogram. The counts identify the bucket that contains a target rank, and the next pass
subdivides only that bucket, until the value is resolved. Two passes are usually enough, and the
amount of data shuffled and collected depends on the bucket count, not on the row count.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from decimal import Decimal, localcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clientele.config import QUINTILES
from clientele.runtime import create_literal_df
from clientele.schemas import DOUBLE, INT, MONEY, STRING, struct

# The first pass uses a logarithmic scale, on which all amounts fit into 15,400 buckets.
_BUCKETS_PER_E_FOLD = 128
_BUCKETS_PER_RANGE = 4096


class QuantileCuts(NamedTuple):
    """A column's non-null count and cut points. The cut points are null if the count is zero."""

    count: int
    points: tuple[Decimal | None, ...]


class _RankSearch(NamedTuple):
    """Target ranks within a value range of one series, and the count of values below the range."""

    series: tuple[Hashable, str]
    ranks: list[int]
    below: int = 0
    low: Decimal | None = None
    high: Decimal | None = None


def compute_quantile_cuts(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = QUINTILES,
    interpolate: bool = True,
) -> dict[str, QuantileCuts]:
    """Compute exact percentiles of each column's non-null values, interpolated at position (n-1)p.

    Without ``interpolate``, each is the smallest value whose cumulative fraction is at least p.
    ``df`` is scanned several times, so it should be materialized. Doubles must be finite; if any
    column is a double, all cut points are floats.
    """
    grouped_df = df.withColumn("_all", F.lit(0))
    return compute_quantile_cuts_by_group(
        grouped_df, "_all", [0], columns, percentiles, interpolate
    )[0]


def compute_quantile_cuts_by_group(
    df: DataFrame,
    group_col: str,
    groups: Sequence[Hashable],
    columns: Sequence[str],
    percentiles: Sequence[int] = QUINTILES,
    interpolate: bool = True,
) -> dict[Hashable, dict[str, QuantileCuts]]:
    """Like ``compute_quantile_cuts``, for each listed value of ``group_col``, in shared passes."""
    value_type = (
        DOUBLE if any(df.schema[name].dataType == DOUBLE for name in columns) else MONEY
    )
    value_cols = [F.col(name).cast(value_type).alias(name) for name in columns]
    values_df = (
        df.filter(F.col(group_col).isin(list(groups)))
        .select(F.col(group_col).alias("group"), *value_cols)
        .unpivot("group", list(columns), "metric", "value")
        .filter(F.col("value").isNotNull())
    )
    double_value = F.col("value").cast("double")
    log_bucket = F.floor(
        F.signum(double_value) * F.log1p(F.abs(double_value)) * _BUCKETS_PER_E_FOLD
    )
    histograms = _compute_histograms(values_df, ["group", "metric"], log_bucket)
    counts = {
        series: sum(b.rows for b in buckets) for series, buckets in histograms.items()
    }

    positions = {
        s: _get_percentile_positions(count, percentiles, interpolate)
        for s, count in counts.items()
    }
    rank_values: dict[tuple, Decimal] = {}
    pending = [
        (_RankSearch(s, _get_bounding_ranks(positions[s])), buckets)
        for s, buckets in histograms.items()
    ]
    while searches := [
        refined for item in pending for refined in _refine_search(*item, rank_values)
    ]:
        pending = zip(searches, _compute_range_histograms(values_df, searches))

    def build_cuts(series: tuple) -> QuantileCuts:
        if series not in counts:
            return QuantileCuts(0, (None,) * len(percentiles))
        points = (
            _interpolate(rank_values, series, position)
            for position in positions[series]
        )
        return QuantileCuts(counts[series], tuple(points))

    return {
        group: {name: build_cuts((group, name)) for name in columns} for group in groups
    }


def compute_approximate_cuts(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float,
    percentiles: Sequence[int] = QUINTILES,
) -> dict[str, QuantileCuts]:
    """Estimate percentiles in one pass, each within ``rank_error * n`` of its true rank."""
    if not 0 < rank_error < 1:
        raise ValueError("rank_error must lie between 0 and 1")
    fractions = [percentile / 100 for percentile in percentiles]
    # Target half the allowed error, since merging many sketches adds error of its own.
    accuracy = round(2 / rank_error)
    agg_exprs = [
        F.struct(F.count(name), F.percentile_approx(name, fractions, accuracy)).alias(
            name
        )
        for name in columns
    ]
    result = df.agg(*agg_exprs).first()
    null_points = (None,) * len(percentiles)
    return {
        name: QuantileCuts(count, tuple(map(Decimal, points)) if count else null_points)
        for name, (count, points) in zip(columns, result)
    }


def _get_percentile_positions(
    count: int, percentiles: Iterable[int], interpolate: bool
) -> list[int]:
    """Return each percentile's position in sorted order, in hundredths of a zero-based rank."""
    if interpolate:
        return [(count - 1) * percentile for percentile in percentiles]
    return [max(count * percentile - 1, 0) // 100 * 100 for percentile in percentiles]


def _get_bounding_ranks(positions: Iterable[int]) -> list[int]:
    """Return the distinct floor and ceiling ranks of the positions, in ascending order."""
    return sorted({rank for p in positions for rank in (p // 100, -(-p // 100))})


def _interpolate(rank_values: dict, series: tuple, position: int) -> Decimal:
    rank, hundredths = divmod(position, 100)
    low = rank_values[series, rank]
    high = rank_values[series, rank + bool(hundredths)]
    with localcontext(prec=40):
        return low + (high - low) * hundredths / 100


def _compute_histograms(
    values_df: DataFrame, keys: list[str], bucket_expr: Column
) -> dict[tuple, list[Row]]:
    """Collect the row count, min and max of each non-empty bucket per key, in ascending order."""
    buckets_df = values_df.groupBy(*keys, bucket_expr.alias("bucket")).agg(
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    histograms = defaultdict(list)
    for row in sorted(buckets_df.collect(), key=lambda row: row.bucket):
        histograms[row[: len(keys)]].append(row)
    return histograms


def _refine_search(
    search: _RankSearch, buckets: list[Row], rank_values: dict
) -> Iterator[_RankSearch]:
    """Record resolved ranks in ``rank_values`` and yield narrower searches for the rest."""
    start = search.below
    for bucket in buckets:
        end = start + bucket.rows
        unresolved_ranks = []
        for rank in (rank for rank in search.ranks if start <= rank < end):
            if rank == start or bucket.low == bucket.high:
                rank_values[search.series, rank] = bucket.low
            elif rank == end - 1:
                rank_values[search.series, rank] = bucket.high
            else:
                unresolved_ranks.append(rank)
        if unresolved_ranks:
            yield _RankSearch(
                search.series, unresolved_ranks, start, bucket.low, bucket.high
            )
        start = end


def _compute_range_histograms(
    values_df: DataFrame, searches: list[_RankSearch]
) -> list[list[Row]]:
    """Compute an equal-width histogram for each search range in a single pass."""
    group_type, value_type = (
        values_df.schema[name].dataType for name in ("group", "value")
    )
    ranges_df = create_literal_df(
        values_df.sparkSession,
        [
            (i, *search.series, search.low, search.high)
            for i, search in enumerate(searches)
        ],
        struct(
            search_no=INT,
            group=group_type,
            metric=STRING,
            start=value_type,
            end=value_type,
        ),
    )
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    # A series has at most two searches per percentile, which bounds the broadcast size.
    in_range_df = values_df.join(F.broadcast(ranges_df), ["group", "metric"]).filter(
        value.between(start, end)
    )
    fraction = (value - start).cast("double") / (end - start).cast("double")
    histograms = _compute_histograms(
        in_range_df, ["search_no"], F.floor(fraction * _BUCKETS_PER_RANGE)
    )
    return [histograms[(i,)] for i in range(len(searches))]
