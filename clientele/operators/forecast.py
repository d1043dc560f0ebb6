"""Future segment sizes, if members keep moving between segments as they did lately."""

from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from clientele.runtime import create_literal_df, materialize
from clientele.schemas import DOUBLE, INT, STRING, struct

FORECAST_SCHEMA = struct(step=INT, category=STRING, expected_members=DOUBLE)
SMALL_MATRIX_CELLS = 10_000


def forecast_segment_mix(
    movements: DataFrame, steps: int, small_matrix_cells: int = SMALL_MATRIX_CELLS
) -> DataFrame:
    """Apply the rates seen in ``movements`` to today's sizes, ``steps`` times over.

    A segment that had no members at the start keeps everyone. The rate matrix has one cell per
    pair of segments, so it is normally tiny and is multiplied in place of running a job per
    step. Beyond ``small_matrix_cells`` every step is a join.
    """
    matrix = materialize(_build_transition_matrix(movements))
    cells = matrix.take(small_matrix_cells + 1)
    if len(cells) <= small_matrix_cells:
        return create_literal_df(
            movements.sparkSession, _multiply_locally(cells, steps), FORECAST_SCHEMA
        )
    return _multiply_by_joins(matrix, steps)


def _build_transition_matrix(movements: DataFrame) -> DataFrame:
    """Cells of ``origin, category, rate``. An extra cell per segment holds its size ``today``."""
    leaving = F.sum("n_members").over(Window.partitionBy("origin"))
    seen = movements.dropna(subset="origin").select(
        "origin",
        "category",
        (F.col("n_members") / leaving).alias("rate"),
        F.lit(0.0).alias("today"),
    )
    sizes = movements.groupBy("category").agg(
        F.sum("n_members").cast(DOUBLE).alias("today")
    )
    origins = seen.select(
        F.col("origin").alias("category"), F.lit(0.0).alias("rate")
    ).distinct()
    own = sizes.join(origins, "category", "left").fillna({"rate": 1.0})
    return seen.unionByName(own.withColumn("origin", F.col("category")))


def _multiply_locally(cells: list[Row], steps: int) -> list[tuple]:
    mixes = [{cell.category: cell.today for cell in cells if cell.today}]
    for _ in range(steps):
        mix = dict.fromkeys(mixes[0], 0.0)
        for cell in sorted(cells):
            mix[cell.category] += mixes[-1].get(cell.origin, 0.0) * cell.rate
        mixes.append(mix)
    return [(step, *size) for step, mix in enumerate(mixes) for size in mix.items()]


def _multiply_by_joins(matrix: DataFrame, steps: int) -> DataFrame:
    mixes = [matrix.groupBy("category").agg(F.sum("today").alias("expected_members"))]
    for _ in range(steps):
        flows = matrix.join(mixes[-1].toDF("origin", "members"), "origin")
        inflow = F.sum(F.col("members") * F.col("rate")).alias("expected_members")
        mixes.append(materialize(flows.groupBy("category").agg(inflow)))
    numbered = (
        mix.select(F.lit(step).alias("step"), "*") for step, mix in enumerate(mixes)
    )
    return reduce(DataFrame.unionByName, numbered)
