"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clientele.schemas import INPUT_SCHEMAS


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the shared sample data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def add_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append a Parquet file to an input table, with a later mtime than the previous file."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".arriving"
    pq.write_table(rows, temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(table_dir / f"{file_index:04d}.parquet")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return repr(
            [value for value in row if not isinstance(value, float | list)]
        ), repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _close(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def run_duckdb(sql: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Query the input tables in ``data_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> int:
    """Assert that the columns and rows match the DuckDB result, and return the row count."""
    columns, expected = run_duckdb(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows its scans output. The query must not shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt Parquet files so row reads fail, preserving size, mtime and footer."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}

    def write_files(corrupt: bool) -> None:
        for file, (content, mtime_ns) in originals.items():
            footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
            corrupted = b"PAR1".ljust(footer_offset, b"\xff") + content[footer_offset:]
            file.write_bytes(corrupted if corrupt else content)
            os.utime(file, ns=(mtime_ns, mtime_ns))

    write_files(corrupt=True)
    try:
        yield
    finally:
        write_files(corrupt=False)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
