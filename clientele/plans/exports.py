"""Jobs that export snapshots and metrics to files and ingest snapshot files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import (
    AS_OF,
    LAST_SNAPSHOT_DAY,
    METRICS,
    DEFAULT_PURCHASE_RULES,
    UNSCORED_RFM_CODE,
    PurchaseRules,
)
from clientele.operators.ranking import paginate
from clientele.plans.segmentation import member_rfm_metrics, rfm_segments
from clientele.runtime import (
    run_in_parallel,
    materialize,
    resolve_output_folder,
    ensure_parallelism,
)
from clientele.schemas import SNAPSHOT_SCHEMA, STRING, struct
from clientele.sources.folders import Folder
from clientele.sources.formats import CSV, JSON_LINES
from clientele.sources.inputs import scan_files, scan_table
from clientele.sources.large_csv import (
    VALIDATED_FILES_SCHEMA,
    FILE_RECORDS_SCHEMA,
    MAX_BYTES_PER_TASK,
    validate_large_exports,
)
from clientele.sources.publishing import publish, save_report
from clientele.sources.snapshot_files import (
    parse_accepted_records,
    validate_files,
    rejected_files,
)
from clientele.sources.tables import TieredAppendTable
from clientele.stores.history import SegmentHistory
from clientele.stores.large_files import LargeFileLoads

PAGE_SIZE = 5_000_000
FILE_NAMES_SCHEMA = struct(file_name=STRING)


def export_snapshot(snapshot: DataFrame, day: date, output_dir: str) -> DataFrame:
    """Write a day's snapshot to ``snapshot_csv/DAY`` with a header, and read it back.

    Columns are read as strings to preserve values like ``000``. A malformed record fails the read.
    """
    return publish(
        snapshot.select(*SNAPSHOT_SCHEMA.names), output_dir, f"snapshot_csv/{day}", CSV
    )


def snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Export a day's segments as CSV, load them into the state table and return its row counts.

    The table is initialised from ``segment_snapshots``. A rerun overwrites only that day's rows.
    """
    output_dir = resolve_output_folder(spark, output)
    history = SegmentHistory(spark, output_dir)
    exported_df, _ = run_in_parallel(
        spark,
        lambda: export_snapshot(
            rfm_segments(spark, data_dir, as_of, output_dir, rules), as_of, output_dir
        ),
        lambda: history.adopt_state(scan_table(spark, data_dir, "segment_snapshots")),
    )
    history.load(exported_df, as_of)
    state_df = history.state.read()
    row_counts = state_df.groupBy("created_on", "category").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("rfm_score") == UNSCORED_RFM_CODE).alias("n_unscored"),
    )
    return row_counts.withColumn("table_rows", state_df.select(F.count("*")).scalar())


def snapshot_jsonl_export(
    spark: SparkSession,
    data_dir: str,
    day: date = LAST_SNAPSHOT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Export one day's snapshot as JSON Lines, overwriting ``snapshot_jsonl``."""
    snapshots = scan_table(spark, data_dir, "segment_snapshots")
    snapshots = snapshots.filter(F.col("created_on") == day.isoformat())
    return publish(
        snapshots, resolve_output_folder(spark, output), "snapshot_jsonl", JSON_LINES
    )


def member_metrics_paged_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    page_size: int = PAGE_SIZE,
    output: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Export all members' metrics sorted by ID, in pages that can be fetched one at a time.

    Each page is a partition directory, ``metric_pages/page_no=N``. Reading its files in name order
    yields the rows in sorted order.
    """
    paginated_df = paginate(
        member_rfm_metrics(spark, data_dir, as_of, rules), "member_id", page_size
    )
    export_df = paginated_df.select("member_id", "page_no", "row_no", *METRICS)
    export_df = export_df.sortWithinPartitions("page_no", "row_no")
    return publish(
        export_df,
        resolve_output_folder(spark, output),
        "metric_pages",
        partition_by=["page_no"],
    )


def read_page(spark: SparkSession, output: str, page_no: int) -> DataFrame:
    """Read one page of a ``member_metrics_paged_export`` in order, scanning only its partition."""
    pages = spark.read.parquet(f"{output}/metric_pages")
    return pages.filter(F.col("page_no") == page_no).orderBy("row_no")


def snapshot_csv_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load archived snapshot CSV files into a table, rejecting malformed files in full.

    Files are read from the ``files`` directory if given, otherwise from the ``snapshot_files``
    table. When reading a directory, files over 64 MB are validated in byte ranges, and their
    content is not copied if they are rejected.
    """
    output_dir = resolve_output_folder(spark, output)
    if files is None:
        return load_snapshot_files(
            scan_table(spark, data_dir, "snapshot_files"), output_dir
        )
    csv_files = scan_files(spark, files, "*.csv", "path", "length")
    is_large = F.col("length") > MAX_BYTES_PER_TASK
    small_files = csv_files.filter(~is_large).select("file_name", "content")
    return load_snapshot_files(
        small_files, output_dir, csv_files.filter(is_large).select("file_name", "path")
    )


def load_snapshot_files(
    files: DataFrame, output_dir: str, large_files: DataFrame | None = None
) -> DataFrame:
    """Append the records from unprocessed files and return the full table.

    ``files`` holds each file's ``content``, while ``large_files`` references files by ``path``.
    A load's file names and rejects are written first, but are treated as committed only once its
    records are written. A failure at any point therefore never skips a file or loads one twice.
    """
    spark = files.sparkSession
    records_table = TieredAppendTable(
        spark, f"{output_dir}/snapshot_records", FILE_RECORDS_SCHEMA
    )
    seen_files_table = TieredAppendTable(
        spark, f"{output_dir}/seen_files", FILE_NAMES_SCHEMA
    )
    rejects_table = TieredAppendTable(
        spark, f"{output_dir}/rejected_files", VALIDATED_FILES_SCHEMA
    )

    load_no = records_table.last_turn + 1
    processed_files = seen_files_table.read(without_turn=load_no)
    validated_files = materialize(
        validate_files(
            ensure_parallelism(files, "file_name").join(
                processed_files, "file_name", "anti"
            )
        )
    )
    accepted_records = parse_accepted_records(validated_files)
    if large_files is not None:
        validated_large_files, large_file_records = validate_large_exports(
            large_files.join(processed_files, "file_name", "anti")
        )
        validated_files, accepted_records = validated_files.unionByName(
            validated_large_files
        ), accepted_records.unionByName(large_file_records)
    run_in_parallel(
        spark,
        lambda: seen_files_table.append(validated_files, load_no),
        lambda: rejects_table.append(rejected_files(validated_files), load_no),
    )
    records_table.append(accepted_records, load_no)
    all_records = records_table.read()
    save_report(
        spark, output_dir, "snapshot_load", load_no=load_no, rows=all_records.count()
    )
    return all_records


def snapshot_large_file_load(
    spark: SparkSession,
    data_dir: str,
    files: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load single-file CSV snapshot exports of any size, preserving each record's position.

    ``files`` defaults to all ``.csv`` files in ``data_dir``. Each file is validated by parallel
    tasks before any of its records are written, and a malformed file is rejected in full.
    """
    if files is None:
        file_names = Folder(spark, data_dir).names(".")
        files = [f"{data_dir}/{name}" for name in file_names if name.endswith(".csv")]
    loader = LargeFileLoads(spark, resolve_output_folder(spark, output))
    for path in files:
        loader.load(path)
    return loader.outcome()


JOBS = (
    snapshot_publish,
    snapshot_jsonl_export,
    member_metrics_paged_export,
    snapshot_csv_load,
    snapshot_large_file_load,
)
