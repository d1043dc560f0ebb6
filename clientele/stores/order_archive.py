"""Order archive partitioned by load date, so date range reads can prune partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.schemas import ORDERS_SCHEMA
from clientele.sources.arrivals import scan_new_files
from clientele.sources.tables import Table

# Columns needed for metrics and quarantine. Excludes consumer_id, the widest column.
METRIC_COLUMNS = tuple(name for name in ORDERS_SCHEMA.names if name != "consumer_id")


class OrderArchive:
    """Manages the ``order_archive`` table, which holds every raw row with its ``load_day``.

    Each ingested batch adds one partition per load date. A multi-year backfill would create
    thousands, so rows before the month of ``daily_from`` are partitioned by month and sorted by day.
    """

    def __init__(self, spark: SparkSession, folder: str, daily_from: date = date.min):
        self.table = Table(spark, f"{folder}/order_archive", sorted_by=["load_day"])
        self._daily_from = daily_from.replace(day=1)

    def append(self, orders: DataFrame, arrival_no: int) -> None:
        """Archive a batch of orders, overwriting any earlier write with the same ``arrival_no``."""
        existing_partitions = [
            name for name in self.table.parts if name.endswith(f"_{arrival_no}")
        ]
        self._file(orders, arrival_no, instead_of=existing_partitions)

    def catch_up(
        self, data_dir: str, columns: Sequence[str] = tuple(ORDERS_SCHEMA.names)
    ) -> None:
        """Archive all unprocessed order files in a single scan."""
        metadata = self.table.notes
        prev_manifest = metadata.get("manifest")
        arrival_no = metadata.get("arrival_no", -1) + 1
        scan = scan_new_files(
            self.table.spark, data_dir, "member_orders", prev_manifest
        )
        if scan.is_whole or scan.manifest != prev_manifest:
            stale_partitions = self.table.parts if scan.is_whole else []
            orders = scan.rows.select(*columns)
            self._file(
                orders, arrival_no, instead_of=stale_partitions, manifest=scan.manifest
            )

    def read(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read rows loaded from ``start`` to ``end`` inclusive, pruning other partitions."""

        def overlaps_range(partition_name: str) -> bool:
            period = partition_name.partition("_")[0]
            return start.isoformat()[: len(period)] <= period <= end.isoformat()

        df = self.table.read(filter(overlaps_range, self.table.parts))
        in_range = F.col("load_day").between(
            *(F.lit(str(day)).cast("date") for day in (start, end))
        )
        return df.filter(in_range)

    def _file(
        self, orders: DataFrame, arrival_no: int, instead_of: Sequence[str], **metadata
    ) -> None:
        day = F.col("load_day")
        prefix_length = F.when(
            day >= F.lit(str(self._daily_from)).cast("date"), 10
        ).otherwise(7)
        partition_key = F.concat(
            F.left(day.cast("string"), prefix_length), F.lit(f"_{arrival_no}")
        )
        df = orders.withColumn("load_day", F.to_date("loaded_at"))
        rebalanced = (
            df.withColumn("_part", partition_key)
            .hint("rebalance", "_part")
            .drop("_part")
        )
        self.table.put(
            rebalanced,
            partition_key,
            instead_of=set(instead_of),
            arrival_no=arrival_no,
            **metadata,
        )
