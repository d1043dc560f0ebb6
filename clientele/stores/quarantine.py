"""Quarantine for order rows excluded from the metrics because they have no valid date."""

from pyspark.sql import SparkSession

from clientele.operators.qualification import ROW_KEY_COLUMNS, find_invalid_date_orders
from clientele.sources.arrivals import scan_new_files
from clientele.sources.tables import TieredAppendTable


class OrderQuarantine:
    """The table ``quarantined_orders``: what identifies each such row, and its faulty date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = TieredAppendTable(spark, f"{folder}/quarantined_orders")

    def catch_up(self, data_dir: str) -> None:
        """Quarantine rows with invalid dates from new order files, reading only four columns."""
        table = self.rows.table
        prev_manifest = table.notes.get("manifest")
        orders, manifest, is_full_scan = scan_new_files(
            table.spark, data_dir, "member_orders", prev_manifest
        )
        if is_full_scan or manifest != prev_manifest:
            invalid_orders = find_invalid_date_orders(orders.select(*ROW_KEY_COLUMNS))
            write = self.rows.replace if is_full_scan else self.rows.append
            write(invalid_orders, self.rows.last_turn + 1, manifest=manifest)
