"""Deduplicate repeated and revised order rows into one row per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.schemas import DATE, LONG, ORDERS_SCHEMA, struct

LEDGER_SCHEMA = struct(
    ORDERS_SCHEMA[:-1],
    first_load_day=DATE,
    last_load_day=DATE,
    n_rows=LONG,
    n_versions=LONG,
)
# Columns that define an order version, in tiebreak order for rows with the same load time.
_VERSION_COLUMNS = (
    "amount",
    "status_id",
    "order_type",
    "order_date",
    "member_id",
    "consumer_id",
)


def build_order_ledger(orders: DataFrame) -> DataFrame:
    """Return each order's current row with its load dates, row count and version count.

    The current row is the last one loaded. Ties go to the greatest values, with nulls lowest.
    Supports batch and streaming input. Streaming has no distinct count, so versions are
    deduplicated by their SHA-256 digest and counted on first occurrence.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*_VERSION_COLUMNS)), 256)).alias(
        "new_version"
    )
    versions = orders.select("order_id", digest).distinct()
    order_rows = orders.select(
        "order_id", F.struct("loaded_at", *_VERSION_COLUMNS).alias("row")
    )
    ledger = (
        order_rows.unionByName(versions, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.max("row").alias("current"),
            F.to_date(F.min("row.loaded_at")).alias("first_load_day"),
            F.count("row").alias("n_rows"),
            F.count("new_version").alias("n_versions"),
        )
        .select("*", "current.*")
    )
    return ledger.withColumn("last_load_day", F.to_date("loaded_at")).select(
        *LEDGER_SCHEMA.names
    )
