"""Streaming jobs that update metrics, segments and the order ledger as orders arrive.

There is no watermark: late rows are always counted, and an order increments the frequency once
however far apart its rows arrive. Member data is a snapshot taken at stream start. A stream can be
restarted with a later ``as_of``: rows dated after the previous cutoff are retained, so no file is
reprocessed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import AS_OF, METRICS, DEFAULT_PURCHASE_RULES, PurchaseRules
from clientele.functions.dates import tenure_bucket
from clientele.operators.ledger import LEDGER_SCHEMA, build_order_ledger
from clientele.operators.metrics import compute_purchaser_metrics
from clientele.operators.quantiles import compute_quantile_cuts
from clientele.operators.scoring import (
    CUTS_SCHEMA,
    assign_segments,
    build_cuts_table,
    collect_cut_points,
)
from clientele.runtime import run_in_parallel, materialize, resolve_output_folder
from clientele.schemas import INT, STRING, struct
from clientele.sources.clustered import KeyedTable
from clientele.sources.folders import pin_settings
from clientele.sources.inputs import read_segmentation_inputs, read_segment_rules
from clientele.sources.tables import Table
from clientele.stores.order_archive import OrderArchive
from clientele.streaming.order_totals import OrderTotals
from clientele.streaming.pacing import AVAILABLE_NOW, TriggerConfig

LAST_FULL_RUN = date(2021, 11, 30)
LIVE_SEGMENTS = struct(member_id=STRING, rfm_score=STRING, category=STRING, edition=INT)


def order_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Maintain every purchaser's recency, frequency and revenue as order files arrive."""
    folder = f"{resolve_output_folder(spark, output)}/order_metrics_stream"
    pin_settings(spark, folder, rules=rules)
    totals = OrderTotals(spark, data_dir, folder, rules)
    totals.run(as_of, pacing)
    return totals.read()


def live_segments_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    cuts_as_of: date = LAST_FULL_RUN,
    output: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Update members' segment assignments as their orders arrive.

    Quantile thresholds are computed as of ``cuts_as_of`` before the first run and then stay fixed,
    so a micro-batch rescores only the members with orders in it. Restarting with a new ``as_of`` or
    changed member tables triggers one full rescore.
    """
    folder = f"{resolve_output_folder(spark, output)}/live_segments_stream"
    pin_settings(spark, folder, cuts_as_of=cuts_as_of, rules=rules)
    cuts_table = Table(spark, f"{folder}/cuts", CUTS_SCHEMA)
    if not cuts_table.version:
        purchasers = compute_purchaser_metrics(
            read_segmentation_inputs(spark, data_dir), cuts_as_of, rules
        )
        quantile_cuts = compute_quantile_cuts(
            materialize(purchasers.select(*METRICS)), METRICS
        )
        cuts_table.replace(build_cuts_table(spark, quantile_cuts).coalesce(1))
    cut_points = collect_cut_points(cuts_table.read())
    segment_rules = read_segment_rules(spark, data_dir)
    segments_table = KeyedTable(spark, f"{folder}/segments", LIVE_SEGMENTS, "member_id")
    member_columns = {
        "is_purchaser": F.lit(True),
        "tenure_label": tenure_bucket(F.col("account_days")),
    }

    def rescore(changed: DataFrame) -> None:
        scored = assign_segments(
            changed.withColumns(member_columns), cut_points, segment_rules
        )
        segments_table.upsert(scored.select(*LIVE_SEGMENTS.names))

    totals = OrderTotals(spark, data_dir, folder, rules, on_change=rescore)
    totals.run(as_of, pacing)
    return (
        segments_table.read().filter(F.col("edition") == totals.edition).drop("edition")
    )


def order_ledger_run(
    spark: SparkSession,
    data_dir: str,
    daily_from: date = AS_OF,
    output: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Archive incoming order rows by load date and upsert the latest version of each order.

    See ``OrderArchive`` for reading the archive and for ``daily_from``. Returns the stored
    ``ledger`` table.
    """
    folder = f"{resolve_output_folder(spark, output)}/order_ledger_run"
    archive = OrderArchive(spark, folder, daily_from)
    ledger = KeyedTable(
        spark, f"{folder}/ledger", LEDGER_SCHEMA, "order_id", place=F.col("order_id")
    )

    def write_batch(batch_id: int, arrived: DataFrame, changed: DataFrame) -> None:
        run_in_parallel(
            arrived.sparkSession,
            lambda: archive.append(arrived, batch_id),
            lambda: ledger.upsert(changed),
        )

    orders = pacing.watch_table(spark, data_dir, "member_orders")
    pacing.run_with_state(
        {"arrived": orders, "changed": build_order_ledger(orders)}, write_batch, folder
    )
    return ledger.read()


JOBS = (order_metrics_stream, live_segments_stream, order_ledger_run)
