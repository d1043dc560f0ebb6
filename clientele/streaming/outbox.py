"""A marketing outbox that is updated incrementally from the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import (
    PROFILE_UPDATE_FORMAT,
    THREE_OFFERS,
    UNTHROTTLED,
    MessageFormat,
    RetryPolicy,
    ThrottlePolicy,
)
from clientele.functions.dates import parse_epoch_day
from clientele.operators.joins import prefilter_by_join_keys
from clientele.operators.outbox import (
    Sender,
    build_batch_payloads,
    assign_batch_numbers,
    with_messages,
)
from clientele.runtime import resolve_output_folder
from clientele.schemas import INT, STRING, struct
from clientele.sources.clustered import ClusteredTable
from clientele.sources.senders import PickySender, require_no_output_path
from clientele.sources.tables import TieredAppendTable
from clientele.stores.ordered_delivery import OrderedDelivery
from clientele.streaming.pacing import AVAILABLE_NOW, TriggerConfig

MESSAGES = struct(
    member_id=STRING, created_on=STRING, new_rfm=STRING, message=STRING, batch_id=STRING
)
BATCHES = struct(batch_id=STRING, n_messages=INT, payload=STRING)
_CHANGE = ("created_on", "member_id", "new_rfm")


class OutboxFeed:
    """Batches each distinct change exactly once, no matter how late a duplicate arrives.

    Changes are deduplicated against the ``messages`` table. Each micro-batch commits ``batches``
    before ``messages``, and a restart rebuilds the batches with the same ids and payloads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        style: MessageFormat = PROFILE_UPDATE_FORMAT,
    ):
        # Cluster by day, then by member, so that a high-volume day is split across partitions.
        cluster_key = parse_epoch_day("created_on") * F.lit(2**32) + F.hash("member_id")
        self.messages = ClusteredTable(
            spark, f"{folder}/messages", MESSAGES, cluster_key
        )
        self.batches = TieredAppendTable(spark, f"{folder}/batches", BATCHES)
        self._style = style

    def absorb(self, log_df: DataFrame, arrival_no: int) -> None:
        if self.messages.last_turn >= arrival_no:
            return
        changes = log_df.withColumnRenamed("category", "new_rfm").select(*_CHANGE)
        numbered = assign_batch_numbers(
            self._unseen(changes), _CHANGE, self._style.batch_size
        )
        batch_id = F.concat_ws("/", F.lit(arrival_no), "batch_no")
        messages = with_messages(numbered, self._style).withColumn("batch_id", batch_id)
        self.batches.append(build_batch_payloads(messages, "batch_id"), arrival_no)
        self.messages.append(messages, arrival_no)

    def arrived_since(self, arrival_no: int) -> DataFrame:
        """Return the messages from micro-batch ``arrival_no`` onwards."""
        message_arrival_no = F.substring_index("batch_id", "/", 1).cast("long")
        return self.messages.read(since_turn=arrival_no).filter(
            message_arrival_no >= arrival_no
        )

    def _unseen(self, changes: DataFrame) -> DataFrame:
        """Return the distinct changes not yet stored, reading only partitions that could match."""
        if self.messages.last_turn < 0:
            return changes.distinct()
        stored = self.messages.near(changes)
        return changes.distinct().subtract(
            prefilter_by_join_keys(stored, changes, _CHANGE).select(*_CHANGE)
        )


def marketing_sync_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
    style: MessageFormat = PROFILE_UPDATE_FORMAT,
) -> DataFrame:
    """Stream the change log into the marketing outbox, batching each change exactly once."""
    folder = f"{resolve_output_folder(spark, output)}/marketing_sync_stream"
    feed = OutboxFeed(spark, folder, style)
    pacing.run_batches(
        pacing.watch_table(spark, data_dir, "segment_log"), feed.absorb, folder
    )
    return feed.messages.read()


def marketing_sync_stream_delivery(
    spark: SparkSession,
    data_dir: str,
    sender: Sender | None = None,
    retries: RetryPolicy = THREE_OFFERS,
    output: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
    style: MessageFormat = PROFILE_UPDATE_FORMAT,
    throttle: ThrottlePolicy = UNTHROTTLED,
) -> DataFrame:
    """Stream the change log into the outbox and deliver each member's changes in date order.

    An available-now stream delivers once at the end, so file order does not matter. A polling
    stream delivers after every micro-batch. A batch that exhausts its retries is dead-lettered
    without blocking others. If neither output nor sender is given, the job simulates rejections.
    """
    if sender is None:
        require_no_output_path(output)
        sender = PickySender()
    folder = f"{resolve_output_folder(spark, output)}/marketing_sync_stream"
    feed = OutboxFeed(spark, folder, style)
    delivery = OrderedDelivery(
        spark, folder, sender, retries, style.batch_size, throttle
    )

    def process_batch(log_df: DataFrame, arrival_no: int) -> None:
        feed.absorb(log_df, arrival_no)
        if pacing.poll_seconds is not None:
            delivery.catch_up(feed.messages.last_turn, feed.arrived_since)

    pacing.run_batches(
        pacing.watch_table(spark, data_dir, "segment_log"), process_batch, folder
    )
    delivery.catch_up(feed.messages.last_turn, feed.arrived_since)
    return delivery.sent()


JOBS = (marketing_sync_stream, marketing_sync_stream_delivery)
