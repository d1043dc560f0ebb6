"""Jobs that sync segment changes to the marketing platform."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clientele.config import (
    LAST_LOGGED_DAY,
    PROFILE_UPDATE_FORMAT,
    SINGLE_OFFER,
    THREE_OFFERS,
    UNTHROTTLED,
    MessageFormat,
    RetryPolicy,
    ThrottlePolicy,
)
from clientele.operators.outbox import (
    Sender,
    build_batch_payloads,
    get_daily_delta,
    get_net_changes,
    assign_batch_numbers,
    with_messages,
)
from clientele.runtime import resolve_output_folder
from clientele.sources.inputs import scan_table
from clientele.sources.senders import DryRunSender, FlakySender, require_no_output_path
from clientele.sources.tables import overwrite_table
from clientele.stores.outbox import MarketingOutbox
from clientele.stores.redrive import Redrive

# Simulate a partial outage: every seventh batch is rejected, then the platform recovers.
OUTAGE_DRILL_SENDERS = (DryRunSender(refuse_every=7), DryRunSender())
LAST_SYNCED_DAY = date(2021, 12, 4)
VENDOR_MESSAGE_FORMAT = MessageFormat(vendor_code="abc")
# Redrives use a circuit breaker because the outage may still be ongoing.
CIRCUIT_BREAKER_THROTTLE = ThrottlePolicy(stop_after_refusals=20)


def segment_daily_delta(
    spark: SparkSession, data_dir: str, day: date = LAST_LOGGED_DAY
) -> DataFrame:
    """Return the members logged on ``day`` and their new segments, for systems that ingest tables."""
    return get_daily_delta(scan_table(spark, data_dir, "segment_log"), day)


def marketing_sync_outbox(
    spark: SparkSession,
    data_dir: str,
    day: date = LAST_LOGGED_DAY,
    output: str | None = None,
    style: MessageFormat = PROFILE_UPDATE_FORMAT,
) -> DataFrame:
    """Write a day's logged changes to the outbox as JSON payloads (ten updates each by default)."""
    outbox = MarketingOutbox(spark, resolve_output_folder(spark, output))
    outbox.fill(scan_table(spark, data_dir, "segment_log"), day, style)
    return outbox.batches(day).drop("batch_id", "dates")


def marketing_sync_delivery(
    spark: SparkSession,
    data_dir: str,
    day: date = LAST_LOGGED_DAY,
    senders: Sequence[Sender] | None = None,
    connections: int | None = None,
    output: str | None = None,
    style: MessageFormat = PROFILE_UPDATE_FORMAT,
    throttle: ThrottlePolicy = UNTHROTTLED,
) -> DataFrame:
    """Deliver a day's batches, in one run per sender, and return the receipts.

    Each run sends only the batches that have not been accepted yet, so listing a sender twice
    retries its rejected batches. If both ``output`` and ``senders`` are omitted, the job simulates
    an outage.
    """
    if senders is None:
        require_no_output_path(output)
        senders = OUTAGE_DRILL_SENDERS
    outbox = MarketingOutbox(spark, resolve_output_folder(spark, output))
    outbox.fill(scan_table(spark, data_dir, "segment_log"), day, style)
    for sender in senders:
        outbox.deliver(day, sender, connections, throttle=throttle)
    return outbox.receipts(day).select("run_no", "batch_no", "n_messages", "accepted")


def marketing_sync_catch_up(
    spark: SparkSession,
    data_dir: str,
    synced_until: date = LAST_SYNCED_DAY,
    day: date = LAST_LOGGED_DAY,
    output: str | None = None,
    style: MessageFormat = VENDOR_MESSAGE_FORMAT,
) -> DataFrame:
    """After an outage, write one message per member with a net segment change since the last sync."""
    changes = get_net_changes(
        scan_table(spark, data_dir, "segment_log"), synced_until, day
    )
    return overwrite_table(
        with_messages(changes, style),
        f"{resolve_output_folder(spark, output)}/catch_up_outbox",
    )


def marketing_sync_catch_up_delivery(
    spark: SparkSession,
    data_dir: str,
    synced_until: date = LAST_SYNCED_DAY,
    day: date = LAST_LOGGED_DAY,
    sender: Sender | None = None,
    retries: RetryPolicy = THREE_OFFERS,
    output: str | None = None,
    style: MessageFormat = VENDOR_MESSAGE_FORMAT,
    throttle: ThrottlePolicy = UNTHROTTLED,
) -> DataFrame:
    """After an outage, batch and deliver the catch-up messages, and return a receipt per attempt.

    A batch that exhausts its retries is dead-lettered with its payload. A rerun skips both
    dead-lettered and accepted batches. If both ``output`` and ``sender`` are omitted, the job
    simulates rejections.
    """
    if sender is None:
        require_no_output_path(output)
        sender = FlakySender()
    changes = get_net_changes(
        scan_table(spark, data_dir, "segment_log"), synced_until, day
    )
    messages = with_messages(
        assign_batch_numbers(changes, ["member_id"], style.batch_size), style
    )
    outbox = MarketingOutbox(spark, resolve_output_folder(spark, output))
    mailing_id = f"{synced_until}..{day}"
    outbox.put(mailing_id, build_batch_payloads(messages), as_of=day)
    outbox.deliver(
        mailing_id, sender, retries=retries, set_aside=True, throttle=throttle
    )
    attempts = outbox.receipts(mailing_id).select("batch_id", "attempt", "outcome")
    receipts = outbox.batches(mailing_id).join(attempts, "batch_id")
    return receipts.select("batch_no", "attempt", "n_messages", "payload", "outcome")


def marketing_sync_redrive(
    spark: SparkSession,
    data_dir: str,
    senders: Sequence[Sender],
    connections: int | None = None,
    retries: RetryPolicy = SINGLE_OFFER,
    throttle: ThrottlePolicy = CIRCUIT_BREAKER_THROTTLE,
    batch_size: int = PROFILE_UPDATE_FORMAT.batch_size,
) -> DataFrame:
    """Resend dead-lettered updates, skipping any superseded by a newer update for the member.

    ``data_dir`` is the directory containing any delivery job's ``outbox`` and ``receipts``. There
    is one run per sender, and each sends only the redrive batches that have not been accepted.
    Returns one row per dead-lettered message with its outcome.
    """
    redrive = Redrive(spark, data_dir, batch_size)
    for sender in senders:
        redrive.run(sender, connections, retries, throttle)
    return redrive.report()


JOBS = (
    segment_daily_delta,
    marketing_sync_outbox,
    marketing_sync_delivery,
    marketing_sync_catch_up,
    marketing_sync_catch_up_delivery,
    marketing_sync_redrive,
)
