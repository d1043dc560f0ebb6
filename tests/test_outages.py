"""Test rate limiting, the circuit breaker, and dead-letter redrive. No sender uses the network."""

import json
import time
from datetime import date
from pathlib import Path

import pytest

from clientele.config import THREE_OFFERS, MessageFormat, ThrottlePolicy
from clientele.operators.outbox import unpack_batches
from clientele.plans.marketing import marketing_sync_redrive
from clientele.runtime import create_literal_df
from clientele.schemas import SNAPSHOT_SCHEMA
from clientele.sources.senders import DryRunSender
from clientele.stores.outbox import MarketingOutbox
from clientele.stores.redrive import MAILING, Redrive
from clientele.streaming.outbox import marketing_sync_stream_delivery
from tests.support import add_file, collect_sorted_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2021, 11, day) for day in (1, 2, 3))
DOWN = DryRunSender(refuse_every=1)
UP = DryRunSender()


def fill(
    spark, outbox, day: date, member_numbers, category="Loyalist", **format_options
) -> None:
    log_rows = [
        (f"m{number:02d}", category, "111", str(day)) for number in member_numbers
    ]
    outbox.fill(
        create_literal_df(spark, log_rows, SNAPSHOT_SCHEMA),
        day,
        MessageFormat(**format_options),
    )


def make_recording_sender(call_log: Path):
    """Return a sender that accepts every batch and records each call's timestamp and payload."""

    def send(batch_id, payload, headers):
        with open(call_log, "a") as log_file:
            log_file.write(json.dumps([time.monotonic(), payload]) + "\n")
        return True

    return send


def read_recorded_calls(call_log: Path) -> list:
    return sorted(map(json.loads, call_log.read_text().splitlines()))


def test_rate_limit_applies_across_all_connections(spark, output, tmp_path):
    outbox = MarketingOutbox(spark, output)
    call_log = tmp_path / "calls"
    fill(spark, outbox, MONDAY, range(24), batch_size=1)
    assert not outbox.deliver(
        MONDAY,
        make_recording_sender(call_log),
        2,
        throttle=ThrottlePolicy(offers_per_second=20),
    )
    timestamps = [timestamp for timestamp, _ in read_recorded_calls(call_log)]
    assert len(timestamps) == 24
    assert all(end - start >= 0.49 for start, end in zip(timestamps, timestamps[10:]))


def test_outage_trips_circuit_breaker_without_dead_lettering(spark, output):
    outbox = MarketingOutbox(spark, output)
    throttle = ThrottlePolicy(stop_after_refusals=7)
    fill(spark, outbox, MONDAY, range(20), batch_size=1)
    delivery_options = dict(
        connections=1, retries=THREE_OFFERS, set_aside=True, throttle=throttle
    )
    assert outbox.deliver(MONDAY, DOWN, batches_per_wave=10, **delivery_options) == 20
    assert collect_sorted_rows(outbox.receipts().groupBy("outcome").count()) == [
        ("refused", 7)
    ]
    assert (
        outbox.deliver(MONDAY, DryRunSender(refuse_every=19), **delivery_options) == 0
    )
    assert collect_sorted_rows(outbox.set_aside().select("batch_no")) == [(0,), (19,)]
    with pytest.raises(ValueError):
        ThrottlePolicy(stop_after_refusals=0)


def test_stream_sends_pending_changes_first_after_outage(spark, data_dir, output):
    throttle = ThrottlePolicy(stop_after_refusals=2)
    for day, sender in ((MONDAY, DOWN), (TUESDAY, UP)):
        add_file(data_dir, "segment_log", [("m", "A", "111", str(day))])
        sent_df = marketing_sync_stream_delivery(
            spark, data_dir, sender, output=output, throttle=throttle
        )
    ordered_rows = (
        sent_df.orderBy("turn").select("created_on", "attempts", "accepted").collect()
    )
    assert list(map(tuple, ordered_rows)) == [
        (str(MONDAY), 3, True),
        (str(TUESDAY), 1, True),
    ]


@pytest.mark.parametrize("category", [None, 'a "}}},{" \\ /\n\té😀\\'])
def test_messages_round_trip_through_batch_payload(spark, output, category):
    outbox = MarketingOutbox(spark, output)
    fill(spark, outbox, MONDAY, range(3), category, vendor_code="v")
    messages = unpack_batches(outbox.batches()).collect()
    assert (
        f"[{','.join(row.message for row in messages)}]"
        == outbox.batches().first().payload
    )
    assert [row[3:] for row in messages] == [
        (str(MONDAY), f"m0{n}", category) for n in range(3)
    ]


def test_redrive_recovers_from_second_outage_and_skips_superseded_updates(
    spark, output, tmp_path, stop_before_commit
):
    redrive = Redrive(spark, output)
    call_log = tmp_path / "calls"
    outbox = redrive.outbox
    for day, member_numbers, sender in ((MONDAY, range(25), DOWN), (TUESDAY, [3], UP)):
        fill(spark, outbox, day, member_numbers)
        outbox.deliver(day, sender, set_aside=True)
    with stop_before_commit("outbox"):
        redrive.run(make_recording_sender(call_log))
    assert redrive.run(DOWN) == 3 and not call_log.exists()
    first_batch, withdrawn_batch, last_batch = sorted(outbox.batches(MAILING).collect())

    fill(spark, outbox, WEDNESDAY, [15], "Champions")
    outbox.deliver(WEDNESDAY, UP)
    report = marketing_sync_redrive(
        spark, output, [make_recording_sender(call_log)] * 2
    ).collect()
    batches = outbox.batches(MAILING).collect()
    assert (
        first_batch in batches
        and last_batch in batches
        and withdrawn_batch not in batches
    )

    sent_ids = [
        update["identifier"]
        for _, payload in read_recorded_calls(call_log)
        for update in json.loads(payload)
    ]
    assert sorted(sent_ids) == [
        f"m{number:02d}" for number in range(25) if number not in (3, 15)
    ]
    outcomes = {row.member_id: row[3:] for row in report}
    assert len(report) == len(outcomes) == 25
    assert outcomes["m03"] == (0, "superseded", None, None)
    assert outcomes["m15"] == (1, "superseded", None, None)
    assert (outcomes["m10"], outcomes["m11"]) == (
        (1, "resent", 0, 2),
        (1, "resent", 3, 2),
    )


def test_redrive_sends_nothing_without_dead_letters(spark, output):
    assert marketing_sync_redrive(spark, output, [DOWN]).isEmpty()
