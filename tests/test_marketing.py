import itertools
import json
from datetime import date
from http.client import HTTPException
from pathlib import Path
from unittest import mock

import pytest

from clientele.config import REQUEST_HEADERS, MessageFormat
from clientele.operators.outbox import build_sync_outbox
from clientele.plans.marketing import marketing_sync_catch_up_delivery
from clientele.plans.marketing_sql import CATCH_UP_DRILL_RECEIPTS
from clientele.runtime import create_literal_df
from clientele.schemas import SNAPSHOT_SCHEMA
from clientele.sources.senders import DryRunSender, FlakySender, HttpSender, PickySender
from clientele.sources.tables import Table
from clientele.stores import ordered_delivery
from clientele.stores.outbox import MarketingOutbox
from clientele.streaming.outbox import marketing_sync_stream_delivery
from clientele.streaming.pacing import TriggerConfig
from clientele.streaming.streams_sql import OUTBOX_MESSAGES
from tests.support import (
    add_file,
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    run_duckdb,
    get_sample_data_dir,
)

DAY = date(2021, 12, 18)


def make_changes(spark, count, category="Champions"):
    rows = [(f"m{n:03d}", category, "111", DAY.isoformat()) for n in range(count)]
    return create_literal_df(spark, rows, SNAPSHOT_SCHEMA)


@pytest.mark.parametrize(
    "count, sizes", [(0, []), (9, [9]), (10, [10]), (23, [10, 10, 3])]
)
def test_outbox_keeps_final_partial_batch(spark, count, sizes):
    batches_df = build_sync_outbox(make_changes(spark, count), DAY)
    assert collect_sorted_rows(batches_df.select("batch_no", "n_messages")) == list(
        enumerate(sizes)
    )


@pytest.mark.parametrize("category", [None, 'a "b" \\ /\n\té😀\u2028\x7f\x01\x1f'])
def test_payload_is_compact_json_with_minimal_escaping(spark, category):
    message_format = MessageFormat(vendor_code="v")
    (batch,) = build_sync_outbox(
        make_changes(spark, 1, category), DAY, message_format
    ).collect()
    value = {"userId": "m000", "attributes": {"RFM Category": category}}
    update = {
        "vendorCode": "v",
        "identifier": "m000",
        "key": "profileSync",
        "value": value,
    }
    assert json.loads(batch.payload) == [update]
    expected = json.dumps([update], separators=(",", ":"), ensure_ascii=False)
    assert batch.payload.replace("\\u001F", "\\u001f") == expected


def test_batches_are_retried_until_accepted_and_reads_do_not_resend(
    spark, output, tmp_path
):
    call_log = str(tmp_path / "calls.jsonl")

    def make_failing_sender(failing_member_id: str | None):
        def send(batch_id, payload, headers):
            with open(call_log, "a") as log_file:
                log_file.write(json.dumps([batch_id, payload, headers]) + "\n")
            if failing_member_id and failing_member_id in payload:
                raise TimeoutError("no answer")
            return True

        return send

    outbox = MarketingOutbox(spark, output)
    outbox.fill(make_changes(spark, 23), DAY)
    for failing_member_id in ("m015", None, None):
        outbox.deliver(DAY, make_failing_sender(failing_member_id), connections=2)
    assert collect_sorted_rows(
        outbox.receipts(DAY).select("run_no", "batch_no", "accepted", "error")
    ) == [
        (1, 0, True, None),
        (1, 1, False, "TimeoutError: no answer"),
        (1, 2, True, None),
        (2, 1, True, None),
    ]
    *first_run_calls, retry_call = map(
        json.loads, Path(call_log).read_text().splitlines()
    )
    assert (
        len(first_run_calls) == 3
        and retry_call in first_run_calls
        and retry_call[2] == REQUEST_HEADERS
    )


def test_committed_receipts_survive_crash(spark, output, stop_before_commit):
    outbox = MarketingOutbox(spark, output)
    outbox.fill(make_changes(spark, 45), DAY)
    with stop_before_commit("receipts", version=2):
        outbox.deliver(DAY, DryRunSender(), batches_per_wave=2)
    assert outbox.deliver(DAY, DryRunSender(refuse_every=4), batches_per_wave=2) == 1
    attempts_df = outbox.receipts(DAY).select("run_no", "batch_no")
    assert collect_sorted_rows(attempts_df) == [(1, 0), (1, 1), (2, 2), (2, 3), (2, 4)]


def test_only_batches_with_changed_payload_are_resent(spark, output):
    outbox = MarketingOutbox(spark, output)
    outbox.fill(make_changes(spark, 13), DAY)
    outbox.deliver(DAY, DryRunSender())
    outbox.fill(make_changes(spark, 14), DAY)
    assert outbox.batches(DAY).count() == 2
    assert collect_sorted_rows(
        outbox.outstanding(DAY).select("batch_no", "n_messages")
    ) == [(1, 4)]


def test_http_sender_posts_payload_and_headers_over_one_connection():
    # The URL and API key are dummy values, and no real connection is opened.
    sender = HttpSender("https://marketing.invalid/updates", {"apiKey": "not-a-key"})
    with mock.patch("http.client.HTTPSConnection") as mock_connection_cls:
        connection = mock_connection_cls.return_value
        connection.getresponse.return_value.status = 503
        with pytest.raises(HTTPException, match="503"):
            sender("2021-12-18/0/ab", '["é"]', REQUEST_HEADERS)
        connection.getresponse.return_value.status = 202
        assert sender("2021-12-18/0/ab", '["é"]', REQUEST_HEADERS)
    mock_connection_cls.assert_called_once_with("marketing.invalid", timeout=30)
    headers = {
        **REQUEST_HEADERS,
        "apiKey": "not-a-key",
        "Idempotency-Key": "2021-12-18/0/ab",
    }
    connection.request.assert_called_with("POST", "/updates", '["é"]'.encode(), headers)
    assert "not-a-key" not in repr(sender)


def test_always_rejected_batch_is_dead_lettered_and_not_resent(spark, output):
    data_dir = get_sample_data_dir("sf0.01")
    for sender in (FlakySender(), DryRunSender()):
        receipts_df = marketing_sync_catch_up_delivery(
            spark, data_dir, sender=sender, output=output
        )
        assert_matches_sql(receipts_df, CATCH_UP_DRILL_RECEIPTS, data_dir)
    dead_letters = collect_sorted_rows(
        MarketingOutbox(spark, output).set_aside().select("payload")
    )
    assert dead_letters and dead_letters == collect_sorted_rows(
        receipts_df.filter("outcome = 'set_aside'").select("payload")
    )


def test_stream_sends_changes_in_date_order_across_restarts(
    spark, awkward_dir, output, tmp_path, monkeypatch, stop_before_commit
):
    monkeypatch.setattr(ordered_delivery, "MESSAGES_PER_LANE", 300)
    call_log = tmp_path / "calls.jsonl"
    rejecting_sender = PickySender()

    def send(batch_id, payload, headers):
        with open(call_log, "a") as log_file:
            log_file.write(json.dumps([batch_id, payload]) + "\n")
        return rejecting_sender(batch_id, payload, headers)

    def run_stream():
        return marketing_sync_stream_delivery(
            spark, awkward_dir, send, output=output, pacing=TriggerConfig(1)
        )

    for table in ("outbox", "last_accepted"):
        with stop_before_commit(table):
            run_stream()
    rows = sorted(run_stream().collect(), key=lambda row: (row.turn, row.position))
    _, expected = run_duckdb(OUTBOX_MESSAGES, awkward_dir)
    assert sort_rows(row[:4] for row in rows) == sort_rows(row[:4] for row in expected)

    calls = [tuple(json.loads(line)) for line in call_log.read_text().splitlines()]
    batches = [
        list(batch) for _, batch in itertools.groupby(rows, lambda row: row.batch_id)
    ]
    assert sum(len(batch) != 10 for batch in batches) <= 4
    for batch in batches:
        segments = {row.new_rfm for row in batch}
        first_row = batch[0]
        expected_attempts = 3 if None in segments else 1 + ("Champions" in segments)
        assert (first_row.attempts, first_row.accepted) == (
            expected_attempts,
            None not in segments,
        )
        payload = f"[{','.join(row.message for row in batch)}]"
        assert calls.count((first_row.batch_id, payload)) == expected_attempts
    for member_id in {row.member_id for row in rows}:
        member_rows = [row for row in rows if row.member_id == member_id]
        sequence_by_batch = {row.batch_id: row.turn for row in member_rows}
        send_order = [
            sequence_by_batch[batch_id]
            for batch_id, _ in calls
            if batch_id in sequence_by_batch
        ]
        assert send_order == sorted(send_order) and member_rows == sorted(
            member_rows, key=lambda row: row.created_on
        )


def test_change_older_than_last_accepted_is_not_sent(spark, data_dir, output):
    for days in (["2021-12-10"], ["2021-12-09", "2021-12-10", "2021-12-11"]):
        add_file(data_dir, "segment_log", [("m", "A", "111", day) for day in days])
        sent_df = marketing_sync_stream_delivery(
            spark, data_dir, DryRunSender(), output=output
        )
    assert [row.created_on for row in sent_df.orderBy("turn").collect()] == [
        "2021-12-10",
        "2021-12-11",
    ]
    superseded_df = Table(spark, f"{output}/marketing_sync_stream/overtaken").read()
    assert collect_sorted_rows(superseded_df.select("created_on")) == [("2021-12-09",)]
