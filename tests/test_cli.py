from datetime import date
from decimal import Decimal
from unittest import mock

import pytest

from clientele import cli
from clientele.config import PurchaseRules
from clientele.sources.senders import HttpSender
from clientele.streaming.pacing import TriggerConfig


def parse_job_arguments(command: str) -> dict:
    return cli.get_job_arguments(
        cli.build_parser().parse_args([*command.split(), "--data", "tables"])
    )


def test_runs_job_and_saves_result(spark, awkward_dir, output):
    cli.main(
        [
            "rfm_segments",
            "--data",
            awkward_dir,
            "--as-of",
            "2021-06-30",
            "--save",
            output,
        ]
    )
    assert {row.created_on for row in spark.read.parquet(output).collect()} == {
        "2021-06-30"
    }


def test_options_map_to_job_parameters():
    assert parse_job_arguments(
        "churn_learning_rate_sweep --learning-rates 0.05 0.2"
    ) == {
        "learning_rates": [Decimal("0.05"), Decimal("0.2")],
        "output": None,
    }
    command = (
        "order_metrics_stream --poll-seconds 30 --as-of 2022-01-05 --statuses 15 20"
    )
    assert parse_job_arguments(command) == {
        "as_of": date(2022, 1, 5),
        "output": None,
        "pacing": TriggerConfig(poll_seconds=30),
        "rules": PurchaseRules(statuses=[15, 20]),
    }


def test_sender_must_be_configured_explicitly(monkeypatch):
    with pytest.raises(SystemExit):
        parse_job_arguments("daily_segmentation_run")
    # The endpoint and API key are dummy values.
    monkeypatch.setenv("SYNC_KEY", "not-a-key")
    command = "daily_segmentation_run --endpoint https://sync.invalid --api-key-variable SYNC_KEY"
    expected = HttpSender("https://sync.invalid", {"apiKey": "not-a-key"})
    assert parse_job_arguments(command)["sender"] == expected


def test_sends_heartbeat_on_completion():
    # The URL is a dummy value, and no connection is opened.
    job_args = parse_job_arguments(
        "daily_segmentation_run --dry-run --heartbeat https://beat.invalid"
    )
    with mock.patch("urllib.request.urlopen") as urlopen:
        job_args["on_complete"](date(2021, 12, 22))
    assert urlopen.call_args.args == ("https://beat.invalid",)


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.get_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--data" in capsys.readouterr().out
