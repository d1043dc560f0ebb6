"""Built-in senders for the marketing outbox."""

import http.client
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit, urlunsplit


@dataclass
class HttpSender:
    """POSTs each batch to ``url``. Use ``extra_headers`` to pass an API key.

    Each task has its own copy, which keeps one connection open. The batch id is sent as the
    ``Idempotency-Key`` header so that the receiver can deduplicate retries.
    """

    url: str
    extra_headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    _connection: http.client.HTTPConnection | None = field(
        default=None, init=False, repr=False
    )

    def __call__(self, batch_id: str, payload: str, headers: Mapping[str, str]) -> bool:
        scheme, host, path, query, _ = urlsplit(self.url)
        if self._connection is None:
            factories = {
                "http": http.client.HTTPConnection,
                "https": http.client.HTTPSConnection,
            }
            self._connection = factories[scheme](host, timeout=self.timeout_seconds)
        headers = {**headers, **self.extra_headers, "Idempotency-Key": batch_id}
        target = urlunsplit(("", "", path or "/", query, ""))
        try:
            self._connection.request("POST", target, payload.encode(), headers)
            response = self._connection.getresponse()
            response.read()
        except (OSError, http.client.HTTPException):
            # Close the connection so that the next request reconnects.
            self._connection.close()
            raise
        if not 200 <= response.status < 300:
            raise http.client.HTTPException(f"{response.status} {response.reason}")
        return True


@dataclass(frozen=True)
class DryRunSender:
    """Sends nothing, and rejects only batches whose number is a multiple of ``refuse_every``.

    Its receipts are stored like real ones, so use a dedicated output folder.
    """

    refuse_every: int | None = None

    def __call__(self, batch_id: str, payload: str, headers: Mapping[str, str]) -> bool:
        return (
            self.refuse_every is None
            or int(batch_id.split("/")[1]) % self.refuse_every != 0
        )


@dataclass
class FlakySender:
    """Simulates failures without sending anything. Of every seven batches, the first fails once
    and the fourth fails on every attempt."""

    _offered: set[str] = field(default_factory=set, init=False, repr=False)

    def __call__(self, batch_id: str, payload: str, headers: Mapping[str, str]) -> bool:
        fails_once, fails_always = self._refusals(batch_id, payload)
        is_first_attempt = batch_id not in self._offered
        self._offered.add(batch_id)
        return not (fails_always or (fails_once and is_first_attempt))

    def _refusals(self, batch_id: str, payload: str) -> tuple[bool, bool]:
        cycle_index = int(batch_id.split("/")[1]) % 7
        return cycle_index == 0, cycle_index == 3


class PickySender(FlakySender):
    """Simulates failures without sending anything. A batch containing the Champions segment fails
    once, and a batch containing a null segment fails on every attempt."""

    def _refusals(self, batch_id: str, payload: str) -> tuple[bool, bool]:
        updates = (update["value"]["attributes"] for update in json.loads(payload))
        segments = {
            segment for attributes in updates for segment in attributes.values()
        }
        return "Champions" in segments, None in segments


def require_no_output_path(output_path: str | None) -> None:
    """Reject an output path when a job defaults to a dry run, as its receipts would look real."""
    if output_path is not None:
        raise ValueError(
            "name a sender when giving an output folder; DryRunSender sends nothing"
        )
