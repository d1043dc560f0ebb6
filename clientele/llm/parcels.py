"""Shuffle messages that batch many values into one row as compressed NumPy and Arrow arrays.

Each shuffled row costs tens of bytes, which is too much for one row per word pair. A message holds
all the data that one part of a job sends to another, and Spark groups messages by ``to``.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

MESSAGE_SCHEMA = "to long, sender long, topic string, content binary"
_ARROW_SCHEMA = pa.schema(
    {
        "to": pa.int64(),
        "sender": pa.int64(),
        "topic": pa.string(),
        "content": pa.binary(),
    }
)

Message = tuple[int, int, str, bytes]


def encode_message(to: int, sender: int, topic: str, **values) -> Message:
    """Serialize NumPy arrays (no negative integers), Arrow word arrays and plain values."""
    content = pickle.dumps(
        {name: _serialize_value(value) for name, value in values.items()}
    )
    return int(to), int(sender), topic, zstandard.compress(content, 1)


def decode_payload(content: bytes) -> dict:
    """Deserialize a payload. Integer arrays are returned in the narrowest unsigned dtype."""
    serialized = pickle.loads(zstandard.decompress(content))
    return {name: _deserialize_value(*value) for name, value in serialized.items()}


def messages_to_table(messages: Iterable[Message]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_ARROW_SCHEMA.names, row)) for row in messages], _ARROW_SCHEMA
    )


def group_by_topic(*tables: pa.Table) -> dict[str, dict[int, bytes]]:
    """Group payloads by topic and sender, sorting each table by sender for determinism."""
    inbox: dict[str, dict[int, bytes]] = defaultdict(dict)
    for table in tables:
        for row in sorted(table.to_pylist(), key=lambda row: row["sender"]):
            inbox[row["topic"]][row["sender"]] = row["content"]
    return inbox


def _serialize_value(value) -> tuple:
    if isinstance(value, pa.Array):
        list_array = pa.ListArray.from_arrays([0, len(value)], value)
        return (
            "words",
            len(value),
            pc.binary_join(list_array, "\n")[0].as_buffer().to_pybytes(),
        )
    if isinstance(value, np.ndarray):
        if value.dtype.kind in "iu":
            value = value.astype(np.min_scalar_type(value.max(initial=0)))
        # Byte planes (all first bytes, then all second bytes, etc.) compress much better.
        byte_planes = value.ravel().view(np.uint8).reshape(-1, value.itemsize).T
        return value.dtype.str, value.shape, byte_planes.tobytes()
    return "plain", None, value


def _deserialize_value(kind: str, shape, data):
    if kind == "plain":
        return data
    if kind == "words":
        return (
            pc.split_pattern(pa.array([data]), b"\n")
            .flatten()
            .view(pa.string())[:shape]
        )
    itemsize = np.dtype(kind).itemsize
    byte_planes = np.frombuffer(data, np.uint8).reshape(itemsize, len(data) // itemsize)
    return np.stack(byte_planes, axis=1).view(kind).reshape(shape)
