"""Build and parse JSON profile updates for the marketing platform."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientele.config import PROFILE_UPDATE_FORMAT, MessageFormat

# Nested objects come last, so a message ends at the first run of closing braces outside a string.
_MESSAGE_PATTERN = r'\{(?:[^"}]++|"(?:[^"\\]++|\\.)*+")*+\}++'
_MESSAGE_SCHEMA = "identifier string, value struct<attributes: map<string, string>>"


def build_profile_message(
    member_id: Column,
    segment: Column,
    message_format: MessageFormat = PROFILE_UPDATE_FORMAT,
) -> Column:
    """Serialize a member's new segment as a JSON object. A missing segment is written as null."""
    attributes = F.struct(segment.alias(message_format.attribute)).alias("attributes")
    fields = [
        member_id.alias("identifier"),
        F.lit(message_format.key).alias("key"),
        F.struct(member_id.alias("userId"), attributes).alias("value"),
    ]
    if message_format.vendor_code is not None:
        fields.insert(0, F.lit(message_format.vendor_code).alias("vendorCode"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def collect_json_array(message_col: str, order: str) -> Column:
    """Aggregate a batch's JSON strings into a JSON array, sorted by the ``order`` column."""
    sorted_messages = F.sort_array(F.collect_list(F.struct(order, message_col)))[
        message_col
    ]
    return F.concat(F.lit("["), F.array_join(sorted_messages, ","), F.lit("]"))


def split_messages(payload_col: str) -> Column:
    """Split a ``collect_json_array`` payload into messages, preserving their exact text."""
    return F.regexp_extract_all(payload_col, F.lit(_MESSAGE_PATTERN), 0)


def parse_message(message_col: str) -> dict[str, Column]:
    """Extract ``member_id`` and ``new_rfm`` from a profile message in any ``MessageFormat``."""
    parsed = F.from_json(message_col, _MESSAGE_SCHEMA)
    segment = F.get(F.map_values(parsed["value"]["attributes"]), 0)
    return {"member_id": parsed["identifier"], "new_rfm": segment}
