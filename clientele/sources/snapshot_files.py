"""Validate and parse archived CSV snapshot exports, accepting or rejecting each file as a whole.

Spark's CSV reader silently repairs malformed quoting and validates records individually. Archives
need file-level validation, so files are validated and split with regular expressions in the JVM.
All quantifiers are possessive, which keeps matching time linear in the file size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.schemas import SNAPSHOT_SCHEMA

LARGE_FILE_BYTES = 4_000_000
_RECORDS_PER_CHUNK = 10_000

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_ANY_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_FULL_RECORD = ",".join([_FIELD] * len(SNAPSHOT_SCHEMA))
_LINE_BREAKS = r"(?:\r?\n)*+"
_RECORD_END = rf"(?=\r?\n|\z){_LINE_BREAKS}"
_FILE_START = rf"\A\uFEFF?+{_LINE_BREAKS}"
_HEADER = f"{_FILE_START}{_ANY_RECORD}{_RECORD_END}"

_WELL_QUOTED = rf"{_FILE_START}(?:(?!\z){_ANY_RECORD}{_RECORD_END})*+\z"
_WELL_FORMED = rf"{_HEADER}(?:{_FULL_RECORD}{_RECORD_END})*+\z"
_NEXT_RECORD = rf"\G(?!\z)({_ANY_RECORD}){_RECORD_END}"
_NEXT_CHUNK = rf"\G(?:(?!\z){_ANY_RECORD}{_RECORD_END}){{1,{_RECORDS_PER_CHUNK}}}+"
_NEXT_FIELD = rf"\G({_FIELD}),"


def validate_files(files: DataFrame) -> DataFrame:
    """Validate each file's ``content`` and add a rejection ``reason``, null if valid or empty."""
    content = F.col("content")
    reason = F.when(content.rlike(_WELL_QUOTED), "field_count").otherwise(
        "unclosed_quote"
    )
    decoded = files.withColumn("content", content.cast("string"))
    return decoded.withColumn("reason", F.when(~content.rlike(_WELL_FORMED), reason))


def rejected_files(validated_files: DataFrame) -> DataFrame:
    return validated_files.filter(F.col("reason").isNotNull())


def parse_accepted_records(validated_files: DataFrame) -> DataFrame:
    """Return ``file_name`` and the four string fields of each data record in the accepted files.

    Large files are first split into chunks at record boundaries and repartitioned across tasks.
    ``validated_files`` is read twice, so it should be materialized.
    """
    accepted = validated_files.filter(F.col("reason").isNull())
    body = F.regexp_replace("content", _HEADER, "")
    is_large = F.octet_length("content") > LARGE_FILE_BYTES
    chunk = F.posexplode(F.regexp_extract_all(body, F.lit(_NEXT_CHUNK), 0)).alias(
        "piece_no", "piece"
    )
    chunks = (
        accepted.filter(is_large)
        .select("file_name", chunk)
        .repartition("file_name", "piece_no")
        .drop("piece_no")
        .unionByName(
            accepted.filter(~is_large).select("file_name", body.alias("piece"))
        )
    )
    record = F.explode(F.regexp_extract_all("piece", F.lit(_NEXT_RECORD), 1)).alias(
        "record"
    )
    fields = F.regexp_extract_all(F.concat("record", F.lit(",")), F.lit(_NEXT_FIELD), 1)
    parsed = chunks.select("file_name", record).select(
        "file_name", fields.alias("fields")
    )
    values = [
        unquote(F.col("fields")[i]).alias(name)
        for i, name in enumerate(SNAPSHOT_SCHEMA.names)
    ]
    return parsed.select("file_name", *values)


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )
