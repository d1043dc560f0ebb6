"""File formats that round-trip losslessly, including zeros, nulls, blanks, quotes and newlines."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with fixed options. Reads always require an explicit schema."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write to a new folder; fails if the folder exists."""
        writer = df.write.format(self.name).options(**self.write_options)
        writer.save(path, partitionBy=list(partition_by) or None)

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: StructType,
        **options: str
    ) -> DataFrame:
        return spark.read.load(paths, self.name, schema, **self.read_options, **options)


_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With a nullValue that never occurs in the data, an unquoted empty field is read as null and a
# quoted one as an empty string.
_SENTINEL_TEXT = "\uffff\ufffe"

PARQUET = FileFormat("parquet")
CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable, so cap the number of records per file.
    {**_CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": "2000000"},
    {
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": _SENTINEL_TEXT,
    },
)
JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"}, {"mode": "FAILFAST"})
