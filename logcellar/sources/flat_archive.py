"""Flat archives: append-only folders of headerless `offset,value` CSV files.

The form is the one that Spark's CSV defaults give, so existing readers keep working. It stores no
topic or partition, strips blanks from both ends of a value, and reads an empty value back as null.
`PartitionedArchive` has none of these losses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logcellar.frames import create_local_df
from logcellar.functions.text import MAX_SAFE_DIGITS, parse_digits, trim_whitespace
from logcellar.sources.flat_format import extract_field
from logcellar.sources.flat_reader import read_records
from logcellar.sources.listing import get_topic_column
from logcellar.sources.staging import StagedAppend, recover_committed_appends
from logcellar.storage import Folder

MAX_ROWS_PER_FILE = 1_000_000
"""Limits file size, since a CSV file with multiline values cannot be split across tasks."""

BIGINT_DIGITS = 19
"""Number of digits in the largest offset a job can write, one more than the format allows."""


class FlatArchive:
    """A folder of flat files whose row count is its job's resume offset."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def append(self, df: DataFrame) -> int:
        """Write each row's `offset` and string `value` to new files and return the row count.

        Does not shuffle or modify existing files. Empty input does not create the folder.
        """
        if df.isEmpty():
            return 0
        metrics = Observation()
        StagedAppend(
            self.folder, _writer(df.observe(metrics, F.count("*").alias("n")))
        ).commit()
        return metrics.get["n"]

    def read(self, max_digits: int = MAX_SAFE_DIGITS) -> DataFrame:
        """Return each record's `offset` and `value`. The offset is null unless it is all digits."""
        offset = parse_digits(col("raw_offset"), max_digits)
        return self.read_text().select(offset.alias("offset"), "value")

    def read_text(self) -> DataFrame:
        """Return each record's first two fields as strings: `raw_offset` and `value`."""
        line = col("line")
        return self.lines().select(
            extract_field(line, 1).alias("raw_offset"),
            extract_field(line, 2).alias("value"),
        )

    def lines(self) -> DataFrame:
        """Return the raw text of each record as `line`."""
        if not self.folder.exists():
            return create_local_df(self.spark, [], "line STRING")
        return read_records(self.folder)

    def count(self) -> int:
        """Count all records, including malformed records and duplicates."""
        return self.lines().count() if self.folder.exists() else 0

    def resume_offset(self) -> int:
        """Return the offset to resume from: the number of records archived so far.

        Returns 0 only for a missing or empty folder. An unreadable folder raises, since
        restarting from 0 would archive the whole topic a second time.
        """
        recover_committed_appends(self.folder)
        return self.count()


class TopicFolders:
    """One flat archive per topic in `topic=<name>` folders, populated by one partitioned write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def append(self, df: DataFrame) -> None:
        """Append each row to the archive for its `topic`, creating the archive if needed."""
        StagedAppend(self.folder, _writer(df, "topic"), "topic").commit()

    def lines(self) -> DataFrame:
        """Return each record's `topic` and its raw text as `line`."""
        if not self.folder.glob("topic=*"):
            return create_local_df(self.spark, [], "topic STRING, line STRING")
        return read_records(self.folder, "topic STRING").select(
            get_topic_column(), "line"
        )


def _writer(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    # Trim here because the CSV writer only trims after deciding whether to quote a value.
    output_df = df.select(
        *partition_columns, "offset", trim_whitespace(col("value")).alias("value")
    )
    return output_df.write.format("csv").options(
        lineSep="\n", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
