"""Lossless reading and writing of CSV extracts.

The dialect is RFC 4180 in UTF-8 with a header. An empty field is null and ``""`` is the empty string. Values may
contain line breaks, so Spark reads each file in a single task; split large extracts into multiple files.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_FILE = 1_000_000

# Spark's default format only has millisecond precision.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV files to a new folder."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat=TIMESTAMP_NTZ_FORMAT,
        maxRecordsPerFile=rows_per_file,
    ).csv(path)


def read_extract(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read CSV extracts with ``schema``, or as string columns if it is omitted.

    A header that does not match the schema, a record with the wrong number of fields, or a value that cannot be parsed
    as its type fails the job when the DataFrame is evaluated.
    """
    # Spark replaces empty fields with nullValue before checking for nulls. A sentinel that cannot occur in the data
    # distinguishes them from empty strings.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path, schema=schema)
