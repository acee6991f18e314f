"""Export results for downstream tools."""

from pyspark.sql import DataFrame

from spendloom.sources.catalog import save_table
from spendloom.sources.extracts import TIMESTAMP_NTZ_FORMAT, write_extract
from spendloom.sources.workspace import materialize


def export(df: DataFrame, location: str, replace: bool = False) -> None:
    """Write ``df`` to ``table:DB.NAME``, ``csv:PATH``, ``orc:PATH``, ``json:PATH`` or a plain Parquet path.

    A target path must not exist. An existing table requires ``replace``, and is left unchanged if the export fails.
    """
    scheme, _, target = location.partition(":")
    match scheme:
        case "table":
            save_table(materialize(df), target, replace)
        case "csv":
            write_extract(df, target)
        case "orc":
            df.write.orc(target)
        case "json":
            df.write.options(
                ignoreNullFields=False, timestampNTZFormat=TIMESTAMP_NTZ_FORMAT
            ).json(target)
        case _:
            df.write.parquet(location)
