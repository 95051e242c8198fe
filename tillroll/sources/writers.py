"""Export results as plain files for tools other than Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType

EXPORT_FORMATS = ("parquet", "csv", "json")

# Use RFC 4180 quoting, which spreadsheets expect, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_table(df: DataFrame, path: str, export_format: str = "parquet") -> None:
    """Write a DataFrame to a new directory, failing if it exists. For CSV, array columns are serialised as JSON."""
    if export_format not in EXPORT_FORMATS:
        raise ValueError(
            f"Export format must be one of {EXPORT_FORMATS}, not {export_format!r}"
        )
    if export_format == "csv":
        array_columns = [
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        ]
        df.withColumns({name: to_json(name) for name in array_columns}).write.csv(
            path, **_CSV_OPTIONS
        )
    else:
        df.write.save(path, export_format)
