"""Read and write the study's CSV outputs: UTF-8, a header row, quotes escaped by doubling, nulls as empty fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
)

from portal_uptake.sources import files

# Spark would otherwise escape with backslashes, trim values and rewrite line breaks inside quotes.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches everything a completed or interrupted write leaves in the output directory.
_OUTPUT_FILE_GLOB = "{part-*.csv,_*,.*}"


def write_table(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers in parallel, overwriting any previous output at ``path``.

    Raise ``FileExistsError`` if the directory contains anything else, so a mistyped path cannot cause data loss.
    """
    if not files.all_names_match(df.sparkSession, path, _OUTPUT_FILE_GLOB):
        raise FileExistsError(
            f"{path} is not an earlier output, so it is not replaced."
        )
    formatted = df.select(
        *(_format_for_csv(field).alias(field.name) for field in df.schema)
    )
    formatted.write.mode("overwrite").options(**CSV_DIALECT, emptyValue="").csv(path)


def write_sorted_file(
    summary: DataFrame, path: str, order_by: Sequence[str | Column]
) -> None:
    """Write an already aggregated table as a directory with exactly one sorted CSV file."""
    write_table(summary.repartition(1).sortWithinPartitions(*order_by), path)


def read_csv_output(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV output, with all columns as strings if no schema is given. Only empty fields become null.

    Each part file is read by a single task, as it was written. A mismatched header or truncated record is an error.
    """
    reader = spark.read.options(
        **CSV_DIALECT, multiLine="true", enforceSchema="false", mode="FAILFAST"
    )
    return reader.csv(path, schema=schema)


def _format_for_csv(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return column.cast("string")
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return to_json(column)
    return column
