"""Read a delivery: the CSV files that make up one extract, each with its own header."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    min_by,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from portal_uptake.functions.csv_text import count_fields, unescape_field, parse_record
from portal_uptake.functions.dates import DATE_FORMATS, fitting_format, parse_date_as
from portal_uptake.functions.text import NULL_MARKERS, marker_to_null
from portal_uptake.operators.joins import Lookup
from portal_uptake.session import get_broadcast_threshold, create_local_dataframe
from portal_uptake.sources.csv_records import CsvFile, CsvFiles, CsvRecords
from portal_uptake.sources.layouts import Layout, MissingColumnError

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

# Number of leading records to search for a file's first date before falling back to a full scan.
HEAD_RECORDS = 100

# source_order stores the record number in its low 40 bits, allowing about 8 million files of a trillion records each.
_RECORDS_PER_FILE = 1 << 40
_BYTES_PER_FILE_ROW = 128


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field, making its record boundaries ambiguous."""


@dataclass(frozen=True)
class DeliveredFile(CsvFile):
    """A CSV file with its ``header``, field ``positions`` and missing required fields (``lacking``)."""

    header: list[str]
    positions: dict[str, int]
    lacking: str | None


@dataclass(frozen=True)
class DeliveryTotals:
    """Summary counts for a delivery. ``records`` excludes files rejected for missing columns or unclosed quotes."""

    files: int
    files_set_aside: int
    files_with_broken_quoting: int
    records: int
    supplied_fields: list[str]


class Delivery:
    """The CSV files of one extract. Delivery order is the natural sort order of the file names.

    Opening a delivery reads only the start of each file. Records are loaded lazily from the ``accepted`` files,
    which are those with all required columns.
    """

    def __init__(self, csv: CsvFiles, layout: Layout) -> None:
        def parse_header(file: CsvFile) -> DeliveredFile:
            header = next(iter(csv.first_records(file, 1)), [])
            positions = {
                f.name: index
                for f in layout.fields
                if (index := f.position_in(header)) is not None
            }
            missing = ",".join(
                f.name for f in layout.fields if f.required and f.name not in positions
            )
            return DeliveredFile(
                file.file_no, file.name, file.pieces, header, positions, missing or None
            )

        self.spark = csv.spark
        self.layout = layout
        self._csv = csv
        self.files = _map_files_concurrently(parse_header, csv.files)
        self.accepted = [file for file in self.files if not file.lacking]

    @classmethod
    def open(cls, spark: SparkSession, path: str, layout: Layout) -> Delivery:
        """Open the files at ``path`` and match their headers to ``layout``."""
        return cls(CsvFiles(spark, path), layout)

    @cached_property
    def content(self) -> CsvRecords:
        return self._csv.read(skipped=[file for file in self.files if file.lacking])

    @property
    def supplied_fields(self) -> list[str]:
        return [
            name
            for name in self.layout.field_names
            if any(name in file.positions for file in self.accepted)
        ]

    @property
    def totals(self) -> DeliveryTotals:
        num_unclosed = len(self.content.unclosed)
        num_records = sum(self.content.counts.values())
        return DeliveryTotals(
            len(self.files),
            len(self._set_aside()),
            num_unclosed,
            num_records,
            self.supplied_fields,
        )

    def rows(self) -> DataFrame:
        """Return the records of all non-rejected files as untrimmed strings, using the layout's field names.

        Null markers and missing columns or fields become null. Each row also includes ``file_no``, ``record_no``,
        ``source_order`` and its file's ``positions``.
        """
        names = self.layout.field_names
        positions = {
            file.file_no: tuple(map(file.positions.get, names))
            for file in self.accepted
        }
        positions_type = f"struct<{', '.join(f'{name} int' for name in names)}>"
        max_columns = max((len(file.header) for file in self.accepted), default=1)
        fields = parse_record(
            col("text"), ", ".join(f"_{index} string" for index in range(max_columns))
        )

        def build_field_expr(name: str) -> str:
            indices = sorted(
                {
                    file.positions[name]
                    for file in self.accepted
                    if name in file.positions
                }
            )
            cases = " ".join(f"WHEN {index} THEN fields._{index}" for index in indices)
            return (
                f"CASE positions.{name} {cases} END AS {name}"
                if indices
                else f"string(NULL) AS {name}"
            )

        source_order = f"file_no * {_RECORDS_PER_FILE} + record_no AS source_order"
        return (
            self.with_file_values(
                self.content.records, f"positions {positions_type}", positions
            )
            .withColumn("fields", fields)
            .selectExpr(
                "file_no",
                "record_no",
                source_order,
                "positions",
                *map(build_field_expr, names),
            )
            .withColumns({name: unescape_field(col(name)) for name in names})
            # A single-row generator blocks predicate pushdown, which would rerun the parser for every filter.
            .select(inline(array(struct("*"))))
            .withColumns({name: marker_to_null(col(name)) for name in names})
        )

    def with_file_values(
        self, df: DataFrame, column_ddl: str, values: Mapping[int, object]
    ) -> DataFrame:
        """Join per-file ``values`` to ``df`` on ``file_no``. ``column_ddl`` declares the column as ``name type``."""
        lookup_df = create_local_dataframe(
            self.spark, values.items(), f"file_no long, {column_ddl}"
        )
        if len(values) * _BYTES_PER_FILE_ROW <= get_broadcast_threshold(self.spark):
            return Lookup(lookup_df, is_small=True).join_to(df, ["file_no"], "left")
        row_counts_df = create_local_dataframe(
            self.spark, self.content.counts.items(), "file_no long, rows long"
        )
        return Lookup(lookup_df, is_small=False).join_to(
            df, ["file_no"], "left", row_counts_df
        )

    def first_values(self, field: str) -> dict[int, str]:
        """Return the first non-null value of ``field`` in each file, keyed by ``file_no``.

        A file is fully scanned only if its leading records contain no value.
        """

        def search_head(file: DeliveredFile) -> tuple[str | None, bool]:
            records = self._csv.first_records(file, 1 + HEAD_RECORDS)[1:]
            index = file.positions[field]
            values = [
                record[index]
                for record in records
                if index < len(record) and record[index] not in NULL_MARKERS
            ]
            return (
                next(iter(values), None),
                len(records) < self.content.counts[file.file_no],
            )

        files = [
            file
            for file in self.accepted
            if field in file.positions and self.content.counts.get(file.file_no)
        ]
        head_results = dict(
            zip(
                (file.file_no for file in files),
                _map_files_concurrently(search_head, files),
            )
        )
        value_by_file = {
            file_no: value for file_no, (value, _) in head_results.items() if value
        }
        if files_to_scan := [
            file_no
            for file_no, (value, has_more) in head_results.items()
            if has_more and not value
        ]:
            non_null_df = self.rows().filter(
                col("file_no").isin(files_to_scan) & col(field).isNotNull()
            )
            value_by_file |= dict(
                non_null_df.groupBy("file_no").agg(min_by(field, "record_no")).collect()
            )
        return value_by_file

    def header_matches(self) -> DataFrame:
        """Return one row per file and field with the matched header, its position and whether the file is accepted."""
        rows = []
        for file in self.files:
            for field in self.layout.fields:
                index = file.positions.get(field.name)
                match = (
                    (None, None) if index is None else (file.header[index], index + 1)
                )
                rows.append(
                    (
                        self.layout.name,
                        file.name,
                        field.name,
                        *match,
                        field.required,
                        not file.lacking,
                    )
                )
        columns = "field string, header string, column_no int, required boolean, file_accepted boolean"
        return create_local_dataframe(
            self.spark, rows, f"extract_name string, file string, {columns}"
        )

    def audit(self) -> DataFrame:
        """Report column and record counts, ragged records and missing required columns per file, accepted or not."""
        content = self.content if self.accepted == self.files else self._csv.read()
        file_metadata_df = create_local_dataframe(
            self.spark,
            [
                (f.file_no, f.name, len(f.header), len(f.positions), f.lacking)
                for f in self.files
            ],
            "file_no long, file string, header_columns int, matched_columns int, lacking string",
        )
        width_counts_df = content.records.groupBy(
            "file_no", count_fields(col("text")).alias("width")
        ).count()
        return (
            file_metadata_df.join(width_counts_df, "file_no", "left")
            .groupBy(*file_metadata_df.columns)
            .agg(
                zeroifnull(F.sum("count")).alias("records"),
                expr("sum(if(width < header_columns, count, 0))").alias(
                    "short_records"
                ),
                expr("sum(if(width > header_columns, count, 0))").alias("long_records"),
            )
            .select(
                lit(self.layout.name).alias("extract_name"),
                *(
                    "file",
                    "header_columns",
                    "matched_columns",
                    "records",
                    "short_records",
                    "long_records",
                    "lacking",
                ),
                col("lacking").isNull().alias("accepted"),
                col("file_no").isin(content.unclosed).alias("broken_quoting"),
            )
        )

    def problems(self) -> DataFrame:
        """Return the files rejected for missing columns (``lacking``) or unclosed quotes (``broken_quoting``)."""
        rows = [
            (self.layout.name, file.name, file.lacking, not file.lacking)
            for file in self._set_aside()
        ]
        return create_local_dataframe(
            self.spark,
            rows,
            "extract_name string, file string, lacking string, broken_quoting boolean",
        )

    def log_problems(self) -> None:
        for file in self._set_aside():
            reason = (
                f"no column for {file.lacking}"
                if file.lacking
                else "it ends inside quotes"
            )
            log.warning("Set aside %s: %s", file.name, reason)

    def require_all_accepted(self) -> None:
        """Raise if there are no files or any file is missing a required column. Does not read any records."""
        if not self.files:
            raise FileNotFoundError(f"The {self.layout.name} extract has no files.")
        for file in self.files:
            if file.lacking:
                raise MissingColumnError(
                    f"{file.name} has no column for {file.lacking}."
                )

    def require_all_readable(self) -> None:
        """Raise unless every file is accepted and has no unclosed quote."""
        self.require_all_accepted()
        _require_closed_quotes(self.files, self.content)

    def _set_aside(self) -> list[DeliveredFile]:
        return [
            file
            for file in self.files
            if file.lacking or file.file_no in self.content.unclosed
        ]


def read_with_schema(csv: CsvFiles, schema: str) -> DataFrame:
    """Read CSV files using ``schema``. Each header must match the schema's column names, ignoring case."""
    names = StructType.fromDDL(schema).names
    for file, head in zip(
        csv.files,
        _map_files_concurrently(lambda file: csv.first_records(file, 1), csv.files),
    ):
        if head and [header.lower() for header in head[0]] != [
            name.lower() for name in names
        ]:
            raise MissingColumnError(
                f"The header of {file.name} is not {','.join(names)}."
            )
    content = csv.read()
    _require_closed_quotes(csv.files, content)
    df = content.records.select(inline(array(parse_record(col("text"), schema))))
    return df.withColumns(
        {
            name: unescape_field(df[name])
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def read_delivery_encounters(delivery: Delivery) -> DataFrame:
    """Read a delivery's encounters, flagging a row as ``counted`` if it has a key or its file has no key column."""
    is_counted = (
        col("encounter_key").isNotNull() | col("positions.encounter_key").isNull()
    )
    return delivery.rows().withColumn("counted", is_counted).drop("positions")


def detect_date_format_per_file(delivery: Delivery) -> dict[int, str | None]:
    """Map each ``file_no`` that has a date to the format of its first date, or None if no format matches."""
    dates_df = create_local_dataframe(
        delivery.spark,
        delivery.first_values("enc_date").items(),
        "file_no long, text string",
    )
    return dict(dates_df.select("file_no", fitting_format(col("text"))).collect())


def detect_extract_date_formats(delivery: Delivery) -> tuple[str, ...]:
    """Detect the date format of the whole extract from its first date, falling back to all supported formats."""
    _, first_format = min(
        detect_date_format_per_file(delivery).items(), default=(None, None)
    )
    return (first_format,) if first_format else DATE_FORMATS


def parse_encounter_dates_per_file(
    delivery: Delivery, formats: Mapping[int, str | None] | None = None
) -> DataFrame:
    """Read a delivery's encounters, parsing dates with each file's format. ``date_text`` keeps the raw string."""
    formats = detect_date_format_per_file(delivery) if formats is None else formats
    encounters_df = delivery.with_file_values(
        read_delivery_encounters(delivery), "date_format string", formats
    )
    raw_date = col("enc_date")
    parsed_df = encounters_df.withColumns(
        {"date_text": raw_date, "enc_date": parse_date_as(raw_date, col("date_format"))}
    )
    return parsed_df.drop("date_format")


def _map_files_concurrently(
    read_file: Callable[[Item], Result], files: Sequence[Item]
) -> list[Result]:
    """Apply ``read_file`` to each file in a thread pool, since opening files is I/O-bound."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(read_file, files))


def _require_closed_quotes(files: Sequence[CsvFile], content: CsvRecords) -> None:
    for file in files:
        if file.file_no in content.unclosed:
            raise UnclosedQuoteError(f"{file.name} ends inside quotes.")
