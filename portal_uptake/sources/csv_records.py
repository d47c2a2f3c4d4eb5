"""Read and number CSV records in parallel, with support for multiline quoted fields.

Spark's CSV source either breaks multiline records or, with ``multiLine``, reads each file in a single task. It also
does not expose a record's position in its file, which is needed to deduplicate patients. The files are therefore read
as ordinary text splits, in two passes:

1. Summarize each split for both possible initial states, inside and outside quotes. A cumulative window over each
   file's splits then resolves the actual state and the number of preceding records.
2. Emit the numbered records contained in each split. The few that span a split boundary are reassembled from
   fragments saved in the first pass, and are the only records shuffled.

A file that ends inside quotes yields no records, because the unbalanced quote cannot be identified.

Lines must stay in scan order, so every table joined to them is broadcast. These tables have at most one small row per
split, which is less than the metadata Spark already holds to plan the scan.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass
from itertools import islice
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    last,
    left,
    length,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portal_uptake.session import create_local_dataframe, materialize
from portal_uptake.sources.csv_boundaries import (
    SPLIT_COLUMNS,
    SplitScanner,
    group_by_split,
)
from portal_uptake.sources.files import glob_exists, read_lines

# Maximum size of a record fragment the first pass saves at a split boundary. Larger ones are re-read if needed.
_MAX_EDGE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class CsvFile:
    """A logical file named by URI. ``pieces`` lists the file itself or the numbered parts in a ``*.parts`` directory."""

    file_no: int
    name: str
    pieces: tuple[str, ...]


@dataclass(frozen=True)
class CsvRecords:
    """The result of reading CSV files.

    ``records`` holds ``file_no``, a 1-based ``record_no`` and ``text`` for every non-header record. ``counts`` maps
    file numbers to record counts, and ``unclosed`` holds the numbers of files that end inside quotes.
    """

    records: DataFrame
    counts: dict[int, int]
    unclosed: set[int]


class CsvFiles:
    """Reader for CSV files given as file, glob or directory paths. Files are numbered from 1 in natural sort order."""

    def __init__(self, spark: SparkSession, *paths: str) -> None:
        for path in paths:
            if not glob_exists(spark, path):
                raise FileNotFoundError(f"There is nothing to read at {path}.")
        self.spark = spark
        self._text = _with_fixed_splits(spark).read.text(
            list(map(str, paths)), lineSep="\n", recursiveFileLookup=True
        )
        pieces_by_file = defaultdict(list)
        for path in sorted(self._text.inputFiles(), key=_natural_sort_key):
            piece = re.sub(r"\A(\w+):///", r"\1:/", path)
            pieces_by_file[re.sub(r"\.parts/[^/]+\Z", "", piece)].append(piece)
        self.files = [
            CsvFile(i, name, tuple(pieces))
            for i, (name, pieces) in enumerate(pieces_by_file.items(), start=1)
        ]

    def first_records(self, file: CsvFile, limit: int) -> list[list[str]]:
        """Read up to ``limit`` records, including the header, without running a Spark job.

        Reading stops early at an oversized or malformed field.
        """

        def iter_lines() -> Iterator[str]:
            for piece in file.pieces:
                yield from read_lines(self.spark, unquote(piece), _MAX_EDGE_BYTES)

        records = []
        with closing(iter_lines()) as lines, suppress(csv.Error, OverflowError):
            records.extend(islice(filter(None, csv.reader(lines)), limit))
        return records

    def read(self, skipped: Collection[CsvFile] = ()) -> CsvRecords:
        """Resolve record boundaries eagerly and return the records lazily. Files in ``skipped`` are never opened."""
        lines = self._lines(skipped)
        splits = _resolve_quote_states(_summarize_splits(lines, _MAX_EDGE_BYTES))
        needs_rescan = col("reading.head").isNull() | col("reading.tail").isNull()
        by_file = splits.groupBy("file_no", "unclosed")
        file_stats = by_file.agg(
            F.sum("reading.records").alias("records"),
            bool_or(needs_rescan).alias("gaps"),
        ).collect()
        valid_files = [file for file in file_stats if not file.unclosed]

        splits = splits.where(~col("unclosed"))
        if any(file.gaps for file in valid_files):
            rescanned = _summarize_splits(
                lines.join(
                    broadcast(splits.where(needs_rescan).select(SPLIT_COLUMNS)),
                    SPLIT_COLUMNS,
                ),
                float("inf"),
            )
            splits = _resolve_quote_states(
                splits.where(~needs_rescan)
                .select(*rescanned.columns)
                .unionByName(rescanned)
            )
        start_states = broadcast(
            splits.select(*SPLIT_COLUMNS, "starts_inside", "records_before")
        )

        unclosed = {file.file_no for file in file_stats if file.unclosed}
        lines_with_state = lines.where(~col("file_no").isin(unclosed)).join(
            start_states, SPLIT_COLUMNS, "left"
        )
        records = (
            _records_within_splits(lines_with_state)
            .unionByName(_records_across_splits(splits))
            .where("record_no > 0")
        )
        text = col("text").cast("string")
        without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
            text
        )
        counts = {file.file_no: max(file.records - 1, 0) for file in valid_files}
        return CsvRecords(records.withColumn("text", without_cr), counts, unclosed)

    def _lines(self, skipped: Collection[CsvFile]) -> DataFrame:
        rows = [
            (piece, file.file_no, piece_no)
            for file in self.files
            for piece_no, piece in enumerate(file.pieces)
        ]
        pieces = create_local_dataframe(
            self.spark, rows, "path string, file_no long, piece_no int"
        )
        is_included = ~col("_metadata.file_path").isin(
            [piece for file in skipped for piece in file.pieces]
        )
        lines = self._text.where(is_included).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS offset",
            "_metadata.file_block_length AS length",
            "binary(value) AS line",
        )
        file_no = coalesce(
            "file_no", raise_error(concat("path", lit(" was read but not listed.")))
        )
        # Keep the caller's DataFrame on the left of the join so that the result is bound to the caller's session.
        return (
            broadcast(pieces)
            .join(lines, "path", "right")
            .withColumn("file_no", file_no)
            .select(*SPLIT_COLUMNS, "line")
        )


def _natural_sort_key(name: str) -> tuple[Sequence[str], str]:
    """Return a natural sort key that orders ``site9`` before ``site10``."""
    return re.sub(r"\d+", lambda match: match[0].zfill(20), unquote(name)), name


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with deterministic file splits. By default, split boundaries depend on the active executors."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    conf_key = "spark.sql.files.minPartitionNum"
    cloned_session.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    return cloned_session


def _summarize_splits(lines: DataFrame, max_edge_bytes: float) -> DataFrame:
    """Return one row per split, with scan results for both initial quote states: ``if_outside`` and ``if_inside``."""
    scan_type = "struct<ends_inside boolean, records long, head binary, tail binary>"
    schema = f"file_no long, piece_no int, offset long, length long, if_outside {scan_type}, if_inside {scan_type}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, line_batches in group_by_split(batches):
            outside_scanner = SplitScanner(False, max_edge_bytes)
            inside_scanner = SplitScanner(True, max_edge_bytes)
            for line_batch in line_batches:
                outside_scanner.feed(line_batch)
                inside_scanner.feed(line_batch)
            row = split | {
                "if_outside": vars(outside_scanner),
                "if_inside": vars(inside_scanner),
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return lines.mapInArrow(summarize_partition, schema)


def _resolve_quote_states(summaries: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state, matching scan result (``reading``) and record offset in its file."""
    file_window = Window.partitionBy("file_no").orderBy("piece_no", "offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Like a line, a split preserves, toggles or overwrites the quote state.
    from_outside, from_inside, toggle_parity = map(
        col, ("if_outside.ends_inside", "if_inside.ends_inside", "flipped")
    )
    base_state = last(
        when(from_outside == from_inside, from_outside != toggle_parity),
        ignorenulls=True,
    ).over(preceding_window)
    return materialize(
        summaries.withColumn(
            "flipped",
            count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1,
        )
        .withColumn("starts_inside", coalesce(base_state, lit(False)) != toggle_parity)
        .withColumn("reading", expr("if(starts_inside, if_inside, if_outside)"))
        .withColumn(
            "records_before",
            zeroifnull(F.sum("reading.records").over(preceding_window)),
        )
        .withColumn("unclosed", last("reading.ends_inside").over(unbounded_window))
    )


def _records_within_splits(lines: DataFrame) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, line_batches in group_by_split(batches):
            if split["starts_inside"] is None:
                raise OSError("The CSV files changed while they were being read.")
            scanner = SplitScanner(split["starts_inside"])
            for record_texts in map(scanner.feed, line_batches):
                record_nos = split["records_before"] + np.arange(
                    scanner.records - len(record_texts), scanner.records
                )
                file_nos = np.full(len(record_texts), split["file_no"])
                yield pa.record_batch(
                    {"file_no": file_nos, "record_no": record_nos, "text": record_texts}
                )

    return lines.mapInArrow(read_partition, "file_no long, record_no long, text binary")


def _records_across_splits(splits: DataFrame) -> DataFrame:
    """Reassemble records that span splits from their tail and head fragments. Each group holds exactly one record."""
    fragments = splits.selectExpr(
        *SPLIT_COLUMNS,
        "stack(2, records_before, reading.head, records_before + reading.records, reading.tail) AS (no, edge)",
    )
    sorted_fragments = sort_array(
        collect_list(
            struct("piece_no", "offset", col("edge").cast("string").alias("edge"))
        )
    )
    return (
        fragments.where(length("edge") > 0)
        .groupBy("file_no", col("no").alias("record_no"))
        .agg(array_join(sorted_fragments["edge"], "").cast("binary").alias("text"))
    )
