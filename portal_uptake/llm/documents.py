"""Shared operator helpers for reading documents and processing them in Python in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portal_uptake.operators.joins import join_lookup

BLOCK_BYTES = 4 * 1024 * 1024

Columns = Mapping[str, Any]


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long, ``text`` cleaned by ``sanitize_text``, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
        *extra_cols,
    )


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose text sorts first.

    Ties are broken by a hash of the whole row, so the result does not depend on row order.
    The duplicate check reads only the ids, so texts are not shuffled when the ids are already unique.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    if (
        valid_docs.groupBy("doc_id")
        .agg(count("*").alias("rows"))
        .where("rows > 1")
        .isEmpty()
    ):
        return valid_docs
    id_window = Window.partitionBy("row.doc_id").orderBy(
        "row.text", xxhash64(col("row").cast("string"))
    )
    ranked = valid_docs.select(struct("*").alias("row")).withColumn(
        "place", row_number().over(id_window)
    )
    return ranked.where("place = 1").select("row.*")


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_ids`` on ``doc_id``, preserving all columns."""
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )
    return join_lookup(
        rows, excluded_ids.select("doc_id").distinct(), ["doc_id"], "left_anti"
    ).select("row.*")


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct column, replacing ``text`` and recomputing ``n_chars`` if present."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", length("text").cast("long"))
    return df.select("row", text.alias("text")).select(row.alias("row")).select("row.*")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to lists or arrays."""
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_blocks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of whole rows, each holding about ``block_bytes`` of ``text``."""
    return map_batches(
        texts,
        lambda batches: map(func, split_batches(batches, "text", block_bytes)),
        schema,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly so that no block exceeds ``block_bytes`` of ``column`` data by more than one row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        n_blocks = -(-end_offsets[-1] // block_bytes)
        boundaries = np.searchsorted(
            end_offsets,
            np.arange(n_blocks + 1) * end_offsets[-1] // n_blocks,
            side="right",
        )
        for start, end in pairwise(np.unique(boundaries)):
            yield batch.slice(start, end - start)


def rows_to_columns(rows: Sequence[Sequence[Any]], *names: str) -> Columns:
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts a column mapping to an Arrow batch with the given Spark DDL schema."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in fields], fields
    )
