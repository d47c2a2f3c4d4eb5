"""Benchmark contamination detection that is robust to substituted numbers, units and names."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from portal_uptake.llm.arrays import hash_columns, hash_windows
from portal_uptake.llm.documents import (
    Columns,
    split_batches,
    map_batches,
    select_texts,
    exclude_ids,
)
from portal_uptake.llm.templates import Template, iter_template_variants
from portal_uptake.operators.joins import Lookup
from portal_uptake.session import store

_WINDOW_SCHEMA = "doc_id long, text_hash long, reading int, place int, window long, slots array<long>, skips boolean"
# Variant ids in ``iter_template_variants`` order, plus one for a literal variant that must match the whole document.
_CASELESS, _NAMED, _LITERAL, _WHOLE = range(4)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in that document.

    Both sides are normalized to templates and joined on the hashes of sliding windows of ``window`` tokens. Windows
    that align an item to the same document offset, within ``window`` tokens, form a match. A match must cover
    ``min_tokens`` tokens (or all tokens of a shorter item) and fill its slots consistently: a name or number repeated
    in the item is repeated in the document, and distinct values stay distinct. ``consistency`` is the fraction of
    slots that satisfy this. The longest match for each pair is reported, with ``matched_tokens``, ``item_tokens`` and
    ``changed_slots``.

    An item shorter than ``window`` is treated as a single window. If one inserted word could leave an item with too few
    intact windows, document windows may skip a token. Windows with fewer than ``window / 2`` non-slot words would match
    any text, so items with such windows are also searched by their literal values. If such an item is a single token
    or has at most ``window`` non-whitespace characters, it must match the whole document to avoid false positives.

    Items without tokens and null or empty documents never match. Rows with duplicate ids, including null, are searched
    independently and reported under that id. Long texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    allow_skips = col("item_tokens").between(window / 2, min_tokens + window - 2) & (
        col("reading") != _WHOLE
    )
    item_windows = _build_item_windows(benchmark, window).withColumn(
        "fragile", allow_skips
    )
    pairs = Lookup.of(item_windows).join_to(
        store(_build_document_windows(docs, item_windows)), ["reading", "window"]
    )

    def align_token(value: Column, index: Column) -> Column:
        positions = (col("item_place") + index).alias("item_place"), (
            col("place") + index
        ).alias("place")
        return struct(
            *positions,
            struct(col("item_slots")[index].alias("item"), value.alias("doc")).alias(
                "fill"
            ),
        )

    # The number of windows per item token in a run is bounded, regardless of document length.
    pair_keys = "doc_id", "text_hash", "item_id", "item_hash", "item_tokens", "reading"
    runs = pairs.filter("fragile OR NOT skips").groupBy(
        *pair_keys, (col("place") - col("item_place")).alias("shift")
    )
    runs = runs.agg(
        array_distinct(flatten(collect_set(transform("slots", align_token)))).alias(
            "tokens"
        )
    )
    # Also score each run on its own, so a nearby run with different slot values cannot invalidate it.
    shift_window = (
        Window.partitionBy(*pair_keys).orderBy("shift").rangeBetween(0, window)
    )
    runs = runs.withColumn(
        "nearby", array_distinct(flatten(collect_list("tokens").over(shift_window)))
    )
    matches = runs.select(
        *pair_keys, explode(array_distinct(array("tokens", "nearby"))).alias("tokens")
    )
    token_counts = (
        size(array_distinct(f"tokens.{field}")) for field in ("item_place", "place")
    )
    matches = matches.withColumn(
        "fills", F.filter("tokens.fill", lambda slot: slot["item"] != 0)
    )
    n_pairs, n_item, n_doc = (
        size(array_distinct(name)) for name in ("fills", "fills.item", "fills.doc")
    )
    match_metrics = struct(
        least(*token_counts).alias("matched_tokens"),
        (1 - (n_pairs - least(n_item, n_doc)) / greatest(size("fills"), lit(1))).alias(
            "consistency"
        ),
        "item_tokens",
        size(F.filter("fills", lambda slot: slot["item"] != slot["doc"])).alias(
            "changed_slots"
        ),
    )
    return (
        matches.select("doc_id", "item_id", match_metrics.alias("match"))
        .filter(
            col("match.matched_tokens") >= least("match.item_tokens", lit(min_tokens))
        )
        .filter(col("match.consistency") >= min_consistency)
        .groupBy("doc_id", "item_id")
        .agg(F.max("match").alias("match"))
        .select("doc_id", "item_id", "match.*")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id is flagged by ``find_leaks``, preserving all columns."""
    return exclude_ids(docs, find_leaks(docs, benchmark))


@dataclass(frozen=True)
class _WindowBloomFilter:
    """A Bloom filter of at most 32 MiB that prunes windows before the join, with no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, n_windows: int) -> _WindowBloomFilter:
        n_words = 1 << min(max(8 * n_windows, 1).bit_length(), 22)
        bit_mask = expr(
            "shiftleft(1L, int(window >>> 58)) | shiftleft(1L, int(window >>> 52) & 63)"
        )
        word_masks = (
            windows.groupBy(col("window").bitwiseAND(n_words - 1))
            .agg(bit_or(bit_mask))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words[(hashes & (len(self.words) - 1)).view(np.int64)]
        return np.flatnonzero(
            (words >> (hashes >> 58)) & (words >> (hashes >> 52 & 63)) & 1
        )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, variant, template in _iter_templates(batches):
            lengths = np.diff(template.bounds)
            widths = np.minimum(lengths, window)
            words_before = np.append(0, np.cumsum(template.values == 0))
            token_rows = np.repeat(np.arange(len(block)), lengths)
            if variant == _CASELESS:
                slot_heavy = np.zeros(len(block), bool)
            is_short = (lengths == 1) | (
                pc.count_substring_regex(block["text"], r"\S").to_numpy() <= window
            )
            for width in np.unique(widths[widths > 0]):
                hashes = hash_windows(template.symbols, width)
                rows = token_rows[: len(hashes)]
                valid = (widths[rows] == width) & (rows == token_rows[width - 1 :])
                if variant == _LITERAL:
                    masks = {
                        _LITERAL: (slot_heavy & ~is_short)[rows],
                        _WHOLE: (slot_heavy & is_short)[rows],
                    }
                else:
                    masks = {
                        variant: 2 * (words_before[width:] - words_before[:-width])
                        >= window
                    }
                if variant == _CASELESS:
                    slot_heavy[rows[valid & ~masks[variant]]] = True
                for mode, mask in masks.items():
                    yield _build_window_rows(
                        block,
                        mode,
                        template,
                        hashes,
                        np.flatnonzero(valid & mask),
                        np.arange(width),
                    )

    items = _with_text_hash(
        benchmark.select(col("item_id").alias("doc_id"), "text").distinct()
    )
    column_names = (
        "item_id",
        "item_hash",
        "reading",
        "item_place",
        "window",
        "item_slots",
    )
    windows = (
        map_batches(items, generate_windows, _WINDOW_SCHEMA)
        .drop("skips")
        .toDF(*column_names)
    )
    partition_by = "PARTITION BY item_id, item_hash, reading"
    new_tokens = f"least(size(item_slots), item_place - lag(item_place) OVER ({partition_by} ORDER BY item_place))"
    with_counts = windows.withColumn("item_tokens", expr(new_tokens))
    return store(
        with_counts.withColumn(
            "item_tokens", expr(f"int(sum(item_tokens) OVER ({partition_by}))")
        )
    )


def _build_document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    stats = (
        item_windows.groupBy("reading", size("item_slots"))
        .agg(F.max("fragile"), F.count("*"))
        .collect()
    )
    bloom_bits = docs.sparkSession.sparkContext.broadcast(
        _WindowBloomFilter.of(item_windows, sum(row[-1] for row in stats)).words
    )

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, variant, template in _iter_templates(batches):
            for mode, width, allow_skips, _ in stats:
                if min(mode, _LITERAL) != variant:
                    continue
                for skip_index in range(1 if allow_skips else width, width + 1):
                    offsets = np.delete(np.arange(width + 1), skip_index)
                    count = max(len(template.symbols) - offsets[-1], 0)
                    hashes = hash_columns(
                        (
                            template.symbols[offset : offset + count]
                            for offset in offsets
                        ),
                        count,
                    )
                    starts = _WindowBloomFilter(bloom_bits.value).passing(hashes)
                    if mode == _WHOLE:
                        starts = np.intersect1d(
                            starts,
                            template.bounds[:-1][np.diff(template.bounds) == width],
                        )
                    yield _build_window_rows(
                        block, mode, template, hashes, starts, offsets
                    )

    return map_batches(_with_text_hash(docs), generate_windows, _WINDOW_SCHEMA)


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_texts(docs, xxhash64("text").alias("text_hash"))


def _iter_templates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int, Template]]:
    for block in split_batches(batches, "text"):
        for variant, template in enumerate(iter_template_variants(block["text"])):
            yield block, variant, template


def _build_window_rows(
    block: pa.RecordBatch,
    variant: int,
    template: Template,
    hashes: np.ndarray,
    starts: np.ndarray,
    offsets: np.ndarray,
) -> Columns:
    """Build rows for the windows at ``starts`` that lie within one text. Token ``offsets`` are relative to each start."""
    rows = np.searchsorted(template.bounds, starts, side="right") - 1
    in_bounds = starts + offsets[-1] < template.bounds[rows + 1]
    rows, starts = rows[in_bounds], starts[in_bounds]
    slots = template.values[(starts[:, None] + offsets).ravel()].view(np.int64)
    return {
        "doc_id": block["doc_id"].take(rows),
        "text_hash": block["text_hash"].take(rows),
        "reading": np.full(len(rows), variant),
        "place": starts - template.bounds[rows],
        "window": hashes[starts].view(np.int64),
        "slots": pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * len(offsets), slots
        ),
        "skips": np.full(len(rows), offsets[-1] == len(offsets)),
    }
