"""A word n-gram language model with Katz backoff (Katz, 1987), for training on and scoring whole corpora.

Each text is tokenized into words, with A-Z lowercased, followed by an end token, so a null or empty text has one token.
Rare n-grams are not pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from portal_uptake.llm.arrays import hash_strings, hash_words
from portal_uptake.llm.documents import (
    Columns,
    split_batches,
    map_batches,
    select_texts,
)
from portal_uptake.llm.packed_tables import (
    Block,
    Entries,
    PackedTable,
    pack_partition,
    combine_entries,
    to_count_entries,
    iter_blocks,
    entries_in,
    look_up,
    with_block_id,
    pack,
    reduce_by_key,
    unpack,
)
from portal_uptake.session import scratch_tables, store

# Reserved word ids: 0 is for out-of-vocabulary words, and 1 pads the context before a text's first word.
_START, _FIRST_WORD = 1, 2
_BLOCK_BYTES = 6 * 1024 * 1024


@dataclass(frozen=True)
class NgramLevel:
    """Model statistics for a single n-gram order.

    ``counts`` holds each n-gram's count. ``discounts`` holds the discount factors indexed by count; the last one
    applies to all higher counts. ``contexts`` holds each context's total count and backoff weight.
    """

    counts: PackedTable
    discounts: np.ndarray
    contexts: PackedTable


@dataclass(frozen=True)
class KatzModel:
    """A trained model: partitioned tables in the shared folder, plus total and distinct training token counts."""

    word_ids: PackedTable
    levels: list[NgramLevel]
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class _Ngrams:
    """Dictionary-encoded n-grams. ``codes`` has one row per word position and indexes into the word ``ids``."""

    ids: np.ndarray
    codes: np.ndarray

    def keys(self, positions: slice = slice(None)) -> np.ndarray:
        """Build keys from the given word positions. Unigram and empty keys are listed once, not per n-gram."""
        codes = self.codes[positions]
        return self.ids[codes] if len(codes) > 1 else self.ids[None][: len(codes)]

    def key_places(self, positions: slice, ngram_indices: np.ndarray) -> np.ndarray:
        """Return the index into ``keys`` for each n-gram in ``ngram_indices``."""
        codes = self.codes[positions]
        return ngram_indices if len(codes) > 1 else codes[:, ngram_indices].sum(axis=0)

    def counts(self) -> Entries:
        return (
            to_count_entries(self.keys())
            if len(self.codes) > 1
            else (self.keys(), np.bincount(self.codes[0])[None])
        )


def train(docs: DataFrame, order: int = 2, max_discounted: int = 5) -> KatzModel:
    """Train a model on n-grams up to length ``order``, discounting counts up to ``max_discounted``.

    A context's discounted probability mass is redistributed to its unseen words, in proportion to their probability at
    the next lower order. At the lowest order it goes to the unknown word. Every context's probabilities thus sum to
    exactly 1. A context with no discounted mass gets one extra count, so that no text has zero probability. Rows are
    not deduplicated.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        return _train(docs, lit(False), order, max_discounted, scratch)[0]


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per text.

    ``score`` comes from the Katz model, and ``base_score`` from a unigram baseline with add-one smoothing.
    Each input row produces one output row, even if its id is null or duplicated. A model trained on an empty corpus
    scores 0. A null or empty text is scored as just the end token.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        with scratch_tables(docs.sparkSession) as word_scratch:
            blocks = scratch(
                _to_id_blocks(
                    word_scratch(_build_word_blocks(docs, lit(True))), model.word_ids
                )
            )
        return _score_blocks(blocks, model)


def train_and_score(
    docs: DataFrame, held_out: Column, order: int = 2, max_discounted: int = 5
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows where ``held_out`` is false or null, then score all rows, reading each text only once."""
    with scratch_tables(docs.sparkSession) as scratch:
        model, blocks = _train(docs, held_out, order, max_discounted, scratch)
        return model, _score_blocks(blocks, model)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Compute Katz discount factors for counts 0 to k + 1, given the number of n-grams with each count.

    The factor for k + 1 is 1. A count whose estimate falls outside (0, 1), as with sparse data, is not discounted.
    """
    k = len(counts_of_counts) - 2
    n = np.array(counts_of_counts, float)
    counts = np.arange(1, k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = (k + 1) * n[k + 1] / n[1]
        factors = (
            (counts + 1) * n[counts + 1] / (counts * n[counts]) - cutoff_ratio
        ) / (1 - cutoff_ratio)
    return np.array([1.0, *np.where((factors > 0) & (factors < 1), factors, 1.0), 1.0])


def _train(
    docs: DataFrame,
    held_out: Column,
    order: int,
    max_discounted: int,
    persist: Callable[[DataFrame], DataFrame],
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows that are not held out. Return the model and all rows encoded as blocks of its word ids."""
    if order < 1:
        raise ValueError("The order must be at least 1.")
    with scratch_tables(docs.sparkSession) as word_scratch:
        word_blocks = word_scratch(_build_word_blocks(docs, held_out))
        train_words = word_blocks.where(~col("held_out"))
        n_tokens, n_entries = (
            n or 0
            for n in train_words.agg(F.sum("tokens"), F.sum("distinct_tokens")).first()
        )
        word_ids = reduce_by_key(
            train_words, _count_words, n_entries, finish=_assign_word_ids
        )
        id_blocks = persist(_to_id_blocks(word_blocks, word_ids))

    train_blocks = id_blocks.where(~col("held_out"))
    levels: list[NgramLevel] = []
    level_sizes = []
    for length in range(1, order + 1):
        expected_size = n_entries if length == 1 else n_tokens
        counts = reduce_by_key(
            train_blocks,
            lambda block, n=length: _extract_ngrams(block, n).counts(),
            expected_size,
        )
        counts_of_counts = _counts_of_counts(counts, max_discounted + 2)
        discounts = good_turing_discounts(counts_of_counts[:-1])
        level_sizes.append(sum(counts_of_counts))
        levels.append(
            NgramLevel(
                counts,
                discounts,
                _build_context_table(counts, discounts, levels, level_sizes[-1]),
            )
        )
    return KatzModel(word_ids, levels, n_tokens, level_sizes[0]), id_blocks


def _score_blocks(blocks: DataFrame, model: KatzModel) -> DataFrame:
    add_one_total = model.tokens + model.distinct_tokens + 1

    def score_documents(
        block: Block, probs: np.ndarray, word_counts: np.ndarray
    ) -> Columns:
        lengths = np.array(block["lengths"])
        starts = np.cumsum(lengths) - lengths
        return {
            "doc_id": block["doc_ids"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat(word_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((word_counts + 1) / add_one_total), starts
            ),
            "score": np.add.reduceat(np.log10(probs), starts),
        }

    order = len(model.levels)
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return store(
        _evaluate(
            blocks,
            lambda block: _extract_ngrams(block, order),
            model.levels,
            score_documents,
            schema,
        )
    )


def _evaluate(
    blocks: DataFrame,
    get_ngrams: Callable[[Block], _Ngrams],
    levels: Sequence[NgramLevel],
    build_output: Callable[[Block, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call ``build_output`` per block with the conditional probability and unigram count of each n-gram's last word."""
    discounts = [level.discounts for level in levels]

    def get_keys(block: Block) -> Iterator[np.ndarray]:
        ngrams = get_ngrams(block)
        for length in range(1, len(discounts) + 1):
            yield from (
                ngrams.keys(slice(-length, None)),
                ngrams.keys(slice(-length, -1)),
            )

    def evaluate_block(block: Block, lookups: list[np.ndarray]) -> Columns:
        ngrams = get_ngrams(block)

        def compute_probs(length: int, indices: np.ndarray) -> np.ndarray:
            if length == 0:
                return np.ones(len(indices))
            (counts,) = lookups[2 * length - 2].take(
                ngrams.key_places(slice(-length, None), indices), axis=1
            )
            totals, weights = lookups[2 * length - 1].take(
                ngrams.key_places(slice(-length, -1), indices), axis=1
            )
            probs = _apply_discounts(counts, discounts[length - 1]) / np.maximum(
                totals, 1
            )
            unseen = np.flatnonzero(counts == 0)
            probs[unseen] = np.where(
                totals[unseen] > 0, weights[unseen], 1
            ) * compute_probs(length - 1, indices[unseen])
            return probs

        last_words = ngrams.codes[-1]
        return build_output(
            block,
            compute_probs(len(discounts), np.arange(len(last_words))),
            lookups[0][0][last_words],
        )

    tables = [table for level in levels for table in (level.counts, level.contexts)]
    return look_up(blocks, tables, get_keys, evaluate_block, schema)


def _build_context_table(
    counts: PackedTable,
    discounts: np.ndarray,
    lower_levels: Sequence[NgramLevel],
    n_ngrams: int,
) -> PackedTable:
    """Compute each context's total count and backoff weight from partial sums, since its n-grams span partitions."""

    def get_terms(
        part: Block, lower_order_probs: np.ndarray | float = 0.0, *_: np.ndarray
    ) -> Entries:
        (raw_counts,) = unpack(part["values"])
        terms = np.broadcast_arrays(
            raw_counts,
            raw_counts - _apply_discounts(raw_counts, discounts),
            lower_order_probs,
        )
        return unpack(part["keys"])[:-1], np.array(terms)

    def get_suffixes(part: Block) -> _Ngrams:
        suffix_ids = unpack(part["keys"])[1:]
        return _Ngrams(
            suffix_ids.ravel(), np.arange(suffix_ids.size).reshape(suffix_ids.shape)
        )

    def compute_backoff_weights(entries: Entries, *_: int) -> Entries:
        contexts, (total, discount, lower_mass) = entries
        pseudocount = discount == 0
        return contexts, np.array(
            [
                total + pseudocount,
                (discount + pseudocount) / (total + pseudocount) / (1 - lower_mass),
            ]
        )

    if not lower_levels:
        return reduce_by_key(
            counts.parts,
            get_terms,
            counts.partitions,
            value_columns=2,
            finish=compute_backoff_weights,
        )
    with scratch_tables(counts.parts.sparkSession) as scratch:
        partial_sums = _evaluate(
            counts.parts,
            get_suffixes,
            lower_levels,
            lambda part, *stats: pack_partition(
                combine_entries(get_terms(part, *stats))
            )
            | {"block": [part["block"]]},
            "block long, keys binary, values binary",
        )
        return reduce_by_key(
            scratch(partial_sums),
            entries_in,
            n_ngrams,
            value_columns=2,
            finish=compute_backoff_weights,
        )


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, len(discounts) - 1)]


def _counts_of_counts(counts: PackedTable, max_count: int) -> list[int]:
    """Return a histogram of n-gram counts from 0 to ``max_count``. The last bin includes all higher counts."""

    def build_histogram(part: Block) -> Columns:
        bins = np.bincount(np.minimum(unpack(part["values"])[0], max_count))
        return {"count": np.arange(len(bins)), "ngrams": bins}

    partial_histograms = map_batches(
        counts.parts.select("values"),
        lambda batches: map(build_histogram, iter_blocks(batches)),
        "count long, ngrams long",
    )
    histogram = dict(partial_histograms.groupBy("count").sum("ngrams").collect())
    return [histogram.get(count, 0) for count in range(max_count + 1)]


def _build_word_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Tokenize texts into dictionary-encoded blocks.

    Each block holds its distinct token hashes, most frequent first, and each token's index into them. A block never
    mixes ``held_out`` and training texts.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        splits = (
            batch.filter(pc.equal(batch["held_out"], flag))
            for batch in batches
            for flag in (False, True)
        )
        return map(encode_block, split_batches(splits, "text", _BLOCK_BYTES))

    def encode_block(block: pa.RecordBatch) -> Columns:
        word_hashes, lengths = hash_words(block["text"])
        # Words are never empty, so the empty string is a safe sentinel for the end token.
        token_hashes = np.insert(
            word_hashes, np.cumsum(lengths), hash_strings(pa.array([""]))
        )
        codes, distinct_hashes = pd.factorize(token_hashes >> np.uint64(1))
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        return {
            "doc_ids": [block["doc_id"].to_pylist()],
            "held_out": block["held_out"][:1],
            "lengths": [lengths + 1],
            "tokens": [len(codes)],
            "distinct_tokens": [len(distinct_hashes)],
            "words": [pack(distinct_hashes[None, frequency_order].view(np.int64))],
            "codes": [pack(np.argsort(frequency_order)[None, codes])],
        }

    schema = (
        "doc_ids array<long>, held_out boolean, lengths array<long>, tokens long, distinct_tokens long, "
        "words binary, codes binary"
    )
    return with_block_id(
        map_batches(
            select_texts(docs, held_out.eqNullSafe(True).alias("held_out")),
            encode_batches,
            schema,
        )
    )


def _count_words(block: Block) -> Entries:
    return unpack(block["words"]), np.bincount(unpack(block["codes"])[0])[None]


def _assign_word_ids(entries: Entries, partition: int, partitions: int) -> Entries:
    """Assign ids round-robin across partitions, most frequent words first, since small ids compress well."""
    word_hashes, (counts,) = entries
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    return word_hashes, _FIRST_WORD + ranks[None] * partitions + partition


def _to_id_blocks(word_blocks: DataFrame, word_ids: PackedTable) -> DataFrame:
    """Replace the word hashes in each block with the model's word ids."""

    def with_ids(block: Block, lookups: list[np.ndarray]) -> Columns:
        return {name: [value] for name, value in block.items()} | {
            "ids": [pack(lookups[0])]
        }

    schema = "block long, doc_ids array<long>, held_out boolean, lengths array<long>, codes binary, ids binary"
    return look_up(
        word_blocks,
        [word_ids],
        lambda block: [unpack(block["words"])],
        with_ids,
        schema,
    )


def _extract_ngrams(block: Block, length: int) -> _Ngrams:
    """Return the n-gram ending at each token in the block."""
    (ids,), (codes,) = unpack(block["ids"]), unpack(block["codes"])
    text_starts = np.cumsum([0, *block["lengths"][:-1]])
    ngram_codes = [codes]
    for _ in range(1, length):
        ngram_codes.insert(0, np.roll(ngram_codes[0], 1))
        ngram_codes[0][text_starts] = len(ids)
    return _Ngrams(np.append(ids, _START) if length > 1 else ids, np.array(ngram_codes))
