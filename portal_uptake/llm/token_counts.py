"""Count byte-pair encoding (BPE) tokens without materializing them."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from portal_uptake.llm.bpe_vocabulary import Vocabulary, map_chunks, broadcast_tokenizer
from portal_uptake.llm.documents import (
    Columns,
    split_batches,
    map_batches,
    select_texts,
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document, without a shuffle.

    A special token in the text counts as one token, and no special tokens are added. Each input row produces one
    output row, even if its id is null or duplicated. Null and empty texts have a count of 0.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocabulary = Vocabulary(tokenizer.value)
        count_fn = vocabulary.chunk_function(
            lambda word: len(word) - count_merges(word, vocabulary), lambda _: 1, sum
        )
        for block in split_batches(batches, "text"):
            chunk_counts = map_chunks(block["text"], count_fn, pa.int64())
            counts = np.diff(
                np.append(0, np.cumsum(chunk_counts.values))[chunk_counts.offsets]
            )
            yield {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]),
                "n_tokens": counts,
            }

    return map_batches(
        select_texts(docs), count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


def count_merges(word: str, vocabulary: Vocabulary) -> int:
    """Count the BPE merges applied to a word, merging the lowest rank first and breaking ties left to right.

    Symbols are stored in a doubly linked list and adjacent pairs in a heap, so n symbols take O(n log n).
    Stale pairs are deleted lazily: they stay in the heap and are skipped when popped.
    """
    # The trailing None is a sentinel for both ends: after the last symbol and, as index -1, before the first.
    symbols = [*map(vocabulary.symbols.get, word), None]
    merges = vocabulary.merges
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 1))
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        merge, pos = heappop(heap)
        second_pos = next_pos[pos]
        if merges.get((symbols[pos], symbols[second_pos])) != merge:
            continue
        n_merges += 1
        token = merge[1]
        left = prev_pos[pos]
        right = next_pos[second_pos]
        symbols[pos], symbols[second_pos] = token, None
        next_pos[pos], prev_pos[right] = right, pos
        if merge := merges.get((symbols[left], token)):
            heappush(heap, (merge, left))
        if merge := merges.get((token, symbols[right])):
            heappush(heap, (merge, pos))
    return n_merges
