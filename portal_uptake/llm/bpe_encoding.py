"""Byte-pair encoding (BPE) and decoding. The encoder uses dynamic programming over prefixes."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from portal_uptake.llm.arrays import get_bytes_and_offsets
from portal_uptake.llm.bpe_vocabulary import (
    BoundedCache,
    Vocabulary,
    bytes_to_unicode,
    map_chunks,
    broadcast_tokenizer,
)
from portal_uptake.llm.documents import (
    Columns,
    split_batches,
    map_batches,
    select_texts,
)

TOKEN_ID = np.dtype("<u4")

_ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"
# Keep blocks small: token ids and decoded text take several times the memory of the input.
_BLOCK_BYTES = 2 * 1024 * 1024
# Sentinel for the last token of the empty prefix. Any token may follow it.
_START = -1


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each text without adding special tokens. Special tokens already in the text map to their ids.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids``, packed as little-endian uint32 values so that training data
    loaders can memory-map them. Each input row produces one output row, even with a null or duplicate id. Null or
    empty text produces no tokens. Merges of equal rank apply left to right. No shuffle is required.
    Long texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    return map_batches(
        select_texts(docs),
        lambda batches: _encode_batches(batches, Vocabulary(tokenizer.value)),
        _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the three columns of ``encode`` plus the decoded ``text``, including special tokens.

    With a byte-level decoder, the bytes are decoded as UTF-8 and invalid sequences become U+FFFD. Without a decoder,
    the token strings are joined with spaces. Unknown ids are skipped, and null ``token_ids`` decode to an empty string.
    """
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_file)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decoder = _Decoder(Vocabulary(tokenizer.value))
        for block in split_batches(batches, "token_ids"):
            yield dict(
                zip(block.column_names, block.columns),
                text=decoder.decode(block["token_ids"]),
            )

    return map_batches(
        encoded.select("doc_id", "n_tokens", "token_ids"),
        decode_partition,
        f"{_ENCODED_SCHEMA}, text string",
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def round_trip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocabulary = Vocabulary(tokenizer.value)
        decoder = _Decoder(vocabulary)
        for block in _encode_batches(batches, vocabulary):
            yield dict(block, text=decoder.decode(block["token_ids"]))

    return map_batches(
        select_texts(docs), round_trip_partition, f"{_ENCODED_SCHEMA}, text string"
    )


class PrefixEncoder:
    """Encodes a word in a single pass without applying merges explicitly.

    A token sequence is a word's encoding if and only if every adjacent pair is compatible, meaning that encoding the
    pair's bytes yields the same pair. An Aho-Corasick automaton finds the tokens that are suffixes of each prefix, and
    exactly one of them is compatible with the last token of the prefix preceding it. The encoder stores that token
    for each prefix, then backtracks from the end of the word. Up to ``max_verdicts`` compatibility results are cached.
    """

    def __init__(self, vocabulary: Vocabulary, max_verdicts: int = 1_000_000) -> None:
        self._merges = vocabulary.merges
        # Maps each token to (merge rank, left child, right child). Base symbols rank before the first merge.
        self._origin = dict.fromkeys(vocabulary.symbols.values(), (-1, None, None))
        token_texts = {symbol: char for char, symbol in vocabulary.symbols.items()}
        for (left, right), (rank, token) in self._merges.items():
            # Skip unreachable tokens, whose children are never adjacent because an earlier merge consumes their bytes.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, until=rank)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._origin[token] = (rank, left, right)

        self._lengths = {token: len(text) for token, text in token_texts.items()}
        # One compatibility cache per token, keyed by the preceding token.
        self._verdicts: list[dict[int, bool]] = [{} for _ in token_texts]
        self._max_verdicts, self._tests = max_verdicts, 0
        self._suffixes = ahocorasick.Automaton()
        for (token, text), cache in zip(token_texts.items(), self._verdicts):
            self._suffixes.add_word(text, (token, -len(text), cache))
        self._suffixes.make_automaton()

    def encode(self, word: str) -> list[int]:
        # The last token of each prefix, indexed by prefix length.
        last_tokens, prefix_len = [_START], 0
        for end, match in self._suffixes.iter(word):
            if end == prefix_len:
                token, prev_index, cache = match
                if (compatible := cache.get(last_tokens[prev_index])) is None:
                    compatible = cache[last_tokens[prev_index]] = self._compatible(
                        last_tokens[prev_index], token
                    )
                if compatible:
                    last_tokens.append(token)
                    prefix_len += 1

        tokens, lengths = [], self._lengths
        while prefix_len:
            tokens.append(token := last_tokens[prefix_len])
            prefix_len -= lengths[token]
        return tokens[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        self._tests += 1
        if self._tests % self._max_verdicts == 0:
            for cache in self._verdicts:
                cache.clear()
        return left == _START or self._stay_apart(left, right)

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two tokens.

        Undoes the merges that built the tokens in reverse order, checking at each step that the two subtokens at the
        boundary would not have merged earlier. Rank ties are broken in favour of the leftmost merge.
        """
        while (merge := self._merges.get((left, right))) is None or merge[0] >= until:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, until = left_suffix, left_rank
            elif right_rank >= 0:
                right, until = right_prefix, right_rank + 1
            else:
                return True
        return False


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        # Lookup table from id to token string, with a trailing None for out-of-vocabulary ids.
        pieces = [
            vocabulary.names.get(token) for token in range(max(vocabulary.names) + 2)
        ]
        if vocabulary.decoder:
            char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
            pieces = [
                (
                    bytes(map(char_to_byte.get, p))
                    if p and char_to_byte.keys() >= set(p)
                    else p
                )
                for p in pieces
            ]
        self._pieces = pa.array(pieces, pa.binary())
        self._separator = b"" if vocabulary.decoder else b" "

    def decode(self, token_ids: pa.Array) -> list[str]:
        data, offsets = get_bytes_and_offsets(token_ids.fill_null(b""))
        tokens = self._pieces.take(
            np.minimum(data.view(TOKEN_ID), len(self._pieces) - 1)
        )
        valid_offsets = np.append(0, np.cumsum(np.asarray(tokens.is_valid())))
        token_lists = pa.ListArray.from_arrays(
            valid_offsets[offsets // TOKEN_ID.itemsize], tokens.drop_null()
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(token_lists, self._separator).to_pylist()
        ]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[Columns]:
    encoder = PrefixEncoder(vocabulary)
    encode_chunk = vocabulary.chunk_function(
        lambda word: _pack_token_ids(*encoder.encode(word)), _pack_token_ids, b"".join
    )
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        token_ids = pc.binary_join(
            map_chunks(block["text"], encode_chunk, pa.binary()), b""
        )
        token_counts = pc.divide(pc.binary_length(token_ids), TOKEN_ID.itemsize)
        yield {
            "doc_id": block["doc_id"],
            "n_tokens": token_counts,
            "token_ids": token_ids,
        }


def _pack_token_ids(*tokens: int) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)
