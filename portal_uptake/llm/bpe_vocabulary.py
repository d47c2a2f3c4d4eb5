"""Load a BPE vocabulary from a tokenizer JSON file and pre-tokenize text into words."""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from portal_uptake.llm.arrays import get_bytes_and_offsets

Value = TypeVar("Value")

# ASCII punctuation, excluding characters used in special tokens and contractions.
_BOUNDARY_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in "<|>[]/_-'"
)
_IS_SPACE, _IS_STOP = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.whitespace, _BOUNDARY_PUNCTUATION)
)
# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
_IS_SPACE_PREFIX_BYTE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])
# Letters that remain alphabetic after normalisation. Excludes e.g. dotted capital I, whose lowercase form ends in a
# combining mark.
_LATIN_LETTERS = [
    char
    for char in map(chr, range(0x250))
    if (char + unicodedata.normalize("NFKC", char).lower()).isalpha()
]
_PROBE_TEXT = "It's 12.5%  up.\n\n\tNew:\r\n é, so.\nÀ\tla "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Validate a tokenizer file and broadcast it to the executors. Its size is independent of the corpus."""
    content = Path(path).read_text(encoding="utf-8")
    Vocabulary(content)
    return spark.sparkContext.broadcast(content)


def map_chunks(
    texts: pa.Array, func: Callable[[str], Any], return_type: pa.DataType
) -> pa.ListArray:
    """Split texts into chunks and return a list of results per text, calling ``func`` once per distinct chunk."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = _mark_word_boundaries(data)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    ).dictionary_encode()
    values = pa.array(
        list(map(func, chunks.dictionary.to_numpy(zero_copy_only=False))), return_type
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, offsets), values.take(chunks.indices)
    )


class BoundedCache(dict):
    """Caches a function's results and evicts all entries once their estimated size reaches ``max_bytes``."""

    def __init__(
        self, func: Callable[[Any], Any], max_bytes: int = 64 * 1024 * 1024
    ) -> None:
        self._function = func
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key: str | tuple) -> Any:
        if self._bytes >= self._max_bytes:
            self.clear()
            self._bytes = 0
        self._bytes += 120 + 4 * len(key)
        value = self[key] = self._function(key)
        return value


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, with an optional end-of-word suffix.

    Normalisation and pre-tokenization are delegated to the tokenizers library because the results depend on its
    Unicode tables. The library's BPE model is never built. Unsupported configurations raise ``ValueError``.
    """

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model = spec["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported)),
            "is not plain BPE",
        )
        flags = ("normalized", "single_word", "lstrip", "rstrip")
        added_tokens = spec["added_tokens"]
        _require_supported(
            not any(token[flag] for token in added_tokens for flag in flags),
            "has added tokens that depend on context",
        )
        has_delimiter = any(
            re.search(rf"[\s{re.escape(_BOUNDARY_PUNCTUATION)}]", token["content"])
            for token in added_tokens
        )
        _require_supported(
            not has_delimiter, "has added tokens with white space or stops"
        )

        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.special: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.names: dict[int, str] = {
            token: text for text, token in (ids | self.special).items()
        }
        self.decoder: str | None = spec["decoder"] and spec["decoder"]["type"]
        _require_supported(
            self.decoder in (None, "ByteLevel"), f"has the decoder {self.decoder}"
        )

        # Maps (left id, right id) to (merge rank, merged token id).
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        ranks = {token: rank for rank, token in self.merges.values()}
        in_order = all(
            ranks.get(part, -1) < rank
            for pair, (rank, _) in self.merges.items()
            for part in pair
        )
        _require_supported(
            in_order and len(ranks) == len(self.merges),
            "makes a token twice or after using it",
        )

        alphabet = bytes_to_unicode()
        _require_supported(
            all(char in ids and char + word_suffix in ids for char in alphabet),
            "lacks tokens for some bytes",
        )
        # Base symbol ids, keyed by character. Word-final characters are marked by shifting their code point.
        self._end_shift = 512 if word_suffix else 0
        self.symbols = {char: ids[char] for char in alphabet}
        self.symbols |= {
            self._marked(char): ids[char + word_suffix] for char in alphabet
        }

        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        chunked_words = map_chunks(
            pa.array([_PROBE_TEXT]), self._words, pa.list_(pa.string())
        ).flatten(recursive=True)
        _require_supported(
            chunked_words.to_pylist() == self._words(_PROBE_TEXT),
            "has words that reach across white space or stops",
        )
        _require_supported(
            len(self._words(" miXed")) == 1,
            "splits a run of letters, or the space before it from it",
        )

    def chunk_function(
        self,
        map_word: Callable[[str], Value],
        map_special: Callable[[int], Value],
        combine: Callable[[Iterable[Value]], Value],
    ) -> Callable[[str], Value]:
        """Return a function that maps a chunk's words and special tokens to values and combines them in order.

        ``map_word`` receives each word encoded in the byte-level alphabet of ``symbols``.
        """
        word_cache = BoundedCache(lambda word: map_word(self._marked(word)))

        def process_chunk(chunk: str) -> Value:
            values = []
            for part in self._special_pattern.split(chunk):
                if part in self.special:
                    values.append(map_special(self.special[part]))
                else:
                    values += map(word_cache.__getitem__, self._words(part))
            return combine(values)

        # Fast path: most chunks are a single Latin-script word, so call the library per letter instead of per word.
        char_map = {char: "".join(self._words(char)) for char in _LATIN_LETTERS}
        plain_chars = {
            char: mapped
            for char, mapped in char_map.items()
            if self._words(f"a{char}a") == [f"a{mapped}a"]
        }
        is_plain = re.compile(f" ?[{''.join(plain_chars)}]+").fullmatch
        translation_table = str.maketrans(
            plain_chars | {" ": self._words(" a")[0][:-1]}
        )
        chunk_cache = BoundedCache(process_chunk)
        return lambda chunk: (
            word_cache[chunk.translate(translation_table)]
            if is_plain(chunk)
            else chunk_cache[chunk]
        )

    def _marked(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._end_shift)

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if printable and not a space, else to the next code point from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallback_codes))
        for byte in range(256)
    ]


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where UTF-8 text can be split without breaking a pre-tokenized word.

    Boundaries occur at the start of a whitespace run, between a Latin letter and boundary punctuation, and between a
    single newline and a Latin letter.
    """
    ends = np.flatnonzero((_IS_SPACE | _IS_STOP)[data])
    last_byte = data.take(ends - 1, mode="clip")
    second_last_byte = data.take(ends - 2, mode="clip")
    starts_whitespace = (
        _IS_SPACE[data[ends]]
        & ~_IS_SPACE[last_byte]
        & ~_IS_SPACE_PREFIX_BYTE[second_last_byte]
    )
    starts_letter, ends_letter = _build_latin_letter_masks()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[ends] = ends_letter[second_last_byte, last_byte] | starts_whitespace
    line_starts = ends[starts_whitespace & (data[ends] == ord("\n"))] + 1
    is_boundary[line_starts] |= starts_letter[
        data.take(line_starts, mode="clip"), data.take(line_starts + 1, mode="clip")
    ]
    return is_boundary


@cache
def _build_latin_letter_masks() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by byte pair: whether it starts with a Latin letter and whether it ends with one."""
    starts, ends = np.zeros((2, 256, 256), bool)
    for first, *second in map(str.encode, _LATIN_LETTERS):
        if second:
            starts[first, second] = ends[first, second] = True
        else:
            starts[first, :] = ends[:, first] = True
    return starts, ends


def _require_supported(condition: bool, reason: str) -> None:
    if not condition:
        raise ValueError(f"This tokenizer is not supported: it {reason}.")
