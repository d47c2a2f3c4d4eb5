"""Normalise texts to canonical templates: lowercase words, with typed slots for numbers, units and names."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portal_uptake.llm.arrays import (
    get_bytes_and_offsets,
    hash_strings,
    mark_run_starts,
)

WORD, NUMBER, UNIT, NAME = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Only tagged as units when they directly follow a number.
UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l gal ms s sec min h hr hrs mph kph usd eur gbp".split()
UNIT_NAMES = """
millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile acre
milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
second minute hour day week month year cent dollar euro yen rupee percent degree volt watt joule calorie
""".split()

# Words that are often capitalised at the start of a sentence or question and should not be tagged as names.
SENTENCE_OPENERS = """
after an and are as at before but by calculate can did do does each every find for from given he her his how if in is
it of on she so suppose that the their then there these they this to was we were what when where which who why with you
""".split()

_LETTER, _DIGIT = 1, 2
_BYTE_KIND = np.array(
    [
        _LETTER if byte > 127 or chr(byte).isalpha() else _DIGIT * chr(byte).isdigit()
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Template:
    """Flattened tokens for a block of texts. The tokens of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``.

    For a word, the symbol is its hash and the value 0. For a slot, they are its type and the hash of its content.
    """

    symbols: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def iter_template_variants(texts: pa.Array) -> Iterator[Template]:
    """Yield three templates of the texts: case-insensitive, with capitalised words as name slots, and literal.

    The first matches duplicates that differ in case, and the second duplicates that differ in names. The third has no
    slots and matches duplicates with the same values. All ignore punctuation and whitespace.
    Adjacent slots of the same type are merged, so ``1,250.5`` is one number and ``Mary Ann`` one name.
    """
    tokens, bounds = _tokenize(texts)
    vocabulary = tokens.dictionary
    codes = tokens.indices.to_numpy()
    lowercased = pc.utf8_lower(vocabulary)

    def is_in(words: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(words)))

    is_number = (np.asarray(pc.utf8_is_numeric(lowercased)) | is_in(NUMBER_WORDS))[
        codes
    ]
    is_unit = is_in([*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)])[
        codes
    ]
    is_capitalised = np.asarray(pc.utf8_is_title(vocabulary)) & (
        np.asarray(pc.utf8_length(vocabulary)) > 1
    )
    is_name = (is_capitalised & ~is_in(SENTENCE_OPENERS))[codes]
    is_text_start = np.zeros(len(codes), bool)
    is_text_start[bounds[bounds < len(codes)]] = True

    hashes = hash_strings(lowercased)[codes]
    types = np.zeros(len(codes), np.uint8)
    types[is_unit & np.roll(is_number, 1) & ~is_text_start] = UNIT
    types[is_number] = NUMBER
    yield _with_slots(hashes, types, is_text_start, bounds)
    types[is_name & (types == WORD)] = NAME
    yield _with_slots(hashes, types, is_text_start, bounds)
    yield Template(hashes, np.zeros_like(hashes), bounds)


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into runs of letters and runs of digits. Return the tokens and each text's token offset."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    data, offsets = get_bytes_and_offsets(pc.binary_join_element_wise(cleaned, "", " "))
    kinds = _BYTE_KIND[data]
    run_starts = np.flatnonzero(mark_run_starts(kinds))
    is_token = kinds[run_starts] != 0
    ends = np.cumsum(np.diff(run_starts, append=len(data))[is_token])
    buffers = pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(
        data[kinds != 0]
    )
    tokens = pa.StringArray.from_buffers(len(ends), *buffers)
    return tokens.dictionary_encode(), np.searchsorted(run_starts[is_token], offsets)


def _with_slots(
    hashes: np.ndarray, types: np.ndarray, is_text_start: np.ndarray, bounds: np.ndarray
) -> Template:
    starts = np.flatnonzero((types == WORD) | mark_run_starts(types) | is_text_start)
    content = np.diff(
        np.append(np.uint64(0), np.cumsum(hashes))[np.append(starts, len(hashes))]
    )
    types = types[starts]
    is_word = types == WORD
    return Template(
        np.where(is_word, content, types),
        np.where(is_word, 0, content),
        np.searchsorted(starts, bounds),
    )
