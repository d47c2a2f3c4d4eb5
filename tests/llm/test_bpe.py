"""Check BPE encoding, decoding and token counting against the tokenizers library."""

import hashlib
import json
import random
import struct
from functools import cache, partial
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from portal_uptake.llm.bpe_encoding import PrefixEncoder, decode, encode, round_trip
from portal_uptake.llm.bpe_vocabulary import (
    BoundedCache,
    Vocabulary,
    bytes_to_unicode,
    map_chunks,
    resolve_tokenizer_path,
)
from portal_uptake.llm.queries import TOKENIZER, bpe_round_trip, document_token_counts
from portal_uptake.llm.token_counts import count_merges, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_same_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"


@cache
def content_of(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def tools(content):
    """Return the reference tokenizer and this package's functions for encoding text and counting tokens."""
    vocabulary = Vocabulary(content)
    encode_fn = vocabulary.chunk_function(
        PrefixEncoder(vocabulary).encode,
        lambda token_id: [token_id],
        lambda ids: sum(ids, []),
    )
    count_fn = vocabulary.chunk_function(
        lambda word: len(word) - count_merges(word, vocabulary), lambda _: 1, sum
    )

    def map_text(chunk_fn, arrow_type, text):
        return (
            map_chunks(pa.array([text]), chunk_fn, arrow_type)
            .flatten(recursive=True)
            .to_pylist()
        )

    reference = Tokenizer.from_str(content)
    return (
        reference,
        partial(map_text, encode_fn, pa.list_(pa.int64())),
        lambda text: sum(map_text(count_fn, pa.int64(), text)),
    )


def expected_round_trip(name, text):
    reference = tools(content_of(name))[0]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        struct.pack(f"<{len(ids)}I", *ids),
        reference.decode(ids, skip_special_tokens=False),
    )


def with_merges(merges):
    spec = json.loads(content_of(BYTE_TOKENIZER)) | {"added_tokens": []}
    tokens = dict.fromkeys(
        [*bytes_to_unicode(), *(left + right for left, right in merges)]
    )
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    return json.dumps(spec)


@pytest.mark.parametrize("name", [TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.text("aest'.1 \n\u0301\u00a0\x1c") | st.just("<|endoftext|>")
    ).map("".join)
)
def test_matches_reference_on_arbitrary_text(name, text):
    reference, encode_fn, count_fn = tools(content_of(name))
    ids = reference.encode(text, add_special_tokens=False).ids
    assert (encode_fn(text), count_fn(text)) == (ids, len(ids))


@pytest.mark.parametrize("name", [TOKENIZER, BYTE_TOKENIZER])
def test_matches_reference_on_latin_and_whitespace_in_every_position(name):
    reference, encode_fn, _ = tools(content_of(name))
    characters = [
        character
        for character in map(chr, range(0x3001))
        if ord(character) < 0x260 or character.isspace()
    ]
    text = "".join(f"{c}{c} a{c}  {c}a{c}. x{c}\n{c}'s " for c in characters)
    assert encode_fn(text) == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(10))
def test_random_merges_with_ties_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 7:
            merges.append([left, right])
            tokens.append(left + right)
    reference, encode_fn, count_fn = tools(with_merges(merges))
    for text in (
        "".join(rng.choices("ab", [3, 1], k=rng.randint(1, 30))) for _ in range(300)
    ):
        assert (encode_fn(text), count_fn(text)) == (
            reference.encode(text).ids,
            len(reference.encode(text)),
        )


def test_vocabulary_rejects_token_used_before_definition():
    with pytest.raises(ValueError, match="after using it"):
        Vocabulary(with_merges([["ab", "a"], ["a", "b"]]))


@pytest.mark.parametrize("name", [TOKENIZER, BYTE_TOKENIZER])
def test_matches_reference_on_short_sequences_of_letters_punctuation_and_whitespace(
    name,
):
    vocabulary = Vocabulary(content_of(name))
    reference = tools(content_of(name))[0]
    texts = ["".join(chars) for chars in product("aé×.\n \u00a0\u0301\u2028", repeat=4)]
    encode_fn = vocabulary.chunk_function(
        PrefixEncoder(vocabulary).encode,
        lambda token_id: [token_id],
        lambda ids: sum(ids, []),
    )
    actual = map_chunks(pa.array(texts), encode_fn, pa.list_(pa.int64())).to_pylist()
    assert [sum(ids, []) for ids in actual] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pair_cache_eviction_does_not_change_token_ids():
    vocabulary = Vocabulary(content_of(BYTE_TOKENIZER))
    word = "antidisestablishmentarianism" * 3
    expected = tools(content_of(BYTE_TOKENIZER))[0].encode(word).ids
    assert PrefixEncoder(vocabulary, max_verdicts=5).encode(word) == expected


def test_bounded_cache_respects_size_limit():
    bounded_cache = BoundedCache(int, max_bytes=300)
    assert [bounded_cache[digit] for digit in "0123456789"] == list(range(10)) and len(
        bounded_cache
    ) <= 3


@pytest.mark.parametrize("name", [TOKENIZER, BYTE_TOKENIZER])
def test_encodes_decodes_and_counts_edge_case_rows(spark, name):
    rows = EDGE_CASE_ROWS + EDGE_CASE_ID_ROWS
    path = resolve_tokenizer_path(name)
    expected = [(doc_id, *expected_round_trip(name, text)) for doc_id, text in rows]
    assert_same_rows(
        decode(encode(make_documents_df(spark, rows), path), path).collect(), expected
    )
    assert_same_rows(
        round_trip(make_documents_df(spark, rows), path).collect(), expected
    )
    counts = [
        (doc_id, len((text or "").encode()), row[1])
        for (doc_id, text), row in zip(rows, expected)
    ]
    assert_same_rows(
        count_tokens(make_documents_df(spark, rows), path).collect(), counts
    )
    if name == BYTE_TOKENIZER:
        assert [row[3] for row in expected] == [text or "" for _, text in rows]


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark):
    ids = [15496, 4_000_000_000, 127, 995]
    rows = [(1, 4, struct.pack("<4I", *ids)), (2, None, None)]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, token_ids binary"
    ).coalesce(1)
    decoded_df = decode(encoded_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert dict(decoded_df.select("doc_id", "text").collect()) == {
        1: "Hello\ufffd world",
        2: "",
    }


def test_queries_match_reference_on_sample(spark, sample_dir):
    expected = [
        (doc_id, text, *expected_round_trip(TOKENIZER, text))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    digests = [
        (
            doc_id,
            count,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, _, count, ids, decoded in expected
    ]
    assert_same_rows(bpe_round_trip(spark, sample_dir).collect(), digests)
    counts = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count, *_ in expected
    ]
    assert_same_rows(document_token_counts(spark, sample_dir).collect(), counts)
