"""Check the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from portal_uptake.llm.jaccard_join import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
)
from portal_uptake.llm.queries import jaccard_classes
from portal_uptake.session import BROADCAST_BYTES, ROWS_PER_TASK, temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_words,
    deduplicate_by_id,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def shingle_sets(rows, shingle_size):
    tokens_by_id = {doc_id: lower_words(text) for doc_id, text in rows}
    return {
        doc_id: frozenset(
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        )
        for doc_id, tokens in tokens_by_id.items()
    }


def all_links(shingles_by_id, threshold_pct):
    for (a, x), (b, y) in combinations(sorted(shingles_by_id.items()), 2):
        if 100 * min(len(x), len(y)) >= threshold_pct * max(len(x), len(y), 1):
            overlap = len(x & y)
            if 100 * overlap >= threshold_pct * (len(x) + len(y) - overlap):
                yield a, b, overlap, overlap / (len(x) + len(y) - overlap)


def brute_force(rows, similarity):
    shingles_by_id = shingle_sets(rows, similarity.shingle_words)
    classes = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for a, b, *_ in all_links(shingles_by_id, similarity.percent):
        merged = classes[a] | classes[b]
        classes |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(classes[doc_id]))
        for doc_id, shingles in shingles_by_id.items()
    ]


def make_near_threshold_texts():
    """Generate rows near the similarity threshold: chained edits of a shared passage, plus small-vocabulary texts."""
    rng = random.Random(5)
    texts = [
        f"{random_text('passage', 40)} {random_text(seed, seed * 4)}".split()
        for seed in range(8)
    ]
    while len(texts) < 220:
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 3)] = rng.choices(
                "abAB", k=rng.randint(0, 2)
            )
        texts.append(edited)
    texts += [rng.choices("ab", k=rng.randint(1, 12)) for _ in range(60)]
    return list(zip(rng.sample(range(100, 1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(5, 80, 7), SimilarityConfig(1, 100, 1)],
    ids=str,
)
def test_classes_match_brute_force_on_edge_case_and_near_threshold_rows(
    spark, similarity
):
    rows = [*make_near_threshold_texts(), *EDGE_CASE_ROWS, *EDGE_CASE_ID_ROWS]
    actual = near_duplicate_classes(
        make_documents_df(spark, rows), similarity
    ).collect()
    assert_same_rows(actual, brute_force(deduplicate_by_id(rows), similarity))


def test_classes_match_brute_force_with_skewed_keys_and_broadcast_disabled(spark):
    rows = [
        *make_near_threshold_texts(),
        *((1000 + n, f"{random_text('hot', 90)} {n % 70}") for n in range(150)),
    ]
    with temporary_settings(spark, {ROWS_PER_TASK: "60", BROADCAST_BYTES: "0"}):
        assert_same_rows(
            near_duplicate_classes(make_documents_df(spark, rows)).collect(),
            brute_force(rows, SimilarityConfig()),
        )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    shingles_by_id = shingle_sets(make_near_threshold_texts(), 3)
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingles_by_id.items(), reverse=True)
    }
    links_df, members_df = find_similar_pairs(
        make_documents_df(spark, make_near_threshold_texts()), SimilarityConfig(3, 70)
    )
    assert_same_rows(
        links_df.collect(),
        all_links({doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 70),
    )
    assert_same_rows(
        members_df.collect(),
        [
            (doc_id, len(shingles), canonical_ids[shingles])
            for doc_id, shingles in shingles_by_id.items()
        ],
    )


def test_link_counts_include_exact_duplicates(spark):
    texts = [text for _, text in make_near_threshold_texts()]
    rows = list(enumerate([*texts, *texts[::3], *texts[::7], None, "", ""]))
    degrees = Counter(
        doc_id for a, b, *_ in all_links(shingle_sets(rows, 5), 80) for doc_id in (a, b)
    )
    actual = count_links(*find_similar_pairs(make_documents_df(spark, rows))).collect()
    assert_same_rows(actual, [(doc_id, degrees[doc_id]) for doc_id, _ in rows])


def test_drop_near_duplicates_keeps_one_full_row_per_class(spark):
    tokens = random_text(1, 14).split()
    retained_rows = [
        (1, " ".join(tokens)),
        (4, " ".join(tokens[:10])),
        (5, None),
        (6, ""),
    ]
    dropped_rows = [
        retained_rows[0],
        (2, " ".join(tokens[:12])),
        (3, "\n".join(tokens)),
        (None, "no id"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            make_documents_df(spark, retained_rows + dropped_rows)
        ).collect(),
        make_documents_df(spark, retained_rows).collect(),
    )


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = brute_force(read_sample_rows(sample_dir), SimilarityConfig(4, 85))
    assert_same_rows(jaccard_classes(spark, sample_dir).collect(), expected)
