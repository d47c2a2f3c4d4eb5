"""Tests for the Katz backoff model against a recursive reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col

from portal_uptake.llm.katz import good_turing_discounts, score, train, train_and_score
from portal_uptake.llm.katz_files import load_model, save_model
from portal_uptake.llm.queries import katz_scores
from portal_uptake.session import ROWS_PER_TASK, temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_words,
    read_sample_rows,
)
from tests.support import assert_same_rows

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.frequencies = Counter(
            (len(key), count)
            for key, word_counts in self.after.items()
            for count in word_counts.values()
        )
        self.weights = cache(self.total_and_weight)

    def steps(self, text):
        tokens = [START] * (self.order - 1) + lower_words(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def discounted(self, context, count):
        n = {c: self.frequencies[len(context), c] for c in range(1, 7)}
        if count > 5 or n[1] in (0, 6 * n[6]):
            return count
        factor = ((count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return count * factor if 0 < factor < 1 else count

    def total_and_weight(self, context):
        word_counts = self.after[context]
        discounted_total = sum(
            self.discounted(context, count) for count in word_counts.values()
        )
        total = word_counts.total() + (discounted_total == word_counts.total())
        return total, (1 - discounted_total / total) / (
            1
            - sum(
                self.probability(context[1:], word) for word in word_counts if context
            )
        )

    def probability(self, context, word):
        total, backoff_weight = self.weights(context)
        if count := self.after[context][word]:
            return self.discounted(context, count) / total
        return backoff_weight * (self.probability(context[1:], word) if context else 1)

    def row(self, text):
        ngrams = self.steps(text)
        unigram_counts = self.after[()]
        add_one_total = unigram_counts.total() + len(unigram_counts) + 1
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            sum(
                math.log10((unigram_counts[word] + 1) / add_one_total)
                for _, word in ngrams
            ),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def zipf_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 40)))
        for _ in range(count)
    ]


def test_total_discount_equals_singleton_count():
    frequencies = [0, 1000, 300, 140, 80, 50, 35]
    factors = good_turing_discounts(frequencies)
    assert sum(
        (1 - factors[count]) * count * frequencies[count] for count in range(7)
    ) == pytest.approx(1000)
    assert good_turing_discounts([0] * 7).tolist() == [1] * 7


def test_reference_probabilities_sum_to_one():
    model = ReferenceKatz(zipf_texts(1, 100), 3)
    for context in [*list(model.after)[:150], ("w1", "never seen")]:
        assert sum(
            model.probability(context, word) for word in [*model.after[()], UNKNOWN]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_partitioned_model_scores_match_reference(spark, tmp_path, order):
    train_rows = [*enumerate(zipf_texts(1, 300), start=100), *EDGE_CASE_ROWS[:-1]]
    eval_rows = [
        *train_rows,
        *enumerate(zipf_texts(2, 50), start=1000),
        EDGE_CASE_ROWS[-1],
        *EDGE_CASE_ID_ROWS,
    ]
    with temporary_settings(spark, {ROWS_PER_TASK: "100"}):
        save_model(train(make_documents_df(spark, train_rows), order), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert model.levels[-1].counts.partitions > 1
    reference = ReferenceKatz([text for _, text in train_rows], order)
    assert_same_rows(
        score(make_documents_df(spark, eval_rows), model).collect(),
        [(doc_id, *reference.row(text)) for doc_id, text in eval_rows],
    )


def test_held_out_rows_are_scored_but_excluded_from_training(spark):
    train_rows = [*EDGE_CASE_ROWS[:-1], *EDGE_CASE_ID_ROWS]
    held_out_rows = list(enumerate(zipf_texts(2, 50), start=1000))
    _, scores_df = train_and_score(
        make_documents_df(spark, train_rows + held_out_rows),
        col("doc_id").between(1000, 2000),
    )
    reference = ReferenceKatz([text for _, text in train_rows], 2)
    assert_same_rows(
        scores_df.collect(),
        [(doc_id, *reference.row(text)) for doc_id, text in train_rows + held_out_rows],
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scores_df = score(
        make_documents_df(spark, [(1, "some words"), (2, None)]),
        train(make_documents_df(spark, [])),
    )
    assert_same_rows(scores_df.collect(), [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)])


def test_katz_scores_query_on_sample_data(spark, sample_dir):
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    reference = ReferenceKatz([text for _, held_out, text in rows if not held_out], 2)
    train_tokens = reference.after[()].total()
    expected = [
        (doc_id, held_out, train_tokens, *reference.row(text))
        for doc_id, held_out, text in rows
    ]
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert_same_rows(
        katz_scores(spark, sample_dir).select(*columns).collect(), expected
    )
