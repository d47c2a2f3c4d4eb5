"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last return
the columns of ``docs``. Each stage's output is written as Parquet and read back as the next stage's input.
Every stage handles long texts without truncation, passes through extra columns regardless of name, and returns
an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from portal_uptake.llm.bpe_encoding import round_trip
from portal_uptake.llm.bpe_vocabulary import resolve_tokenizer_path
from portal_uptake.llm.decontamination import drop_contaminated
from portal_uptake.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from portal_uptake.llm.quality import filter_by_quality
from portal_uptake.llm.queries import TOKENIZER
from portal_uptake.llm.secret_scan import label_examples, learn_formats, redact_secrets
from portal_uptake.session import scratch_tables, store
from portal_uptake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and drop null, short, repetitive and boilerplate-heavy texts."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Drop null ids and deduplicate repeated ids."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Texts without a secret are unchanged."""
    return redact_secrets(docs, learn_formats(label_examples(docs)))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` with SHA-256 digests of the ids and the decoded text. Null text is treated as empty."""
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("text", 256),
    }
    return (
        round_trip(docs, resolve_tokenizer_path(TOKENIZER))
        .withColumns(digests)
        .drop("text")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result.

    Each intermediate table is deleted once the next is written, so the shared directory holds at most two
    copies of the corpus.
    """

    def run_stages(
        num_stages: int, persist: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        with scratch_tables(spark) as scratch:
            return persist(stage(spark, run_stages(num_stages - 1, scratch), sf_dir))

    return run_stages(len(STAGES), store)
