"""Queries that run each operator on a data directory's full ``documents`` table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from portal_uptake.llm.bpe_encoding import round_trip
from portal_uptake.llm.bpe_vocabulary import resolve_tokenizer_path
from portal_uptake.llm.decontamination import find_leaks
from portal_uptake.llm.jaccard_join import SimilarityConfig, near_duplicate_classes
from portal_uptake.llm.katz import train_and_score
from portal_uptake.llm.licenses import load_builtin_templates, find_licenses
from portal_uptake.llm.quality import assess_quality
from portal_uptake.llm.secret_scan import (
    LEARNED_KIND,
    PATTERNS,
    find_secrets,
    label_examples,
    learn_formats,
)
from portal_uptake.llm.sharding import assign_shards
from portal_uptake.llm.substring_dedup import remove_repeated_substrings
from portal_uptake.llm.token_counts import count_tokens
from portal_uptake.operators.joins import join_null_safe
from portal_uptake.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 8


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts in the same shard."""
    assignments_df = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    # Size-based balancing does not define how documents are reassigned when a shard is added.
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using the fixed patterns and formats learned from their matches."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_secrets(
        docs, learn_formats(label_examples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(LEARNED_KIND)).cast("long").alias(f"n_{LEARNED_KIND}"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, units or names."""
    docs = read_table(spark, data_dir, "documents")
    leaks_df = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    totals_df = leaks_df.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.sum("matched_tokens").alias("matched_tokens")
    )
    joined_df = join_null_safe(
        docs.select("doc_id"), totals_df, ["doc_id"], "left"
    ).fillna(0, ["n_items", "matched_tokens"])
    return joined_df.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "matched_tokens",
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff model, holding out about one seventh of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    model, scores_df = train_and_score(docs, is_held_out)
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that are too short, repetitive or mostly boilerplate."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = assess_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_removed_lines", "n_words_left"
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 85% Jaccard similarity over 4-word shingles."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=85),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings from each document and return a digest of the remaining content."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses matched in each document by notice, text or tag, with the maximum containment score."""
    docs = read_table(spark, data_dir, "documents")
    matches_by_doc = find_licenses(docs, load_builtin_templates(spark)).groupBy(
        "doc_id"
    )
    matches_by_doc = matches_by_doc.agg(
        sort_array(collect_list("license")).alias("names"),
        F.max("containment").alias("containment"),
    )
    licenses = coalesce("names", array())
    return join_null_safe(
        docs.select("doc_id"), matches_by_doc, ["doc_id"], "left"
    ).select(
        "doc_id",
        size(licenses).cast("long").alias("n_licenses"),
        licenses.alias("licenses"),
        "containment",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


QUERIES = (
    bpe_round_trip,
    balanced_shards,
    secret_spans,
    benchmark_leaks,
    katz_scores,
    quality_verdicts,
    jaccard_classes,
    repeated_substrings,
    document_licenses,
    document_token_counts,
)
