"""Quality filters using built-in Spark functions: text statistics and per-host boilerplate removal."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from portal_uptake.llm.documents import sanitize_text, select_texts, replace_text
from portal_uptake.operators.joins import join_lookup
from portal_uptake.session import store

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of its words are in repeated trigrams. A line is boilerplate on a host if it appears in more than
    ``max_line_documents`` of the host's documents and in more than ``max_line_share`` of them. Only short lines recur
    by chance as a host grows, so for lines of at least ``long_line_words`` words the host's document count is capped
    at ``long_line_host_size``: by default, such a line is boilerplate on any host once it appears in six documents.
    A document that has lines removed is flagged as ``depleted`` if fewer than ``min_words_left`` words, or less than
    ``min_share_left`` of its words, remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_words_left: int = 20
    min_share_left: float = 0.3
    long_line_words: int = 4
    long_line_host_size: int = 500


def assess_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each document, remove its boilerplate and set the ``kept`` flag.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the original text,
    which determines ``base_failed``. ``n_removed_lines``, ``n_words_left`` and ``depleted`` describe ``clean_text``.

    Lines are compared after normalising case, whitespace and numbers. Identical texts count as one document, so exact
    duplicates do not turn a page into boilerplate. Lines shared by a group of near-duplicates are retained in the
    document with the smallest id, so the group is not dropped entirely. Null hosts are treated as a single host.
    Returns one row per input row, even for null or duplicate ids. A null or empty text has no words and fails.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    return _with_quality_metrics(docs, host_col, rules).drop("row")


def filter_by_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns preserved and boilerplate removed."""
    # Predicate pushdown would inline the metrics into a plain filter and recompute them for every reference.
    row_if_kept = explode(when(col("kept"), array(struct("row", "clean_text"))))
    return replace_text(
        _with_quality_metrics(docs, host_col, rules)
        .select(row_if_kept)
        .select("col.*"),
        col("clean_text"),
    )


def _with_quality_metrics(
    docs: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    key_cols = xxhash64(host_col).alias("host"), xxhash64(host_col, "text").alias(
        "page"
    )
    keyed_df = select_texts(docs, *key_cols, struct("*").alias("row"))
    # The row struct already contains the text, so drop the top-level column to avoid shuffling it twice.
    joined_df = join_lookup(
        keyed_df.drop("text"),
        _find_boilerplate_positions(keyed_df, rules),
        ["doc_id", "page"],
        "left",
    )
    tokenized_df = joined_df.withColumn("text", sanitize_text("row.text")).select(
        "row",
        "doc_id",
        "text",
        coalesce("removed", array()).alias("removed"),
        split("text", "\n").alias("lines"),
        regexp_extract_all("text", lit(_WORD), 0).alias("words"),
    )
    metrics_df = tokenized_df.select(
        "row",
        "doc_id",
        size("words").cast("long").alias("n_words"),
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        regexp_count("text", lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _evaluate_once(F.filter("lines", _has_word), _count_duplicates)
        .cast("long")
        .alias("n_dup_lines"),
        _count_words_in_repeated_trigrams(col("words"))
        .cast("long")
        .alias("n_repeat_words"),
        size("removed").cast("long").alias("n_removed_lines"),
        (size("words") - regexp_count(_concat_lines(col("removed")), lit(_WORD)))
        .cast("long")
        .alias("n_words_left"),
        _concat_lines(
            array_except(sequence(lit(0), size("lines") - 1), "removed")
        ).alias("clean_text"),
    )
    n_words = col("n_words")
    n_left = col("n_words_left")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_depleted = (n_left < n_words) & (
        (n_left < rules.min_words_left) | (n_left < rules.min_share_left * n_words)
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "depleted": is_depleted,
            "kept": ~base_failed & ~is_depleted,
        }
    )


def _find_boilerplate_positions(keyed_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line positions as ``removed``, for each ``doc_id`` and ``page`` that has any.

    Lines are shuffled as hashes, not text. Counts use map-side partial aggregation, so a very large host or a very
    common line does not cause skew.
    """
    lines_df = store(_hash_lines(keyed_df))
    page_count = count_distinct("page")
    repeated_df = (
        lines_df.groupBy("host", "line", "words")
        .agg(page_count.alias("n"))
        .filter(col("n") > rules.max_line_documents)
    )
    repeated_df = join_lookup(
        store(repeated_df),
        lines_df.groupBy("host").agg(page_count.alias("host_pages")),
        ["host"],
    )
    host_size = least(
        "host_pages",
        when(col("words") >= rules.long_line_words, rules.long_line_host_size),
    )
    frequent_df = repeated_df.filter(
        col("n") > rules.max_line_share * host_size
    ).select("host", "line")
    candidates_df = store(join_lookup(lines_df, frequent_df, ["host", "line"]))
    boilerplate_df = join_lookup(
        candidates_df,
        _find_canonical_lines(candidates_df, rules),
        ["page", "line"],
        "left_anti",
    )
    return boilerplate_df.groupBy("doc_id", "page").agg(
        collect_set("place").alias("removed")
    )


def _hash_lines(keyed_df: DataFrame) -> DataFrame:
    """Return each non-blank line's position (``place``), hash (``line``) and word counts (``words``, ``page_words``)."""

    def normalise_line(line: Column) -> Column:
        return trim(
            regexp_replace(
                regexp_replace(lower(line), f"{_SPACE}+", " "), "[0-9]+", "0"
            )
        )

    def summarise_line(line: Column) -> Column:
        n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
        return struct(
            xxhash64(line).alias("line"),
            when(line == "", 0).otherwise(n_spaces + 1).alias("words"),
        )

    key_cols = "doc_id", "host", "page"
    page_words = aggregate("lines.words", lit(0), lambda acc, count: acc + count)
    return (
        keyed_df.select(
            *key_cols,
            transform(
                transform(split("text", "\n"), normalise_line), summarise_line
            ).alias("lines"),
        )
        .select(*key_cols, "lines", page_words.alias("page_words"))
        .select(
            *key_cols, "page_words", posexplode_outer("lines").alias("place", "summary")
        )
        .select(*key_cols, "page_words", "place", "summary.*")
        .filter(col("words") > 0)
    )


def _find_canonical_lines(candidates_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each frequent ``line`` that is near-duplicate content, with the canonical ``page`` that retains it.

    A page is a near-duplicate if frequent lines account for most of its words. A line is near-duplicate content if at
    least two of the pages containing it, and a majority of them, are near-duplicates. Pages with fewer than
    ``min_words`` words are ignored.
    """
    pages = candidates_df.filter(col("page_words") >= rules.min_words).groupBy(
        "host", "page", "page_words"
    )
    pages = pages.agg(
        F.min("doc_id").alias("doc_id"),
        collect_set(struct("place", "line", "words")).alias("lines"),
    )
    is_near_duplicate = 2 * aggregate(
        "lines.words", lit(0), lambda acc, count: acc + count
    ) > col("page_words")
    return (
        pages.withColumn("copy", when(is_near_duplicate, struct("doc_id", "page")))
        .select("host", "copy", explode(array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(
            F.count("*").alias("pages"),
            F.count("copy").alias("copies"),
            F.min("copy").alias("original"),
        )
        .filter("copies > 1 AND 2 * copies > pages")
        .select("original.page", "line")
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting finds the duplicates in O(n log n)."""

    def hash_trigram(word: Column, start: Column) -> Column:
        return struct(
            xxhash64(word, words[start + 1], words[start + 2]).alias("hash"),
            start.alias("start"),
        )

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["hash"].isin(
                get(trigrams, index - 1)["hash"], get(trigrams, index + 1)["hash"]
            )

        return sort_array(F.filter(trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, index: least(start - get(starts, index - 1), lit(3))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return _evaluate_once(
        _evaluate_once(
            sort_array(transform(first_words, hash_trigram)), find_duplicate_starts
        ),
        count_covered_words,
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _concat_lines(positions: Column) -> Column:
    return concat_ws(
        "\n", transform(positions, lambda position: col("lines")[position])
    )


def _has_word(line: Column) -> Column:
    return line.rlike(_WORD)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly or inside a loop."""
    return transform(array(value), lambda x: func(x))[0]
