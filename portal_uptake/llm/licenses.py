"""Detect license texts in documents with MinHash LSH over sliding windows, using built-in Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from portal_uptake.llm.documents import select_texts
from portal_uptake.llm.license_notices import build_catalogue
from portal_uptake.operators.joins import Lookup, join_lookup
from portal_uptake.session import store

_SHINGLE_WORDS = 3
_ROWS_PER_BAND = 2


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notices, full texts and SPDX tags as a DataFrame of ``license`` and ``text``."""
    rows = [struct(lit(name), lit(text)) for name, text in build_catalogue()]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .toDF("license", "text")
    )


def required_band_count(min_containment: float, max_false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to meet ``max_false_negative_rate`` for the least similar valid match.

    A window is less than four times as long as its template. If it contains a fraction c of the template's shingles,
    their Jaccard similarity is therefore above c / (5 - c), provided that the template has no duplicate shingles.
    """
    collision_prob = (min_containment / (5 - min_containment)) ** _ROWS_PER_BAND
    return math.ceil(math.log(max_false_negative_rate) / math.log1p(-collision_prob))


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    max_false_negative_rate: float = 0.001,
) -> DataFrame:
    """Match documents against ``templates`` (``license``, ``text``), returning one row per document and license found.

    Texts are compared as 3-word shingles, ignoring case and punctuation. Templates are bucketed by length, rounded up
    to a power of two. Each text is scanned with sliding windows of twice that length and 50% overlap, so any occurrence
    fits entirely in one window. Candidate templates are retrieved by the LSH bands of a window's MinHash signature.
    Their ``containment``, the exact fraction of the template's shingles in the window, must be at least
    ``min_containment``. ``first_word`` is the zero-based word offset of the first license shingle in the best window.

    A match is dropped if a better one covers all its shingles, so a version 3 notice is not also reported as
    version 2. Templates with a null license or fewer than three words never match. Rows that share an id, including
    null, are searched separately and reported under that id. Null or empty documents have no matches, and tied
    licenses are all reported.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    shingled_templates = store(
        _with_shingles(templates.select("license", "text").dropna())
        .select(
            "license",
            F.pow(2, ceil(log2(size("shingles")))).cast("int").alias("stride"),
            array_distinct("shingles").alias("wanted"),
        )
        .distinct()
        .withColumn("template", xxhash64("license", "stride", "wanted"))
    )
    # Filter after storing the table. Otherwise, predicate pushdown would re-tokenize each text once per word.
    shingled_templates = shingled_templates.filter(size("wanted") > 0)
    windows = store(_build_candidate_windows(docs, shingled_templates, min_containment))

    # The same notices appear in many documents, so deduplicate windows before the lookup.
    distinct_windows = store(windows.select("content", "stride", "shingles").distinct())
    n_bands = required_band_count(min_containment, max_false_negative_rate)
    template_bands = shingled_templates.select(
        "template", _explode_lsh_bands(col("wanted"), n_bands)
    )
    collisions = join_lookup(
        distinct_windows.select(
            "content", _explode_lsh_bands(col("shingles"), n_bands)
        ),
        template_bands,
        ["band"],
    )
    candidates = (
        collisions.select("content", "template")
        .distinct()
        .join(distinct_windows.drop("stride"), "content")
    )
    verified = (
        Lookup.of(shingled_templates)
        .join_to(candidates, ["template"])
        .withColumn("shared", array_intersect("wanted", "shingles"))
        .select(
            "content",
            "license",
            "template",
            "shared",
            (size("shared") / size("wanted")).alias("containment"),
        )
        .filter(col("containment") >= min_containment)
    )
    return _select_best_matches(
        join_lookup(
            windows.select("doc_id", "first_word", "content"), verified, ["content"]
        )
    )


def _with_shingles(texts: DataFrame) -> DataFrame:
    words = col("words")

    def hash_shingle(word: Column, start: Column) -> Column:
        return xxhash64(
            word, *(words[start + offset] for offset in range(1, _SHINGLE_WORDS))
        )

    first_words = F.slice(words, 1, greatest(size(words) - _SHINGLE_WORDS + 1, lit(0)))
    return (
        texts.withColumn(
            "words", regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
        )
        .withColumn("shingles", transform(first_words, hash_shingle))
        .drop("text", "words")
    )


def _build_candidate_windows(
    docs: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Return the windows that could contain a template, with their ``shingles`` and a ``content`` hash of them.

    Shingles that appear in no template are dropped. This cannot lower a window's similarity to any template, and
    it keeps ordinary prose out of the shuffle.
    """
    vocabulary = (
        templates.groupBy("stride")
        .agg(F.min(size("wanted")).alias("smallest"))
        .join(templates, "stride")
    )
    vocabulary = vocabulary.select(
        "stride", "smallest", explode("wanted").alias("shingle")
    ).distinct()
    shingles = _with_shingles(
        select_texts(docs, xxhash64("text").alias("text_hash"))
    ).select(
        "doc_id", "text_hash", posexplode_outer("shingles").alias("place", "shingle")
    )
    window_index = floor(col("place") / col("stride"))
    return (
        join_lookup(shingles, vocabulary, ["shingle"])
        .withColumn("window", explode(array(window_index - 1, window_index)))
        .groupBy("doc_id", "text_hash", "stride", "smallest", "window")
        .agg(
            sort_array(collect_set("shingle")).alias("shingles"),
            F.min("place").alias("first_word"),
        )
        .filter(size("shingles") / col("smallest") >= min_containment)
        .select(
            "doc_id",
            "first_word",
            "stride",
            "shingles",
            xxhash64("stride", "shingles").alias("content"),
        )
    )


def _explode_lsh_bands(shingles: Column, n_bands: int) -> Column:
    """Explode the MinHash signature into one row per LSH band. Only sets with the same ``stride`` can collide."""

    def min_hash(band: Column, row: int) -> Column:
        return array_min(
            transform(
                shingles, lambda shingle: xxhash64(band * _ROWS_PER_BAND + row, shingle)
            )
        )

    def hash_band(band: Column) -> Column:
        return xxhash64(
            "stride", band, *(min_hash(band, row) for row in range(_ROWS_PER_BAND))
        )

    return explode(transform(sequence(lit(0), lit(n_bands - 1)), hash_band)).alias(
        "band"
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Drop matches subsumed by a stronger match, then keep the best match per document and license."""
    strength = struct("containment", size("shared").alias("size"))
    match = struct(
        strength.alias("strength"),
        (-col("first_word")).alias("earliness"),
        "shared",
        "license",
    )
    best_per_template = matches.groupBy("doc_id", "template").agg(
        F.max(match).alias("match")
    )

    def is_not_subsumed(current: Column) -> Column:
        def subsumes(other: Column) -> Column:
            return (other["strength"] > current["strength"]) & (
                size(array_except(current["shared"], other["shared"])) == 0
            )

        return ~exists("matches", subsumes)

    return (
        best_per_template.groupBy("doc_id")
        .agg(collect_list("match").alias("matches"))
        .select("doc_id", explode(F.filter("matches", is_not_subsumed)).alias("match"))
        .groupBy("doc_id", "match.license")
        .agg(F.max("match").alias("match"))
        .select("doc_id", "match.*")
        .select(
            "doc_id",
            "license",
            "strength.containment",
            (-col("earliness")).alias("first_word"),
        )
    )
