"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., 2017).

The shingle hash space is range-partitioned into fragments, and each document's set is split into one segment per
fragment. Intersection sizes are computed per fragment and summed per pair, so no row ever holds two full sets.

Candidate pairs are pruned by prefix filtering. With each set's shingles ordered by ascending corpus frequency, two
similar sets must share a shingle early enough that the remaining ones can still reach the threshold. This has no false
negatives, and it prunes pairs that only share a frequent line or passage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
)
from xxhash import xxh3_128_hexdigest

from portal_uptake.llm.arrays import hash_windows, mark_run_starts, hash_words
from portal_uptake.llm.documents import (
    Columns,
    rows_to_columns,
    map_blocks,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from portal_uptake.llm.packed_tables import (
    Block,
    to_count_entries,
    look_up,
    with_block_id,
    only_repeated,
    pack,
    reduce_by_key,
    unpack,
)
from portal_uptake.operators.components import connected_components
from portal_uptake.operators.joins import Lookup, join_lookup
from portal_uptake.session import scratch_tables, store

MaterializeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two texts are linked if the Jaccard similarity of their shingle sets is at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased. A shorter text is a
    single shingle. A text without words has an empty set and is never linked. The number of ``fragments`` does not
    affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    fragments: int = 4

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.fragments > 0
        ):
            raise ValueError(f"Not a usable setting: {self}")


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Identical sets are deduplicated before the join. Each set is first compared with the centre (most typical set) of
    each of its rare shingles, which connects a cluster of near-duplicates using a linear number of pairs. All candidate
    pairs that are still unconnected are then compared, so no link that could change a component is missed.

    Rows with a null id are dropped, and for duplicate ids the row whose text sorts first is used. A null or empty text
    forms its own component, and the ``percent`` threshold is inclusive.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        join = _JaccardSelfJoin(
            select_texts(deduplicate_by_id(docs)), similarity, materialize
        )
        centre_pairs = materialize(join.pairs_with_centres())
        centre_links = materialize(join.links(centre_pairs))
        cross_pairs = join.pairs_across(
            materialize(connected_components(centre_links))
        ).subtract(centre_pairs)
        components = materialize(
            connected_components(
                centre_links.unionByName(join.links(materialize(cross_pairs)))
            )
        )

        min_ids = components.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        labels = join_lookup(components, min_ids, ["component"]).selectExpr(
            "node AS representative", "component_id"
        )
        members = join_lookup(join.members, labels, ["representative"], "left")
        component_id = coalesce("component_id", "representative").alias("component_id")
        return store(members.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and a mapping from documents to their sets.

    The links have columns ``a``, ``b``, ``shared`` and ``jaccard``. Each endpoint is the smallest id with that set, and
    the second DataFrame maps every ``doc_id`` to this ``representative``. The number of links is quadratic in the size
    of a near-duplicate cluster, so prefer ``near_duplicate_classes`` unless you need the links themselves. Null and
    duplicate ids are handled as in that function.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        join = _JaccardSelfJoin(
            select_texts(deduplicate_by_id(docs)), similarity, materialize
        )
        empty_components = docs.sparkSession.range(0).selectExpr(
            "id AS node", "id AS component"
        )
        return store(
            join.links(materialize(join.pairs_across(empty_components)))
        ), store(join.members)


def count_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count the documents linked to each ``doc_id`` as ``n_links``, given the output of ``find_similar_pairs``.

    Exact duplicates each count once, but are applied as weights instead of being expanded into pairs. A text without
    words has no links.
    """
    non_empty = members.filter("n_shingles > 0")
    copy_counts = store(
        non_empty.groupBy("representative").agg(count("*").alias("copies"))
    )
    edges = links.selectExpr("stack(2, a, b, b, a) AS (representative, partner)")
    neighbour_counts = (
        Lookup.of(copy_counts.toDF("partner", "copies"))
        .join_to(edges, ["partner"])
        .drop("partner")
    )
    duplicate_counts = copy_counts.withColumn("copies", col("copies") - 1)
    totals = (
        neighbour_counts.unionByName(duplicate_counts)
        .groupBy("representative")
        .agg(F.sum("copies").alias("n_links"))
    )
    with_counts = join_lookup(
        members, totals.filter("n_links > 0"), ["representative"], "left"
    )
    return with_counts.select("doc_id", coalesce("n_links", lit(0)).alias("n_links"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_classes`` component, preserving all columns."""
    components = near_duplicate_classes(docs, similarity)
    return exclude_ids(
        deduplicate_by_id(docs), components.filter(col("doc_id") != col("component_id"))
    )


class _JaccardSelfJoin:
    """Holds one self-join's materialized tables, and generates and verifies pairs ``(a, b)`` with ``a < b``."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, keep: MaterializeFn
    ) -> None:
        self._similarity, self._keep = similarity, keep
        sets = _summarize_sets(texts, similarity, keep)
        digests = (
            sets.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
        )
        sets = join_lookup(sets, digests.filter("n > 1"), ["digest"], "left")
        sets = sets.withColumn("representative", coalesce("first", "doc_id"))
        self.members = sets.select(
            "doc_id", col("size").alias("n_shingles"), "representative"
        )

        # A shingle's centre is the set in which it ranks earliest, i.e. the one with the fewest rarer shingles.
        probes = sets.filter("doc_id = representative").select(
            "doc_id", "size", inline("probes")
        )
        centre_order = struct(
            (col("size") - col("reach")) / col("size"), "doc_id", "size", "reach"
        )
        buckets = probes.groupBy("shingle").agg(
            F.min(centre_order).alias("centre"), count("*").alias("rows")
        )
        buckets = keep(buckets.filter("rows > 1 AND centre.reach >= centre.size"))
        centres = Lookup.of(buckets.select("shingle", *_alias_as_other("centre.")))
        self._probes = keep(centres.join_to(probes, ["shingle"], key_counts=buckets))

        candidate_texts = join_lookup(
            texts, self._probes.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        self._segments = keep(_segments(candidate_texts, similarity))

    def pairs_with_centres(self) -> DataFrame:
        return _select_candidate_pairs(self._probes)

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return candidate pairs that span two components, without generating pairs within a component."""
        probes = self._probes.select("shingle", "doc_id", "size", "reach")
        probes = Lookup.of(components.withColumnRenamed("node", "doc_id")).join_to(
            probes, ["doc_id"], "left"
        )
        probes = probes.withColumn("component", coalesce("component", "doc_id"))
        buckets = probes.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("mixed")
        )
        probes = self._keep(
            join_lookup(
                probes,
                buckets.filter("mixed").select("shingle"),
                ["shingle"],
                "left_semi",
            )
        )

        # The smaller set in a pair must have a ``reach`` of at least its own size.
        smaller = probes.filter("reach >= size").select(
            "shingle", col("component").alias("side"), *_alias_as_other()
        )
        component_bounds = smaller.groupBy("shingle", "side").agg(
            F.min("other_size").alias("least_size"),
            F.max("other_reach").alias("most_reach"),
        )
        candidate_probes = join_lookup(probes, component_bounds, ["shingle"]).filter(
            "component != side AND least(reach, size) >= least_size AND most_reach >= size"
        )
        return _select_candidate_pairs(
            Lookup.of(smaller).join_to(candidate_probes, ["shingle", "side"])
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment intersection sizes and return the pairs that meet the similarity threshold."""
        fragment = explode(sequence(lit(0), lit(self._similarity.fragments - 1))).alias(
            "fragment"
        )
        pair_fragments = joined = pairs.select("a", "b", fragment)
        for side in ("a", "b"):
            segments = Lookup(
                self._segments.toDF(
                    side, f"{side}_size", "fragment", f"{side}_shingles"
                ),
                is_small=False,
            )
            key_counts = pair_fragments.groupBy(side, "fragment").agg(
                count("*").alias("rows")
            )
            joined = segments.join_to(joined, [side, "fragment"], key_counts=key_counts)
        overlap = col("shared")
        union_size = col("a_size") + col("b_size") - overlap
        return (
            joined.groupBy("a", "b", "a_size", "b_size")
            .agg(
                F.sum(F.size(array_intersect("a_shingles", "b_shingles"))).alias(
                    "shared"
                )
            )
            .filter(100 * overlap >= self._similarity.percent * union_size)
            .select("a", "b", "shared", (overlap / union_size).alias("jaccard"))
        )


def _alias_as_other(prefix: str = "") -> list[Column]:
    return [
        col(prefix + name).alias(f"other_{name}")
        for name in ("doc_id", "size", "reach")
    ]


def _select_candidate_pairs(probe_matches: DataFrame) -> DataFrame:
    candidates = probe_matches.filter(
        "doc_id != other_doc_id AND reach >= other_size AND other_reach >= size"
    )
    return candidates.selectExpr(
        "least(doc_id, other_doc_id) AS a", "greatest(doc_id, other_doc_id) AS b"
    ).distinct()


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order."""
    word_hashes, lengths = hash_words(texts)
    window_hashes = hash_windows(word_hashes, shingle_words)
    sets = []
    for end, length in zip(np.cumsum(lengths).tolist(), lengths.tolist()):
        if length >= shingle_words:
            shingles = np.sort(window_hashes[end - length : end - shingle_words + 1])
        else:
            shingles = hash_windows(word_hashes[end - length : end], max(length, 1))
        sets.append(shingles[mark_run_starts(shingles)])
    return sets


def _summarize_sets(
    texts: DataFrame, similarity: SimilarityConfig, keep: MaterializeFn
) -> DataFrame:
    """Compute each shingle set's ``size``, ``digest`` and prefix-filter ``probes``.

    A probe is a shingle that could be the rarest one shared with a similar set, and its ``reach`` is the maximum size
    of such a set. Frequencies are counted on the leading hash bits, with the number of bits scaled to the corpus size.
    A collision can only add candidates.
    """
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    dropped_bits = np.uint64(max(62 - corpus_bytes.bit_length(), 1))
    percent = similarity.percent

    def shingle_block(block: pa.RecordBatch) -> Columns:
        sets = _build_shingle_sets(block["text"], similarity.shingle_words)
        return {
            "doc_ids": [block["doc_id"].to_pylist()],
            "sizes": [list(map(len, sets))],
            "digests": [list(map(xxh3_128_hexdigest, sets))],
            "shingles": [
                pack((np.concatenate(sets) >> dropped_bits).view(np.int64)[None])
            ],
        }

    def select_probes(
        shingles: np.ndarray, frequencies: np.ndarray
    ) -> list[tuple[int, int]]:
        size = len(shingles)
        n_singletons = int((frequencies == 0).sum())
        positions = np.arange(n_singletons, size * (100 - percent) // 100 + 1)[:size]
        if not len(positions):
            return []
        max_match_sizes = (size - positions) * (100 + percent) // percent - size
        return list(
            zip(
                shingles[np.argsort(frequencies, kind="stable")[positions]].tolist(),
                max_match_sizes.tolist(),
            )
        )

    def summarize_block(block: Block, counts: list[np.ndarray]) -> Columns:
        offsets = np.cumsum(block["sizes"])[:-1]
        probes = map(
            select_probes,
            np.split(unpack(block["shingles"])[0], offsets),
            np.split(counts[0][0], offsets),
        )
        return {
            "doc_id": block["doc_ids"],
            "size": block["sizes"],
            "digest": block["digests"],
            "probes": list(probes),
        }

    with scratch_tables(texts.sparkSession) as materialize_temp:
        schema = "doc_ids array<long>, sizes array<long>, digests array<string>, shingles binary"
        blocks = materialize_temp(
            with_block_id(map_blocks(texts, shingle_block, schema))
        )
        n_shingles = blocks.select(explode("sizes")).agg(F.sum("col")).first()[0] or 0
        repeated = reduce_by_key(
            blocks,
            lambda block: to_count_entries(unpack(block["shingles"])),
            n_shingles,
            finish=only_repeated,
        )
        schema = "doc_id long, size long, digest string, probes array<struct<shingle long, reach long>>"
        return keep(
            look_up(
                blocks,
                [repeated],
                lambda block: [unpack(block["shingles"])],
                summarize_block,
                schema,
            )
        )


def _segments(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each shingle set by hash range and return one row per non-empty segment."""
    boundaries = np.array(
        [(i << 64) // similarity.fragments for i in range(1, similarity.fragments)],
        np.uint64,
    )

    def split_into_segments(block: pa.RecordBatch) -> Columns:
        rows = [
            (doc_id, len(shingles), fragment, segment.view(np.int64))
            for doc_id, shingles in zip(
                block["doc_id"].to_pylist(),
                _build_shingle_sets(block["text"], similarity.shingle_words),
            )
            for fragment, segment in enumerate(
                np.split(shingles, np.searchsorted(shingles, boundaries))
            )
            if len(segment)
        ]
        return rows_to_columns(rows, "doc_id", "size", "fragment", "shingles")

    return map_blocks(
        texts,
        split_into_segments,
        "doc_id long, size long, fragment int, shingles array<long>",
    )
