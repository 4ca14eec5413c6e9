"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

Candidate pairs are never materialized as rows. Documents with identical shingle sets are
deduplicated first. LSH buckets with the same minimum document id (the *leader*) form a
*neighbourhood*, so a text is shuffled once for all its comparisons in those buckets. Each task
compares the full shingle sets in one *tile*, a size-bounded subset of a neighbourhood, and returns
a spanning forest of the verified edges.

Most neighbourhoods fit in a single tile. Larger ones are first covered by overlapping random tiles,
which connects most members at linear cost. Members left outside the main component are then
compared with all other members, block by block, so no match is missed. When there are many such
members, as with pages that share boilerplate, `overlap_bound` first prunes those that cannot match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quotemill.llm.batches import (
    MIB,
    iter_block_slices,
    matrix_to_list_array,
    find_run_starts,
    text_or_empty,
)
from quotemill.llm.components import EDGE_SCHEMA, connected_components, union_find
from quotemill.llm.overlap_bound import filter_by_overlap_bound
from quotemill.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from quotemill.operators.joins import bloom_filter_by_keys
from quotemill.sources.scratch import materialize

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
_BLOCK_BYTES = MIB
_SHINGLES_PER_PRODUCT = 4096
_MAX_BROADCAST_IDS = 1_000_000
# Replicating a text to this many tiles costs about as much as finding its shared shingles.
_SMALL_NEIGHBOURHOOD_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block sizes for near-duplicate detection.

    A pair with Jaccard index s shares no bucket with probability (1 - s^band_slots)^bands: by
    default 5 in a million at the threshold, and 6 in a billion at 0.85. A block holds about
    `block_shingles` shingles or `block_documents` documents, and a tile holds twice as many.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 40
    band_slots: int = 6
    block_shingles: int = 500_000
    block_documents: int = 500

    def weight(self) -> Column:
        """Return a document's weight for block sizing, capped so that four fit in one block."""
        min_weight = self.block_shingles // self.block_documents
        max_weight = self.block_shingles // 4
        return F.greatest(F.least("n_shingles", F.lit(max_weight)), F.lit(min_weight))

    def blocks_for(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_shingles)


def group_near_duplicates(
    documents_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's minimum id) and kept for each row.

    Texts that are null or have no words have no shingles and never match. Rows with a null id never
    match, get a null component and are kept. Rows with the same id form one node with the edges of
    all their texts. Other columns are ignored, and empty input produces empty output.
    """
    sketches_df, roots_df = _compute_sketches_and_roots(
        documents_df, config, id_column, text_column
    )
    component_id = F.coalesce("root", "doc_id")
    return sketches_df.join(roots_df, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows that `group_near_duplicates` marks as kept."""
    _, roots_df = _compute_sketches_and_roots(
        documents_df, config, id_column, text_column
    )
    duplicates_df = _broadcast_if_small(roots_df.select("node"))
    return documents_df.join(
        duplicates_df, documents_df[id_column] == duplicates_df["node"], "left_anti"
    )


def find_similar_pairs(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of non-empty sets whose exact Jaccard index is at least `threshold`."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort()
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(order))
    # Intersection sizes come from an incidence matrix product; only shared shingles need a column.
    set_indices = set_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    intersection = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, len(doc_freqs) - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(shingle_sets), width), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    is_match = (intersection * threshold.denominator >= union * threshold.numerator) & (
        intersection > 0
    )
    return np.nonzero(np.triu(is_match, 1))


def _compute_sketches_and_roots(
    documents_df: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    texts_df = documents_df.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    sketches_df = materialize(_compute_sketches(texts_df, config))
    valid_df = sketches_df.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    duplicates_df = materialize(_find_exact_duplicates(valid_df))
    deduplicated_df = valid_df.join(
        _broadcast_if_small(duplicates_df), ["doc_id", "fingerprint"], "left_anti"
    )
    members_df = materialize(_build_neighbourhoods(deduplicated_df, config))
    candidates_df = _broadcast_if_small(members_df.select("doc_id"))
    texts_df = materialize(
        texts_df.join(candidates_df, "doc_id", "left_semi").distinct()
    )

    block_count = config.blocks_for(F.sum("weight")).alias("blocks")
    large_groups_df = materialize(
        members_df.groupBy("leader").agg(block_count).filter(F.col("blocks") > 2)
    )
    edges_df = _verify_candidates(
        _build_initial_tiles(members_df, large_groups_df), texts_df, config
    )
    roots_df = connected_components(
        edges_df.union(duplicates_df.select("doc_id", "original"))
    )
    if large_groups_df.isEmpty():
        return sketches_df, roots_df
    large_members_df = members_df.join(large_groups_df, "leader", "left_semi")
    edges_df = _verify_candidates(
        _build_unmatched_tiles(large_members_df, roots_df, texts_df, config),
        texts_df,
        config,
    )
    return sketches_df, (
        roots_df
        if edges_df.isEmpty()
        else connected_components(roots_df.union(edges_df))
    )


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_block_slices(batch["text"], _BLOCK_BYTES):
                shingle_sets = compute_shingle_sets(
                    batch["text"][rows], config.shingle_words
                )
                signatures = compute_signatures(
                    shingle_sets, config.bands * config.band_slots
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_shingles": [
                            len(shingle_set) for shingle_set in shingle_sets
                        ],
                        "fingerprint": [
                            xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
                        ],
                        "buckets": matrix_to_list_array(
                            compute_band_keys(signatures, config.bands)
                        ),
                    }
                )

    return texts_df.mapInArrow(sketch_partition, _SKETCH_SCHEMA)


def _find_exact_duplicates(sketches_df: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as a lower id; `original` is the lowest such id."""
    originals_df = materialize(
        _min_id_per_shared_key(sketches_df, "fingerprint", "original")
    )
    duplicates_df = sketches_df.join(originals_df, "fingerprint").filter(
        F.col("doc_id") > F.col("original")
    )
    return duplicates_df.select("doc_id", "fingerprint", "original")


def _build_neighbourhoods(
    sketches_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return distinct (leader, doc_id, weight) rows for documents that share an LSH bucket."""
    buckets_df = sketches_df.select(
        "doc_id", config.weight().alias("weight"), F.explode("buckets").alias("bucket")
    )
    leaders_df = materialize(_min_id_per_shared_key(buckets_df, "bucket", "leader"))
    candidates_df = bloom_filter_by_keys(buckets_df, leaders_df, ["bucket"])
    return (
        candidates_df.join(leaders_df, "bucket")
        .select("leader", "doc_id", "weight")
        .distinct()
    )


def _min_id_per_shared_key(
    df: DataFrame, key_column: str, output_column: str
) -> DataFrame:
    """Return the minimum id for each key that has multiple distinct ids.

    Materializing the result lets downstream joins split skewed keys.
    """
    id_ranges_df = df.groupBy(key_column).agg(
        F.min("doc_id").alias(output_column), F.max("doc_id").alias("last")
    )
    return id_ranges_df.filter(F.col(output_column) < F.col("last")).drop("last")


def _build_initial_tiles(
    members_df: DataFrame, large_groups_df: DataFrame
) -> DataFrame:
    """Assign each member one tile, or up to two random tiles if its neighbourhood is large."""
    tile_count = F.coalesce("blocks", F.lit(1))
    tile_ids = [
        F.pmod(F.xxhash64("leader", "doc_id", F.lit(salt)), tile_count)
        for salt in range(2)
    ]
    return members_df.join(large_groups_df, "leader", "left").select(
        "doc_id",
        F.col("doc_id").alias("node"),
        "leader",
        F.array_distinct(F.array(*tile_ids)).alias("tiles"),
    )


def _build_unmatched_tiles(
    members_df: DataFrame,
    roots_df: DataFrame,
    texts_df: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Build tiles comparing each member outside the main component with its whole neighbourhood."""
    members_df = materialize(
        members_df.join(roots_df, F.col("doc_id") == F.col("node"), "left").select(
            "leader", "doc_id", "weight", F.coalesce("root", "doc_id").alias("node")
        )
    )
    split_groups_df = _find_split_neighbourhoods(members_df, config)
    oversized_df = split_groups_df.filter(F.col("outer") > _SMALL_NEIGHBOURHOOD_BLOCKS)
    if not oversized_df.isEmpty():
        candidates_df = members_df.join(oversized_df, "leader", "left_semi")
        candidates_df = filter_by_overlap_bound(
            candidates_df, texts_df, config.shingle_words, config.threshold
        )
        members_df = materialize(
            members_df.join(oversized_df, "leader", "left_anti").unionByName(
                candidates_df
            )
        )
        split_groups_df = _find_split_neighbourhoods(members_df, config)
    # Outer blocks (outside the main component) are numbered first. A tile pairs one with any block.
    outer_blocks = F.col("outer")
    total_blocks = F.col("outer") + F.col("inner")
    is_main = F.col("node") == F.col("main")
    doc_hash = F.xxhash64("doc_id")
    block_id = F.when(
        is_main, outer_blocks + F.pmod(doc_hash, F.col("inner"))
    ).otherwise(F.pmod(doc_hash, outer_blocks))
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_main, outer_blocks).otherwise(total_blocks) - 1
    )
    tile_ids = F.transform(
        paired_blocks,
        lambda other: F.least(block_id, other) * total_blocks
        + F.greatest(block_id, other),
    )
    return members_df.join(split_groups_df, "leader").select(
        "doc_id", "node", "leader", tile_ids.alias("tiles")
    )


def _find_split_neighbourhoods(
    members_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find neighbourhoods that span multiple connected components.

    `main` is the largest component by weight, `inner` is its block count, and `outer` is the block
    count of the remaining components.
    """
    return materialize(
        members_df.groupBy("leader", "node")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("weight", "node"))["node"].alias("main"),
            config.blocks_for(F.sum("weight") - F.max("weight")).alias("outer"),
            config.blocks_for(F.max("weight")).alias("inner"),
        )
        .filter(F.col("outer") > 0)
    )


def _verify_candidates(
    assignments_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the `node`s of documents that share a tile and meet the threshold."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        left, right = find_similar_pairs(shingle_sets, config.threshold)
        nodes = tile["node"].to_numpy()
        return pa.Table.from_batches([union_find(nodes[left], nodes[right])])

    # Materialize, because a second Python UDF in the same task would need a second worker process.
    return materialize(
        assignments_df.join(texts_df, "doc_id")
        .select("leader", F.explode("tiles").alias("tile"), "node", "text")
        .groupBy("leader", "tile")
        .applyInArrow(build_spanning_forest, EDGE_SCHEMA)
    )


def _broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Count `ids_df` and broadcast it if small, to avoid shuffling the wide side of a join."""
    return F.broadcast(ids_df) if ids_df.count() <= _MAX_BROADCAST_IDS else ids_df
