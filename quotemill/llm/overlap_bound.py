"""A Jaccard upper bound that safely prunes near-duplicate candidates without pairwise comparisons.

Pages that share boilerplate hash to the same buckets even though few are near-duplicates. A shingle
is *shared* if it occurs in more than one component, and *exclusive* otherwise. For documents in
different components, the intersection contains only shared shingles and the union includes the
exclusive shingles of both. Their Jaccard index is thus at most shared(a) / (size(a) + exclusive(b)).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import MIB, list_array, map_texts, lengths_to_offsets
from quotemill.llm.superminhash import compute_shingle_sets
from quotemill.operators.joins import join_lookup
from quotemill.sources.scratch import materialize


def filter_by_overlap_bound(
    members_df: DataFrame, texts_df: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the members (leader, doc_id, node) that may match another `node` with the same leader.

    `texts_df` has columns (doc_id, text). The cost is linear in the members' total shingle count.
    """
    shingle_sets_df = _compute_shingles(
        members_df.select("doc_id", "node").distinct(), texts_df, shingle_words
    )
    shingles_df = shingle_sets_df.select(
        "doc_id",
        "node",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_flags_df = shingles_df.groupBy("shingle").agg(
        (F.min("node") < F.max("node")).alias("is_shared")
    )
    shared_df = materialize(shingle_flags_df.filter("is_shared").select("shingle"))

    def can_meet_threshold(other_exclusive_count: Column | int) -> Column:
        union = F.col("size").cast("long") + other_exclusive_count
        return F.col("shared") * threshold.denominator >= union * threshold.numerator

    # Texts with the same id and size are counted together, which can only loosen their bound.
    overlaps_df = shingles_df.join(shared_df, "shingle", "left_semi").groupBy(
        "doc_id", "size"
    )
    overlaps_df = overlaps_df.agg(F.count("*").alias("shared")).filter(
        can_meet_threshold(0)
    )
    candidates_df = materialize(members_df.join(overlaps_df, "doc_id"))
    exclusive_count = F.greatest(F.col("size") - F.col("shared"), F.lit(0))
    min_exclusive_df = candidates_df.groupBy("leader").agg(
        F.min(exclusive_count).alias("fewest_own")
    )
    filtered_df = join_lookup(candidates_df, min_exclusive_df, ["leader"]).filter(
        can_meet_threshold(F.col("fewest_own"))
    )
    return filtered_df.select(*members_df.columns).distinct()


def _compute_shingles(
    nodes_df: DataFrame, texts_df: DataFrame, shingle_words: int
) -> DataFrame:
    def build_shingle_lists(texts: pa.Array) -> pa.ListArray:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets])
        return list_array(offsets, np.concatenate(shingle_sets).view(np.int64))

    shingles = map_texts("text", build_shingle_lists, "array<long>", MIB).alias(
        "shingles"
    )
    return materialize(
        nodes_df.join(texts_df, "doc_id").select("doc_id", "node", shingles)
    )
