from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from quotemill.llm.batches import splitmix64
from quotemill.llm.components import EDGE_SCHEMA, connected_components
from quotemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from quotemill.llm.overlap_bound import filter_by_overlap_bound
from quotemill.llm.queries import find_near_duplicate_groups
from quotemill.llm.superminhash import compute_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    read_table_rows,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (shared := shingles[a] & shingles[b])
        and 5 * len(shared) >= 4 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return sorted((n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles)


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_signatures_match_naive_superminhash():
    def compute_reference_signature(elements: np.ndarray, num_slots: int) -> list[int]:
        signature = [2**64 - 1] * num_slots
        for element in elements:
            permutation = list(range(num_slots))
            for rank, random_bits in enumerate(
                splitmix64(element ^ splitmix64(np.arange(num_slots))).tolist()
            ):
                swap_index = rank + ((random_bits >> 32) * (num_slots - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 32 | random_bits % 2**32
                )
        return signature

    sets = [splitmix64(np.arange(size) + 1000 * size) for size in (0, 1, 2, 9, 60, 900)]
    assert compute_signatures(sets, 32).tolist() == [
        compute_reference_signature(elements, 32) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = splitmix64(np.arange(800 * 60)).reshape(800, 60)
    estimates = (
        compute_signatures(unions[:, :45], 240)
        == compute_signatures(unions[:, 15:], 240)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 240)


def test_connected_components_on_path_star_and_random_graphs(spark, setting):
    rng = Random(4)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(400, 900)],
        (-5, -5),
        (-7, 350),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = connected_components(
            make_df(spark, edges, EDGE_SCHEMA).repartition(6)
        ).collect()
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_groups_edge_case_texts_and_pairs_at_threshold(spark):
    words = generate_text(1, 15).split()
    texts = [*EDGE_CASE_TEXTS, "", "TWICE\tthe  same\n", "É", "é", "a b", "a b"]
    texts += [" ".join(words[:12]), " ".join(words[:14]), " ".join(words[4:])]
    texts += [apply_random_edits(EDGE_CASE_TEXTS[9], 100, Random(1))]
    actual = group_near_duplicates(
        make_documents_df(spark, texts, "node", "root", "kept")
    ).collect()
    assert sorted(actual) == brute_force_groups(dict(enumerate(texts)), 5)
    assert sum(not row.kept for row in actual) == 4


def test_large_sparse_group_matches_brute_force_with_small_blocks(spark):
    rng, base_text = Random(2), generate_text(2, 150)
    texts = [apply_random_edits(base_text, rng.randint(1, 7), rng) for _ in range(150)]
    texts += [apply_random_edits(text, 2, rng) for text in texts[:80]]
    texts += [generate_text(3, 40)] * 100 + [
        f"{generate_text(4, 60)} {generate_text(n, 12)}" for n in range(10, 50)
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(shingle_words=4, block_documents=8)
    actual = group_near_duplicates(make_documents_df(spark, texts), config).collect()
    assert sorted(actual) == brute_force_groups(dict(enumerate(texts)), 4)


def make_boilerplate_texts(unique_word_counts: list[int]) -> list[str]:
    """Build texts with 80 shared five-word shingles, plus one unique shingle per unique word."""
    suffixes = (
        " ".join(f"w{n}x{k}" for k in range(count))
        for n, count in enumerate(unique_word_counts)
    )
    return [f"{generate_text(5, 84)} {suffix}" for suffix in suffixes]


def test_overlap_bound_keeps_pair_at_threshold_and_drops_pairs_below(spark):
    texts = make_boilerplate_texts([8, 12, 13, 21, 60])
    texts.append(texts[-1] + " edited")
    rows = [(0, doc_id, node) for doc_id, node in enumerate([0, 1, 2, 3, 4, 4])]
    members_df = make_df(spark, rows, "leader long, doc_id long, node long")
    filtered_df = filter_by_overlap_bound(
        members_df, make_documents_df(spark, texts), 5, Fraction(4, 5)
    )
    assert sorted(filtered_df.collect()) == rows[:2]


def test_groups_with_shared_boilerplate_match_brute_force(spark):
    texts = make_boilerplate_texts([*[11, 12, 13, 14, 20] * 50, 8])
    texts += [f"{text} edited" for text in texts[:40]]
    actual = group_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(block_documents=4)
    ).collect()
    assert sorted(actual) == brute_force_groups(dict(enumerate(texts)), 5)


def test_deduplication_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a", 1),
        (1, "a", 2),
        (1, "a", 2),
        (2, "a", 3),
        (2, "b", 4),
        (3, "b", 5),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, "doc_id long, text string, node int")
    )
    assert sorted(deduplicated_df.collect(), key=lambda row: row.node) == rows[:3]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_full_corpus_groups_match_brute_force(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")
    }
    actual = find_near_duplicate_groups(spark, tiny_dir).collect()
    assert sorted(actual) == brute_force_groups(texts, 4)
