import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill.llm.queries import shuffle_into_shards
from quotemill.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    read_table_rows,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=7)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.backward(positions), indices)


def test_permutation_is_uncorrelated_across_positions_and_seeds():
    indices = np.arange(10_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, -1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )


def test_permutation_supports_random_access_in_large_corpus():
    permutation = FeistelPermutation(10**15)
    indices = np.array([0, 10**15 - 1])
    assert np.array_equal(permutation.forward(permutation.backward(indices)), indices)
    with pytest.raises(ValueError):
        permutation.forward(np.array([10**15]))


def test_slot_assignment_is_independent_of_partitioning(spark, setting):
    rows = [(None, "x", "c"), (4, "tie", "c"), (4, "tie", "c"), (4, "other", None)]
    rows += [(n * 37 % 101, text, "c") for n, text in enumerate(EDGE_CASE_TEXTS * 3)]
    schema = "doc_id long, text string, slot string"
    assigned = assign_shards(make_df(spark, rows, schema), 3).collect()
    with setting("spark.sql.shuffle.partitions", 3):
        repartitioned = assign_shards(
            make_df(spark, rows[::-1], schema).repartition(4), 3
        ).collect()
    assert Counter(assigned) == Counter(repartitioned)

    assigned.sort(key=lambda row: row.row_number)
    assert [row.doc_id for row in assigned] == [
        None,
        *sorted(row[0] for row in rows[1:]),
    ]
    positions = np.array([row.slot * 3 + row.shard for row in assigned])
    assert FeistelPermutation(len(rows)).backward(positions).tolist() == list(
        range(len(rows))
    )


def test_skewed_keys_and_duplicate_rows_are_spread_across_partitions(spark):
    rows = (
        [(n, "x") for n in range(2000)]
        + [(7, str(n)) for n in range(2000)]
        + [(9, None)] * 2000
    )
    results = []
    for input_rows in (rows, rows[::-1]):
        assigned_df = assign_shards(
            make_df(spark, input_rows, "doc_id long, text string"), 4
        )
        actual = assigned_df.withColumn("task", F.spark_partition_id()).collect()
        assert max(Counter(row.task for row in actual).values()) < len(rows) / 5
        results.append(sorted((row.row_number, row.doc_id, row.text) for row in actual))
    assert results[0] == results[1]
    assert [row[:2] for row in results[0]] == list(
        enumerate(sorted(row[0] for row in rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 16).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, ["text"] * 41), 2),
        str(tmp_path / "shards"),
    )
    for shard, size in enumerate([21, 20]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_shuffle_distributes_all_documents_evenly_across_sixteen_shards(
    spark, tiny_dir
):
    result = shuffle_into_shards(spark, tiny_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(tiny_dir, "documents")
    }
    assert sorted(row.slot * 16 + row.shard for row in result) == list(
        range(len(texts))
    )
    assert {
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in result
    } == {
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
