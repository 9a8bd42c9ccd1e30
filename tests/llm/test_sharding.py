import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from driptide.llm import queries
from driptide.llm.sharding import assign_shards, shard_for_key
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_stored_rows,
    sort_canonically,
)


def count_shard_moves(spark, before, after, n_keys=40_000):
    shard_columns = [shard_for_key(col("id"), layout) for layout in (before, after)]
    return Counter(spark.range(n_keys).select(*shard_columns).collect())


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    move_counts = {
        pair: count
        for pair, count in count_shard_moves(spark, 16, 17).items()
        if pair[0] != pair[1]
    }
    assert {after for _, after in move_counts} == {16}
    assert sum(move_counts.values()) == pytest.approx(40_000 / 17, rel=0.1)


def test_keys_are_distributed_by_weight_and_move_only_from_reweighted_shard(spark):
    move_counts = count_shard_moves(
        spark, {2: 1.0, 5: 3.0, 9: 4.0}, {2: 1.0, 5: 3.0, 9: 0}
    )
    expected = {(2, 2): 5_000, (5, 5): 15_000, (9, 2): 5_000, (9, 5): 15_000}
    assert {tuple(pair): n for pair, n in move_counts.items()} == pytest.approx(
        expected, rel=0.06
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(col("id"), shards)


def test_shard_and_slot_assignments_depend_only_on_keys(spark):
    int_keys_df = spark.range(0, 500, 1, 7).selectExpr("int(id) AS doc_id")
    bigint_keys_df = spark.range(499, -1, -1, 2).toDF("doc_id")
    assert sort_canonically(
        assign_shards(int_keys_df, 4, range_bits=2)
    ) == sort_canonically(assign_shards(bigint_keys_df, 4))


def test_skewed_null_and_duplicate_keys_get_contiguous_slots(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 30),
        *[(7, "same")] * 900,
        *[(None, None)] * 400,
    ]
    extra_columns = {name: lit(name) for name in ("position", "rank", "slot")}
    result = assign_shards(
        make_documents_df(spark, rows, 5).withColumns(extra_columns), 3
    ).collect()
    assert sort_canonically(row[:4] for row in result) == sort_canonically(
        (*r, "position", "rank") for r in rows
    )
    assert len({(row.doc_id, row.shard) for row in result}) == len(dict(rows))
    assert_contiguous_slots(result)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 3).collect() == []


def test_report_contains_each_document_once(spark, medium_dir):
    result = queries.shard_assignment(spark, medium_dir).collect()
    documents = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in documents
    ]
    assert sort_canonically(row[:4] for row in result) == sort_canonically(expected)
    assert {row.shard for row in result} == set(range(16))
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(result)
