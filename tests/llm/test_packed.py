import numpy as np
import pytest

from driptide.llm import packed
from driptide.llm.packed import Buckets, scatter_to_buckets
from tests.llm.texts import make_documents_df


@pytest.mark.parametrize("buckets", [Buckets(27, 1), Buckets(3, 3)])
def test_records_reach_correct_bucket_regardless_of_shuffle_rounds(spark, buckets):
    def scatter(ids):
        yield buckets.scatter(ids.to_numpy().astype(np.uint64), -ids.to_numpy())

    def collect_sorted_ids(values):
        return [[np.sort(-values)]]

    gathered_df = buckets.gather(
        scatter_to_buckets(spark.range(0, 500, 1, 5), scatter),
        collect_sorted_ids,
        "v array<bigint>",
    )
    assert sorted(row.v for row in gathered_df.collect()) == [
        [*range(n, 500, 27)] for n in range(27)
    ]


def test_larger_corpus_adds_shuffle_rounds_instead_of_shrinking_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(packed, "BLOCK_BYTES", 10)
    assert Buckets.for_texts(make_documents_df(spark, [(1, "x" * 5_000)])) == Buckets(
        501, 1
    )
    assert Buckets.for_texts(make_documents_df(spark, [(1, "x" * 50_000)])) == Buckets(
        71, 2
    )
