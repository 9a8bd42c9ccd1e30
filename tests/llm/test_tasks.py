import pytest

from driptide.llm.tasks import repartition_for_parallelism
from driptide.workspace import stage_to_parquet


@pytest.mark.parametrize(
    ("n_rows", "n_files", "is_dealt"),
    [(60_000, 1, True), (60_000, 2, False), (100, 1, False), (0, 1, False)],
)
def test_repartitions_only_when_cores_would_be_idle(spark, n_rows, n_files, is_dealt):
    input_df = stage_to_parquet(
        spark.range(0, n_rows, 1, n_files).selectExpr("sha2(string(id), 256) AS text")
    )
    result_df = repartition_for_parallelism(input_df)
    assert (result_df is not input_df) == is_dealt
    assert result_df.count() == n_rows
