import pytest
from pyspark.sql import functions as F

from rooftally.llm.sampling import bottom_k_sample, sampling_hash
from rooftally.operators.ranking import top_per_group
from rooftally.scratch import Scratch
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize("groups", [[], ["rare"]])
def test_bottom_k_sample_returns_rows_with_smallest_hashes(spark, groups):
    input_df = spark.range(20_000).select(
        "id", (F.col("id") < 30).alias("rare"), sampling_hash("id")
    )
    expected = collect_sorted_rows(
        top_per_group(input_df, groups, ["pick"], 100, "rank"), "id"
    )
    with Scratch(spark) as scratch:
        assert (
            collect_sorted_rows(bottom_k_sample(input_df, groups, 100, scratch), "id")
            == expected
        )
