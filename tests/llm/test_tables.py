import pytest

from greensward.llm.tables import sample_by_hash, apply_bloom_filter
from tests.support.compare import column, get_query_plan


def make_hashes(spark, count):
    return spark.range(count, numPartitions=2).selectExpr("id", "xxhash64(id) AS hash")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        make_hashes(spark, 300_000), make_hashes(spark, 100_000), "hash"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 and false_positives < 100
    assert "BroadcastHashJoin" in get_query_plan(filtered_df, "simple")


@pytest.mark.parametrize("rows", [0, 3, 50_000])
def test_sample_by_hash_returns_rows_with_smallest_hashes(spark, rows):
    df = make_hashes(spark, rows)
    expected = column(df.orderBy("hash").limit(20), "id")
    assert sorted(column(sample_by_hash(df, "id", 20), "id")) == sorted(expected)


def test_empty_bloom_filter_drops_all_rows(spark):
    assert apply_bloom_filter(
        make_hashes(spark, 10), make_hashes(spark, 0), "hash"
    ).isEmpty()
