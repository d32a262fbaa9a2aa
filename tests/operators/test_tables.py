"""Tests for the non-spatial DataFrame operators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from greensward.errors import DataError
from greensward.operators import columns, distribution, keys, ordering, tags
from tests.support.compare import assert_rows_match, column


def values(spark, numbers):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate(numbers)]
    return spark.createDataFrame(rows, "id long, v double")


# Synthetic values that mimic a messy export, as (raw string, expected decimal, expected count).
COERCION_CASES = [
    ("12.0", 12, 12),
    ("012", 12, 12),
    (" 12e0 ", 12, 12),
    ("+.5e1", 5, 5),
    ("-5", -5, -5),
    ("12.5", 12.5, None),
    ("1e-30", 1e-30, None),
    ("9007199254740993.0", 2.0**53, 2**53 + 1),
    ("9223372036854775807", 2.0**63, 2**63 - 1),
    ("9223372036854775808", 2.0**63, None),
    *((text, None, None) for text in ("-666666666", "-999999999.0")),
    *(
        (text, None, None)
        for text in (None, "", "x", "NaN", "inf", "1,204", "12d", "1e999", "1\n")
    ),
]


def test_coerces_strings_to_numbers_and_replaces_sentinels_with_null(spark):
    raw_values, decimals, counts = zip(*COERCION_CASES)
    raw_df = spark.createDataFrame(
        zip(raw_values, raw_values), "decimal string, count string"
    )
    typed_df = columns.coerce_numeric(raw_df, ["decimal", "absent"], ["count"])
    cleaned_df = columns.null_sentinels(
        typed_df, raw_df.columns, [-666666666, -999999999]
    )
    assert list(map(tuple, cleaned_df.collect())) == list(zip(decimals, counts))


def test_select_and_rename_ignore_missing_columns(spark):
    df = spark.createDataFrame([(1, 25, 3)], "a int, b int, c int")
    selected_df = columns.select_existing(df, ["c", "absent", "b"])
    renamed_df = columns.rename_columns(
        selected_df, {"b": "county", "absent": "x"}, first="county"
    )
    row = columns.ids_as_string(renamed_df, ["county", "absent"]).first()
    assert list(row.asDict().items()) == [("county", "25"), ("c", 3)]


def test_ratios_require_positive_denominator(spark):
    df = spark.createDataFrame(
        [(534, 1351), (0, 0), (1, -2), (None, 4)], "a long, b long"
    )
    percents = column(columns.with_percent(df, "a", "b", "r"), "r")
    assert percents == [39.52627683197632, None, None, None]
    assert column(columns.with_per_capita(df, "a", "b", "r"), "r") == [
        534 / 1351,
        None,
        None,
        0,
    ]


def test_tag_filter_requires_exact_match(spark):
    tag_maps = [
        {"leisure": value} for value in ("park", "Park", "park ", "park;pitch", None)
    ]
    features_df = spark.createDataFrame(
        list(enumerate([*tag_maps, {}, None, {"leisure": "park", "landuse": "grass"}])),
        "id long, tags map<string,string>",
    )
    tag_filter = {"leisure": ["park"], "landuse": ["grass"]}
    assert column(tags.filter_by_tags(features_df, tag_filter), "id") == [0, 7]
    assert tags.filter_by_tags(features_df, {}).isEmpty()


class TestKeys:
    @pytest.fixture
    def table(self, spark):
        rows = [
            ("a", 1, None),
            ("a", 1, None),
            ("b", 1, None),
            ("b", None, 1),
            ("c", 2, 2),
        ]
        return spark.createDataFrame([*rows, (None, 3, 3)], "key string, x int, y int")

    def test_removes_duplicates_and_quarantines_conflicts(self, table):
        result = keys.deduplicate_by_key(table, "key", keys.row_digest(table.columns))
        assert set(result.kept.collect()) == {("a", 1, None), ("c", 2, 2), (None, 3, 3)}
        assert result.set_aside.collect() == [("b", 2, "conflicting_rows")]
        with pytest.raises(DataError, match="conflicting_rows"):
            result.enforced()

    def test_one_to_one_check_counts_variants(self, table):
        violations_df = keys.check_one_to_one(table, table.where("key = 'c'"), "key")
        assert sorted(violations_df.collect()) == [
            ("left", "a", 2, 1),
            ("left", "b", 2, 2),
        ]

    def test_null_join_keys_never_match(self, table):
        lookup_df = table.where("x > 1").select("key")
        joined_df = keys.join_attributes(table, lookup_df, "key")
        assert column(joined_df.where("is_matched"), "key") == ["c"]
        assert keys.join_matched(table, lookup_df, "key").count() == 1
        assert keys.unmatched_rows(table, lookup_df, "key").count() == 5

    def test_salting_splits_only_hot_keys_and_preserves_matches(self, spark):
        df = spark.range(900).selectExpr("id", "IF(id < 300, 0, id % 50) AS key")
        lookup_df = spark.range(50).toDF("key")
        df, lookup_df = keys.salt_hot_keys(df, lookup_df, df.select("key"), ["id"], 40)
        sizes = column(
            df.join(lookup_df, ["key", "_salt"]).groupBy("key", "_salt").count(),
            "count",
        )
        assert (sum(sizes), len(sizes)) == (900, 57) and max(sizes) < 60


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data where most rows are in one group and about a third share one value."""
    rng = np.random.default_rng(16)
    numbers = np.where(rng.random(3000) < 0.35, 7.0, rng.lognormal(2, 1, 3000).round(1))
    groups = rng.choice(list("abcd"), 3000, p=[0.8, 0.15, 0.049, 0.001])
    return pd.DataFrame({"id": rng.permutation(3000), "group": groups, "v": numbers})


@pytest.mark.usefixtures("many_partitions")
class TestAcrossPartitions:
    def test_assigns_consecutive_ids(self, spark, skewed):
        actual_df = ordering.assign_ids(
            spark.createDataFrame(skewed), ["group", "id"], "number"
        )
        expected = skewed.sort_values(["group", "id"]).assign(number=range(1, 3001))
        assert_rows_match(actual_df, expected.to_dict("records"))

    def test_running_totals_match_pandas(self, spark, skewed):
        df = spark.createDataFrame(skewed)
        actual_df = ordering.with_running_totals(
            df, ["group"], [F.desc("id")], {"v": "v"}
        )
        grouped = skewed.sort_values("id", ascending=False).groupby("group").v
        expected = skewed.assign(
            v_before=grouped.cumsum() - skewed.v, v_total=grouped.transform("sum")
        )
        assert_rows_match(actual_df, expected.to_dict("records"))

    def test_lead_values_match_pandas(self, spark, skewed):
        df = spark.createDataFrame(skewed)
        actual_df = ordering.with_next_value(
            df, ["group"], "id", "v", "next", stretch=64
        )
        expected = skewed.assign(
            next=skewed.sort_values("id").groupby("group").v.shift(-1)
        )
        assert_rows_match(actual_df, expected.to_dict("records"))

    def test_summary_statistics_match_pandas(self, spark, skewed):
        actual_df = distribution.describe_numeric(
            spark.createDataFrame(skewed), ["v"], ["group"]
        )
        expected = skewed.groupby("group").v.describe().reset_index()
        expected.columns = actual_df.drop("column_name", "null_count").columns
        assert_rows_match(
            actual_df.select(*expected.columns), expected.to_dict("records")
        )


def test_quartiles_interpolate_and_skip_nulls(spark):
    df = values(spark, [1, 2, 3, 10, None]).selectExpr(
        "v", "IF(id = 0, v, NULL) AS w", "double(NULL) AS x"
    )
    summary_df = distribution.describe_numeric(df, ["v", "w", "x", "absent"]).drop(
        "std_dev"
    )
    assert sorted(summary_df.collect()) == [
        ("v", 4, 1, 4, 1, 1.75, 2.5, 4.75, 10),
        ("w", 1, 4, 1, 1, 1, 1, 1, 1),
        ("x", 0, 5, None, None, None, None, None, None),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = values(spark, [-9, -9, 2, 3, 3, 3, 4, 7, 7.5]).selectExpr("'all' AS g", "v")
    assert distribution.boxplot_stats(df, "g", "v").first() == (
        "all",
        9,
        2,
        3,
        4,
        2,
        7,
        2,
        1,
    )


def test_choropleth_shades_are_min_max_scaled(spark):
    shaded_df = distribution.choropleth_values(
        values(spark, [10, 15, 30, None]), "v", "none"
    )
    assert column(shaded_df, "shade") == [0, 0.25, 1, None]
    assert column(shaded_df, "no_data_label") == [None, None, None, "none"]
    assert column(
        distribution.choropleth_values(values(spark, [4, 4]), "v", ""), "shade"
    ) == [0, 0]


def test_nulls_sort_as_largest_unless_dropped(spark):
    df = values(spark, [3, None, 1, 2])
    assert column(ordering.smallest_values(df, "id", "v", 2), "v") == [1, 2]
    assert column(ordering.largest_values(df, "id", "v", 2), "v") == [3, None]
    assert column(ordering.largest_values(df, "id", "v", 2, dropna=True), "v") == [2, 3]


def test_smaller_sample_is_prefix_of_larger_sample(spark):
    small = column(ordering.sample_rows(spark.range(500), ["id"], 5), "id")
    large = column(
        ordering.sample_rows(spark.range(500).repartition(7), ["id"], 9), "id"
    )
    assert (
        large[:5]
        == small
        != column(ordering.sample_rows(spark.range(500), ["id"], 5, 1), "id")
    )
