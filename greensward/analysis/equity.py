"""Equity analysis: regional access aggregates and the relationship between access and income."""

from __future__ import annotations

import math
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.analysis.scopes import (
    REGION,
    with_county_id,
    explode_by_region,
    explode_by_scope,
)
from greensward.functions.sql import (
    Sql,
    clamp,
    extend,
    number,
    summarize,
    union_labelled,
)
from greensward.operators.distribution import (
    describe_numeric,
    quantile,
    ranked_values,
    weighted_median,
)
from greensward.operators.ordering import top_per_key, with_running_totals
from greensward.plans.access import (
    ACCESS_MEASURES,
    AVAILABILITY,
    HAS_LOW_ACCESS,
    PROXIMITY,
    SOCIAL_MEASURES,
)
from greensward.plans.settings import Thresholds
from greensward.plans.zones import STATE_ID


def rollup_access_by_region(access: DataFrame) -> DataFrame:
    """Roll up population-weighted access measures to county, state and national level."""
    tracts = explode_by_region(access)
    pop_with_distance = f"sum(IF({PROXIMITY} IS NULL, NULL, total_pop))"
    totals = summarize(
        tracts,
        REGION,
        tract_count="count(*)",
        population="sum(total_pop)",
        park_area_sqm="sum(park_area_sqm)",
        park_sqm_per_capita="sum(park_area_sqm) / sum(total_pop)",
        mean_distance_m=f"sum(total_pop * {PROXIMITY}) / {pop_with_distance}",
        low_access_share=f"sum(IF({HAS_LOW_ACCESS}, total_pop, 0)) / sum(total_pop)",
    )
    distances = ranked_values(tracts, REGION, PROXIMITY, "total_pop")
    medians = summarize(distances, REGION, median_distance_m=weighted_median())
    return totals.join(medians, list(REGION), "left").select(
        *totals.columns[:-1], "median_distance_m", "low_access_share"
    )


def aggregate_access_by_income_quintile(access: DataFrame) -> DataFrame:
    """Aggregate access by income quintile within each state. Tied incomes share a quintile."""
    eligible = extend(access.where("med_income > 0"), state=STATE_ID)
    quintiles = ranked_values(eligible, ["state"], "med_income").selectExpr(
        "state",
        "value AS med_income",
        "int(1 + 5 * weight_before div weight_total) AS quintile",
    )
    tracts = eligible.join(quintiles, ["state", "med_income"])
    group_cols = ["state", "quintile"]
    totals = summarize(
        tracts,
        group_cols,
        tract_count="count(*)",
        min_income="min(med_income)",
        max_income="max(med_income)",
        population="sum(total_pop)",
        low_access_share=f"count_if({HAS_LOW_ACCESS}) / count(*)",
    )
    medians = summarize(
        describe_numeric(tracts, ACCESS_MEASURES, group_cols),
        group_cols,
        median_sqm_per_capita=f"max(IF(column_name = '{AVAILABILITY}', p50, NULL))",
        median_distance_m=f"max(IF(column_name = '{PROXIMITY}', p50, NULL))",
    )
    return totals.join(medians, group_cols).select(
        *totals.columns[:-1],
        "median_sqm_per_capita",
        "median_distance_m",
        "low_access_share",
    )


def compute_income_access_correlation(access: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between social and access measures, per scope."""
    group_cols = ["scope", "social_measure", "access_measure"]
    measure_pairs = list(product(SOCIAL_MEASURES, ACCESS_MEASURES))
    stack_args = ", ".join(f"'{x}', '{y}', {x}, {y}" for x, y in measure_pairs)
    pairs = (
        explode_by_scope(access)
        .selectExpr(
            "scope",
            f"stack({len(measure_pairs)}, {stack_args}) AS (social_measure, access_measure, x, y)",
        )
        .dropna(subset=["x", "y"])
    )
    values = pairs.unpivot(group_cols, ["x", "y"], "axis", "value")
    ranks = ranked_values(values, [*group_cols, "axis"], "value")
    for axis in "xy":
        axis_ranks = ranks.where(f"axis = '{axis}'").selectExpr(
            *group_cols,
            f"value AS {axis}",
            f"weight_before + (weight + 1) / 2 AS {axis}_rank",
        )
        pairs = pairs.join(axis_ranks, [*group_cols, axis])

    def build_correlation_expr(x: Sql, y: Sql) -> Sql:
        coefficient = (
            f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        )
        is_defined = "count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)"
        return f"IF({is_defined}, {clamp(coefficient, '-1D')}, NULL)"

    correlations = summarize(
        pairs,
        group_cols,
        pair_count="count(*)",
        pearson=build_correlation_expr("x", "y"),
        spearman=build_correlation_expr("x_rank", "y_rank"),
    )
    all_groups = (
        explode_by_scope(access)
        .select("scope")
        .distinct()
        .transform(extend, social_measure=f"explode(array{SOCIAL_MEASURES})")
        .transform(extend, access_measure=f"explode(array{ACCESS_MEASURES})")
    )
    return all_groups.join(correlations, group_cols, "left").fillna(0, "pair_count")


def compute_access_inequality(access: DataFrame) -> DataFrame:
    """Compute each county's Gini and income concentration indexes of park area per resident.

    Both are defined over all pairs of tracts. In sorted order, a tract's pairwise terms reduce to
    the population ranked below it minus the population above, so running totals avoid a self-join.
    """
    tracts = with_county_id(access)
    orderings = {
        "gini": extend(tracts, standing=AVAILABILITY),
        "concentration": extend(
            tracts.dropna(subset="med_income"), standing="med_income"
        ),
    }
    group_cols = ["county_id", "ordering"]
    value_totals = summarize(
        union_labelled("ordering", orderings),
        [*group_cols, "standing"],
        people="sum(total_pop)",
        area=f"sum(total_pop * {AVAILABILITY})",
    )
    ranked = with_running_totals(
        value_totals, group_cols, ["standing"], {"people": "people"}
    )
    rank_weight = (
        "(people_before - (people_total - people_before - people)) / people_total"
    )
    indexes = summarize(
        ranked,
        ["county_id"],
        **{
            name: f"""try_divide(sum(area * {rank_weight}) FILTER (WHERE ordering = '{name}'),
                sum(area) FILTER (WHERE ordering = '{name}'))"""
            for name in orderings
        },
    )
    totals = summarize(
        tracts, ["county_id"], tract_count="count(*)", population="sum(total_pop)"
    )
    return totals.join(indexes, "county_id")


def rank_underserved_tracts(
    access: DataFrame, thresholds: Thresholds = Thresholds(), top_n: int = 10
) -> DataFrame:
    """Rank each county's below-median-income tracts by park area shortfall to the low threshold."""
    tracts = with_county_id(access)
    target = number(thresholds.low_sqm_per_capita)
    incomes = ranked_values(tracts, ["county_id"], "med_income")
    medians = summarize(incomes, ["county_id"], county_median_income=quantile(0.5))
    underserved = extend(
        tracts.join(medians, "county_id"),
        shortfall_sqm=f"{target} * total_pop - park_area_sqm",
    ).where(f"med_income < county_median_income AND {AVAILABILITY} < {target}")
    order_by = [F.desc("shortfall_sqm"), "geoid"]
    return top_per_key(underserved, ["county_id"], order_by, top_n, "priority").select(
        "county_id",
        "priority",
        "geoid",
        "med_income",
        "county_median_income",
        "shortfall_sqm",
        "access_tier",
    )


def bootstrap_tier_income_intervals(
    access: DataFrame, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute 95% Poisson bootstrap confidence intervals for each tier's mean income.

    In each resample, a tract gets a Poisson(1) weight derived from a hash of its geoid.
    This needs no coordination between tasks and is deterministic across runs.
    """
    tracts = access.where("med_income IS NOT NULL").select(
        "geoid", "access_tier", "med_income"
    )
    poisson_cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    when_clauses = (
        f"WHEN lot < {int(prob * 2**53)} THEN {k}" for k, prob in enumerate(poisson_cdf)
    )
    draws = extend(
        tracts.selectExpr("*", f"xxhash64({seed}, geoid) AS ticket").selectExpr(
            "*", f"explode(sequence(1, {resamples})) AS resample"
        ),
        lot="shiftrightunsigned(xxhash64(ticket, resample), 11)",
        times=f"CASE {' '.join(when_clauses)} ELSE 12 END",
    )
    means = summarize(
        draws,
        ["access_tier", "resample"],
        mean="try_divide(sum(times * med_income), sum(times))",
    )
    intervals = summarize(
        means, ["access_tier"], ends="percentile(mean, array(0.025D, 0.975D))"
    )
    observed = summarize(
        tracts,
        ["access_tier"],
        tract_count="count(*)",
        mean_income="avg(med_income)",
        lowest="min(med_income)",
        highest="max(med_income)",
    )
    return observed.join(intervals, "access_tier").selectExpr(
        "access_tier",
        "tract_count",
        "mean_income",
        f"{clamp('ends[0]', 'lowest', 'highest')} AS ci_low",
        f"{clamp('ends[1]', 'lowest', 'highest')} AS ci_high",
    )
