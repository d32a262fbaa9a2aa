"""Derivation and sensitivity analysis of the access tier thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.analysis.scopes import REGION, with_county_id, explode_by_region
from greensward.functions.sql import extend, number, summarize
from greensward.operators.distribution import describe_numeric
from greensward.plans.access import ACCESS_MEASURES, access_tier, classify_access
from greensward.plans.settings import TIERS, Thresholds
from greensward.runtime import materialize


def compute_quartile_thresholds(
    access: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's four thresholds as the p25 and p75 of the two access measures."""
    quartile_exprs = (
        f"max(IF(column_name = '{measure}', {quartile}, NULL))"
        for measure, quartile in product(ACCESS_MEASURES, ("p25", "p75"))
    )
    stats = describe_numeric(access, ACCESS_MEASURES, group_cols)
    return summarize(stats, group_cols, **dict(zip(Thresholds._fields, quartile_exprs)))


def derive_thresholds(access: DataFrame) -> DataFrame:
    """Return one row with the quartile thresholds and how many tracts they would reclassify."""
    thresholds = materialize(compute_quartile_thresholds(access)).select(F.struct("*"))
    tier = access_tier(Thresholds(*(f"limits.{name}" for name in Thresholds._fields)))
    counts = summarize(
        access.withColumn("limits", thresholds.scalar()),
        [],
        tract_count="count(*)",
        changed_count=f"count_if({tier} != access_tier)",
    )
    summary = counts.withColumn("limits", thresholds.scalar())
    return summary.select("tract_count", "limits.*", "changed_count")


def assign_local_tiers(access: DataFrame) -> DataFrame:
    """Assign each tract a ``local_tier`` using its county's quartile thresholds."""
    tracts = with_county_id(access)
    with_thresholds = tracts.join(
        compute_quartile_thresholds(tracts, ["county_id"]), "county_id"
    )
    return classify_access(
        with_thresholds, Thresholds(*Thresholds._fields), "local_tier"
    ).select("geoid", "county_id", *Thresholds._fields, "access_tier", "local_tier")


def compute_approx_thresholds(
    access: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate county, state and national thresholds in one pass using mergeable sketches."""
    percentile_template = (
        f"percentile_approx({{}}, array(0.25D, 0.75D), {round(1 / rank_error)})"
    )
    quartile_exprs = (
        f"{percentile_template.format(measure)}[{i}]"
        for measure in ACCESS_MEASURES
        for i in (0, 1)
    )
    aggregations = dict(zip(Thresholds._fields, quartile_exprs))
    return summarize(
        explode_by_region(access), REGION, tract_count="count(*)", **aggregations
    )


def compute_threshold_sensitivity(
    access: DataFrame,
    thresholds: Thresholds = Thresholds(),
    factors: Sequence[float] = (0.5, 1, 2),
) -> DataFrame:
    """Compute each tier's size and income with area and distance thresholds scaled by ``factors``."""
    scenario_cols = ["area_factor", "distance_factor"]
    low, high, near, far = map(number, thresholds)
    scaled_thresholds = Thresholds(
        f"{low} * area_factor",
        f"{high} * area_factor",
        f"{near} * distance_factor",
        f"{far} * distance_factor",
    )

    def explode_scenarios(df: DataFrame) -> DataFrame:
        factor_expr = f"explode(array({', '.join(map(number, factors))}))"
        return extend(extend(df, area_factor=factor_expr), distance_factor=factor_expr)

    tracts = access.selectExpr(
        "total_pop", "med_income", *ACCESS_MEASURES, "access_tier AS original_tier"
    )
    tier_stats = summarize(
        classify_access(explode_scenarios(tracts), scaled_thresholds),
        [*scenario_cols, "access_tier"],
        tract_count="count(*)",
        population="sum(total_pop)",
        moved_in="count_if(access_tier != original_tier)",
        avg_med_income="avg(med_income)",
    )
    tiers = access.sparkSession.sql(f"SELECT explode(array{TIERS}) AS access_tier")
    all_tier_stats = explode_scenarios(tiers).join(
        tier_stats, [*scenario_cols, "access_tier"], "left"
    )
    return all_tier_stats.fillna(0, ["tract_count", "population", "moved_in"])
