"""Datasets for the dashboard's charts and maps. Rendering is left to the front end."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.analysis.maps import map_features
from greensward.analysis.tiers import MEASURES, filter_tiers, tier_options, tier_summary
from greensward.functions.sql import Sql, summarize, union_labelled
from greensward.operators.distribution import boxplot_stats
from greensward.operators.shapes import with_centroid
from greensward.plans.settings import LOW_TIERS, TIERS
from greensward.runtime import materialize

TIER_SELECTIONS = {"all": TIERS, "low": LOW_TIERS, "none": ()}


def get_chart_data(access: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """Return the selected tracts with non-null income for the scatter and box plots."""
    selected = filter_tiers(access, tiers).where("med_income IS NOT NULL")
    return selected.select("geoid", *MEASURES, "access_tier")


def compute_income_boxplot(
    access: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Compute box plot statistics for income by tier."""
    box_stats = boxplot_stats(
        get_chart_data(access, tiers), "access_tier", "med_income"
    )
    return box_stats.withColumnRenamed("value_count", "tract_count")


class Dashboard:
    """Build the datasets for every view, for any number of tier selections.

    A tier's chart statistics do not depend on which other tiers are selected, so tracts are
    pre-aggregated to one row per tier and a selection only filters those rows.
    """

    def __init__(self, access: DataFrame):
        self._access = access
        tier_totals = summarize(
            with_centroid(access),
            ["access_tier"],
            summary_count="count(*)",
            centred="count(lat)",
            lat="sum(lat)",
            lon="sum(lon)",
        )
        box_stats = compute_income_boxplot(access)
        self._box_columns = box_stats.columns
        self._tiers = materialize(tier_totals.join(box_stats, "access_tier", "left"))

    def shared_views(self) -> dict[str, DataFrame]:
        """Return the datasets that do not depend on the tier selection."""
        return {
            "tier_options": tier_options(self._tiers),
            "summary": tier_summary(self._access),
        }

    def views(self, tiers: Sequence[str]) -> dict[str, DataFrame]:
        """Return the datasets for one tier selection."""
        tracts = filter_tiers(self._access, tiers)
        tier_stats = filter_tiers(self._tiers, tiers)
        return {
            "rows": tracts.drop("geometry"),
            "bar_counts": tier_stats.selectExpr(
                "access_tier", "summary_count AS tract_count"
            ),
            "boxplot": tier_stats.where("tract_count > 0").select(*self._box_columns),
            "scatter": get_chart_data(self._access, tiers),
            "map_features": map_features(tracts),
            "map_center": summarize(
                tier_stats,
                [],
                center_lat="try_divide(sum(lat), sum(centred))",
                center_lon="try_divide(sum(lon), sum(centred))",
            ),
        }

    def all_views(
        self, selections: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Return the shared datasets and the union of each view, labelled by ``selection``."""
        by_selection = {name: self.views(tiers) for name, tiers in selections.items()}
        unioned_views = {
            view: union_labelled(
                "selection", {name: by_selection[name][view] for name in by_selection}
            )
            for view in next(iter(by_selection.values()), {})
        }
        return self.shared_views() | unioned_views

    def overview(self, selections: Mapping[str, Sequence[str]]) -> DataFrame:
        """Summarise the views with one row per selection and tier."""
        tier = F.col("access_tier")
        selection_structs = [
            F.struct(
                F.lit(name).alias("selection"), tier.isin(*tiers).alias("is_selected")
            )
            for name, tiers in selections.items()
        ]

        def sum_selected(column: str) -> Sql:
            return f"sum(IF(is_selected, {column}, NULL)) OVER (PARTITION BY selection)"

        return self._tiers.select(
            "*", F.inline(F.array(*selection_structs))
        ).selectExpr(
            "selection",
            "access_tier",
            "is_selected",
            "summary_count",
            "IF(is_selected, summary_count, 0) AS bar_count",
            "IF(is_selected, coalesce(tract_count, 0), 0) AS scatter_count",
            "IF(is_selected, median, NULL) AS median_income",
            f"try_divide({sum_selected('lat')}, {sum_selected('centred')}) AS center_lat",
            f"try_divide({sum_selected('lon')}, {sum_selected('centred')}) AS center_lon",
        )
