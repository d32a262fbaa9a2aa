"""Median income imputation for tracts with no survey estimate."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.sql import Sql, clamp, extend, summarize
from greensward.models.folds import cross_fit, assign_fold
from greensward.operators.distribution import quantile, ranked_values
from greensward.plans.zones import COUNTY_ID
from greensward.runtime import materialize

# Prior weight, in tracts, used to shrink each neighbourhood mean towards the global mean.
_PRIOR_TRACTS = 2


def _grid_cell_id(cell_degrees: float, offset: float) -> Sql:
    column, row = (
        f"floor((geometry.bbox.{axis}min + geometry.bbox.{axis}max) / {2 * cell_degrees} + {offset})"
        for axis in "xy"
    )
    return f"concat({column}, ' ', {row})"


# Neighbourhood keys: the county, plus overlapping grid cells a few to a few dozen tracts wide.
_NEIGHBOURHOODS = (
    COUNTY_ID,
    *(_grid_cell_id(size, offset) for size in (0.04, 0.12) for offset in (0, 0.5)),
)


def impute_income(zones: DataFrame) -> DataFrame:
    """Predict income for every populated enriched zone and impute the missing values.

    Log income is regressed on renter share, household size and neighbourhood incomes. Labels from
    a tract's own fold are excluded from both the fit and the neighbourhood means, so predictions
    for labelled tracts can be evaluated without target leakage.
    """
    tracts = materialize(
        zones.where("has_population").selectExpr(
            "geoid",
            "med_income",
            "IF(med_income > 0, ln(med_income), NULL) AS label",
            f"{assign_fold(['geoid'])} AS fold",
            f"array({', '.join(_NEIGHBOURHOODS)}) AS neighbourhoods",
            f"""array(
                {clamp("pct_renter / 100")},
                double(pct_renter IS NULL),
                {clamp("try_divide(housing_total, total_pop)")}) AS own_features""",
        )
    )
    examples = materialize(_with_neighbourhood_income_sums(tracts))
    scored = cross_fit(
        partial(_with_features, examples),
        partial(LinearRegression, regParam=0.001, solver="normal"),
        F.expr(clamp("prediction", "lowest", "highest")),
    )
    # If all labels are in one fold, its tracts fall back to the leave-one-out mean.
    label_sum, label_count = (
        _conditional_sum("everywhere", field, "true") for field in ("total", "known")
    )
    fallback_mean = f"try_divide({label_sum} - coalesce(label, 0), {label_count} - int(label IS NOT NULL))"
    return scored.selectExpr(
        "geoid",
        "med_income",
        "label IS NOT NULL AS is_labelled",
        f"exp(coalesce(score, {fallback_mean})) AS predicted_income",
        "IF(is_labelled, med_income, predicted_income) AS filled_income",
    )


def imputation_error(imputed: DataFrame) -> DataFrame:
    """Return one row with the model's out-of-fold MAE and the MAE of a median baseline."""
    labelled = extend(imputed.where("is_labelled"), scope="'all'")
    median = summarize(
        ranked_values(labelled, ["scope"], "med_income"), [], median=quantile(0.5)
    )
    return summarize(
        labelled.withColumn("median", median.scalar()),
        [],
        labelled_count="count(*)",
        model_error="avg(abs(predicted_income - med_income))",
        median_error="avg(abs(median - med_income))",
    )


def _with_neighbourhood_income_sums(tracts: DataFrame) -> DataFrame:
    """Add per-fold label statistics by neighbourhood (``around``) and globally (``everywhere``)."""

    def aggregate_by_fold(df: DataFrame, group_keys: list[str]) -> DataFrame:
        aggregates = {"total": "sum", "known": "count", "low": "min", "high": "max"}
        fold_stats = summarize(
            df,
            [*group_keys, "fold"],
            **{n: f"{f}(label)" for n, f in aggregates.items()},
        )
        stats_array = f"sort_array(collect_list((fold, {', '.join(aggregates)})))"
        return summarize(fold_stats, group_keys, sums=stats_array)

    join_keys = ["scale", "neighbourhood"]
    memberships = tracts.selectExpr(
        "*", "posexplode(neighbourhoods) AS (scale, neighbourhood)"
    )
    neighbourhood_stats = summarize(
        memberships.join(aggregate_by_fold(memberships, join_keys), join_keys, "left"),
        ["geoid"],
        around="sort_array(collect_list((scale, sums))).sums",
    )
    return tracts.join(neighbourhood_stats, "geoid").withColumn(
        "everywhere", aggregate_by_fold(tracts, []).scalar()
    )


def _with_features(examples: DataFrame, held_out: int) -> DataFrame:
    """Add features that exclude labels from the ``held_out`` fold and the tract's own fold.

    Excluding only the tract itself would leak the target: in a single-county study, its income can
    be recovered from the mean of all other tracts.
    """
    fold_filter = f"one.fold NOT IN (fold, {held_out})"
    label_sum, label_count = (
        partial(_conditional_sum, field=field, condition=fold_filter)
        for field in ("total", "known")
    )
    smoothed_deviation = f"({label_sum('near')} - {label_count('near')} * mean) / ({label_count('near')} + {_PRIOR_TRACTS})"
    with_stats = extend(
        examples,
        trained_on=f"filter(everywhere, one -> one.fold != {held_out})",
        lowest="array_min(trained_on.low)",
        highest="array_max(trained_on.high)",
        mean=f"try_divide({label_sum('everywhere')}, {label_count('everywhere')})",
    )
    features = f"concat(own_features, transform(around, near -> coalesce({smoothed_deviation}, 0D)))"
    return with_stats.withColumn("features", array_to_vector(F.expr(features)))


def _conditional_sum(sums: Sql, field: str, condition: Sql) -> Sql:
    term = f"IF({condition}, coalesce(one.{field}, 0), 0)"
    return f"aggregate({sums}, 0D, (so_far, one) -> so_far + {term})"
