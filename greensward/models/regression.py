"""Regression of park distance on income, controlling for renter share and population density."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from greensward.analysis.scopes import explode_by_scope
from greensward.functions.sql import Sql, extend, summarize
from greensward.operators.shapes import with_area_sqm
from greensward.plans.access import PROXIMITY

MIN_TRACTS = 10

_PREDICTORS = {
    "income": "ln(med_income)",
    "renter": "pct_renter",
    "density": "ln(total_pop / (area_sqm / 1e6))",
}

# Predictors are treated as collinear if the determinant of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def distance_regression(access: DataFrame) -> DataFrame:
    """Fit an OLS regression of ln(1 + distance) on the three predictors for each scope.

    A single aggregation computes the covariances for all scopes, then the normal equations are
    solved per row using Cramer's rule. Estimates are null if there is no meaningful, unique fit.
    """
    complete_cases = with_area_sqm(
        access.where("med_income > 0").dropna(subset=["pct_renter", PROXIMITY])
    )
    tracts = explode_by_scope(
        extend(complete_cases, **_PREDICTORS, target=f"log1p({PROXIMITY})")
    )
    variables = [*_PREDICTORS, "target"]
    pairs = combinations_with_replacement(sorted(variables), 2)
    moments = summarize(
        tracts,
        ["scope"],
        tract_count="count(*)",
        all_vary=" AND ".join(f"min({name}) < max({name})" for name in variables),
        **{f"mean_{name}": f"avg({name})" for name in variables},
        **{_covariance_column_name(a, b): f"covar_pop({a}, {b})" for a, b in pairs},
    )
    variance_product = " * ".join(
        _covariance_column_name(name, name) for name in _PREDICTORS
    )
    is_solvable = f"tract_count >= {MIN_TRACTS} AND all_vary AND whole > {_COLLINEARITY_TOLERANCE} * {variance_product}"
    explained_variance = " + ".join(
        f"b_{name} * {_covariance_column_name(name, 'target')}" for name in _PREDICTORS
    )
    fitted = extend(
        moments,
        whole=_determinant(),
        divisor=f"IF({is_solvable}, whole, NULL)",
        **{
            f"b_{name}": f"{_determinant(replaced=name)} / divisor"
            for name in _PREDICTORS
        },
        intercept=" - ".join(
            ["mean_target", *(f"b_{name} * mean_{name}" for name in _PREDICTORS)]
        ),
        r_squared=f"try_divide({explained_variance}, {_covariance_column_name('target', 'target')})",
    )
    slopes = (f"b_{name}" for name in _PREDICTORS)
    return fitted.select("scope", "tract_count", "intercept", *slopes, "r_squared")


def _covariance_column_name(a: str, b: str) -> str:
    return "_with_".join(sorted([a, b]))


def _determinant(replaced: str | None = None) -> Sql:
    """Return the predictor covariance determinant, with the target in column ``replaced``."""
    columns = ["target" if name == replaced else name for name in _PREDICTORS]
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(r, c) for c in columns] for r in _PREDICTORS
    )
    return f"""({a} * ({e} * {i} - {f} * {h})
        - {b} * ({d} * {i} - {f} * {g})
        + {c} * ({d} * {h} - {e} * {g}))"""
