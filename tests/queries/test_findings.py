"""Compare each findings query with a pandas reference computed from the persisted access table."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from greensward.plans.settings import TIERS, Thresholds
from greensward.queries import equivalent_sql, findings
from tests.support import geodesy
from tests.support.compare import assert_rows_match, index_by_key
from tests.support.jts import polygons_of
from tests.support.model import (
    BBOX_COLUMNS,
    select_sites_greedily,
    group_by_key,
    label_connected_components,
    classify_access_tier,
)

SOCIAL = ["med_income", "pct_renter"]
ACCESS = ["park_sqm_per_capita", "nearest_park_distance_m"]


def scopes(tracts):
    return [("all", tracts), *tracts.groupby("state")]


def iter_regions(tracts):
    for level, key in (
        ("county", "county_id"),
        ("state", "state"),
        ("nation", lambda _: "all"),
    ):
        for region, rows in tracts.groupby(key):
            yield {
                "region_level": level,
                "region_id": region,
                "tract_count": len(rows),
            }, rows


def quartile_thresholds(rows):
    return [*rows.area.quantile([0.25, 0.75]), *rows.distance.quantile([0.25, 0.75])]


def expected_tiers(rows, thresholds):
    return np.array(
        [
            classify_access_tier(a, d, thresholds)
            for a, d in zip(rows.area, rows.distance)
        ]
    )


def quantile_summary(values):
    quantiles = {"min_value": 0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max_value": 1}
    return {"column_name": values.name} | {
        name: values.quantile(q) for name, q in quantiles.items()
    }


def neighbours_among(model, geoids):
    pairs = (
        p
        for p in model.adjacency
        if p["geoid"] in geoids and p["neighbor_geoid"] in geoids
    )
    pairs_by_geoid = group_by_key(pairs, lambda pair: pair["geoid"])
    return {
        geoid: [pair["neighbor_geoid"] for pair in group]
        for geoid, group in pairs_by_geoid.items()
    }


def test_tier_summary_from_raw_tables(run, data_dir, tracts):
    expected = [
        {"access_tier": tier, "tract_count": len(rows)}
        | {
            f"avg_{measure}": round(rows[measure].mean(), 1)
            for measure in SOCIAL + ACCESS
        }
        | {"avg_med_income": np.floor(rows.med_income.mean() + 0.5)}
        for tier, rows in tracts.groupby("access_tier")
    ]
    summary = run(findings.tier_summary, data_dir)
    assert_rows_match(summary, expected)
    assert [row["access_tier"] for row in summary] == sorted(set(tracts.access_tier))


def test_tier_means_and_counts(run, tracts):
    expected = [
        {"access_tier": tier, "tract_count": len(rows)}
        | {"avg_income": rows.med_income.mean(), "avg_renter": rows.pct_renter.mean()}
        for tier, rows in tracts.groupby("access_tier")
    ]
    assert_rows_match(run(findings.tier_means), expected)
    assert_rows_match(run(findings.tier_counts), expected)


def test_tier_spread(run, tracts):
    groups = product(tracts.groupby("access_tier"), SOCIAL)
    expected = [
        {"access_tier": tier, **quantile_summary(rows[measure])}
        for (tier, rows), measure in groups
    ]
    assert_rows_match(run(findings.tier_spread), expected)


def test_metric_summary(run, tracts):
    expected = [
        {"mean": tracts[measure].mean(), **quantile_summary(tracts[measure])}
        for measure in ACCESS
    ]
    assert_rows_match(run(findings.metric_summary), expected)


def test_derive_thresholds(run, tracts):
    thresholds = quartile_thresholds(tracts)
    changed_count = (expected_tiers(tracts, thresholds) != tracts.access_tier).sum()
    expected = {"tract_count": len(tracts), "changed_count": changed_count}
    assert_rows_match(
        run(findings.derive_thresholds), [expected | Thresholds(*thresholds)._asdict()]
    )


def test_approx_thresholds_are_within_one_percent_rank_error(run, tracts):
    estimates = index_by_key(
        run(findings.approx_thresholds), "region_level", "region_id"
    )
    for region, rows in iter_regions(tracts):
        row = estimates.pop((region["region_level"], region["region_id"]))
        assert row["tract_count"] == len(rows)
        for field, (measure, quantile) in zip(
            Thresholds._fields, product(ACCESS, [0.25, 0.75])
        ):
            values = rows[measure].dropna()
            assert (values < row[field]).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= row[field]).sum() >= (quantile - 0.01) * len(values) - 1
    assert not estimates


def test_local_tiers(run, tracts):
    expected = []
    for _, rows in tracts.groupby("county_id"):
        thresholds = Thresholds(*quartile_thresholds(rows))
        classified = rows.assign(
            **thresholds._asdict(), local_tier=expected_tiers(rows, thresholds)
        )
        expected += classified.to_dict("records")
    assert_rows_match(run(findings.local_tiers), expected)


def test_threshold_sensitivity(run, tracts):
    expected = []
    for area_factor, distance_factor, tier in product(
        [0.5, 1.0, 2.0], [0.5, 1.0, 2.0], TIERS
    ):
        rows = tracts[
            expected_tiers(
                tracts,
                [
                    23 * area_factor,
                    111 * area_factor,
                    107 * distance_factor,
                    457 * distance_factor,
                ],
            )
            == tier
        ]
        expected.append(
            {
                "area_factor": area_factor,
                "distance_factor": distance_factor,
                "access_tier": tier,
                "tract_count": len(rows),
                "population": rows.total_pop.sum(),
                "moved_in": (rows.access_tier != tier).sum(),
                "avg_med_income": rows.med_income.mean(),
            }
        )
    assert_rows_match(run(findings.threshold_sensitivity), expected)


def test_public_park_tiers(run, model):
    restricted_access = ("private", "no", "customers")
    public_parks = model.parks.where(
        lambda park: (park["access"] or "").strip(" ").lower() not in restricted_access
    )
    expected = []
    for tract in model.access:
        classified = model.rate(tract | model.measure(tract, public_parks))
        tiers = {
            "public_tier": classified["access_tier"],
            "access_tier": tract["access_tier"],
        }
        expected.append(classified | tiers)
    assert_rows_match(run(findings.public_park_tiers), expected, slack=1e-5)


def test_county_studies(run, model):
    expected = []
    for county_id, county_tracts in group_by_key(
        model.access, lambda tract: tract["geoid"][:5]
    ).items():
        places = [
            p
            for p in model.places
            if p["county"] and p["state"] + p["county"] == county_id
        ]
        county_parks = model.parks.where(
            lambda park: any(model.share_a_point(park, p) for p in places)
        )
        for tract in county_tracts:
            classified = model.rate(tract | model.measure(tract, county_parks))
            tier_differs = classified["access_tier"] != tract["access_tier"]
            expected.append(
                {**classified, "county_id": county_id, "tier_differs": tier_differs}
            )
    assert_rows_match(run(findings.county_studies), expected, slack=1e-5)


def test_tier_transitions(run, model):
    survey_lookup = index_by_key(
        model.sql(equivalent_sql.STREAM_SURVEY_UPSERT), "survey_year", "geoid"
    )
    counts, population_deltas = Counter(), {}
    for years, (geoid, zone) in product(
        pairwise(sorted({year for year, _ in survey_lookup})), model.measured.items()
    ):
        populations = [
            survey_lookup.get((year, geoid), {}).get("total_pop") or 0 for year in years
        ]
        tiers = [
            n > 0 and model.rate({**zone, "total_pop": n})["access_tier"]
            for n in populations
        ]
        transition = (*years, *(tier or "Not Rated" for tier in tiers))
        counts[transition] += 1
        if all(tiers):
            population_deltas[transition] = (
                population_deltas.get(transition, 0) + populations[1] - populations[0]
            )
    actual = {tuple(row.values()) for row in run(findings.tier_transitions)}
    assert actual == {
        (*transition, count, population_deltas.get(transition))
        for transition, count in counts.items()
    }


def test_region_rollup(run, tracts):
    expected = []
    for region, rows in iter_regions(tracts):
        with_distance = rows.dropna(subset="distance").sort_values("distance")
        population = rows.total_pop.sum()
        at_or_above_median = (
            with_distance.total_pop.cumsum() >= with_distance.total_pop.sum() / 2
        )
        expected.append(
            {
                **region,
                "population": population,
                "park_area_sqm": rows.park_area_sqm.sum(),
                "park_sqm_per_capita": rows.park_area_sqm.sum() / population,
                "mean_distance_m": np.average(
                    with_distance.distance, weights=with_distance.total_pop
                ),
                "median_distance_m": with_distance.distance[at_or_above_median].min(),
                "low_access_share": rows.total_pop[rows.is_low].sum() / population,
            }
        )
    assert_rows_match(run(findings.region_rollup), expected)


def test_income_quintile_access(run, tracts):
    with_income = tracts[tracts.med_income > 0]
    incomes = with_income.groupby("state").med_income
    quintiles = 1 + 5 * (
        incomes.rank(method="min").astype(int) - 1
    ) // incomes.transform("size")
    expected = with_income.groupby(["state", quintiles.rename("quintile")]).agg(
        tract_count=("geoid", "size"),
        min_income=("med_income", "min"),
        max_income=("med_income", "max"),
        population=("total_pop", "sum"),
        median_sqm_per_capita=("area", "median"),
        median_distance_m=("distance", "median"),
        low_access_share=("is_low", "mean"),
    )
    assert_rows_match(
        run(findings.income_quintile_access), expected.reset_index().to_dict("records")
    )


def test_income_access_correlation(run, tracts):
    expected = []
    for (scope, rows), x, y in product(scopes(tracts), SOCIAL, ACCESS):
        pairs = rows[[x, y]].dropna()
        expected.append(
            {
                "scope": scope,
                "social_measure": x,
                "access_measure": y,
                "pair_count": len(pairs),
            }
            | {
                method: pairs.corr(method, min_periods=3).iloc[0, 1]
                for method in ("pearson", "spearman")
            }
        )
    assert_rows_match(run(findings.income_access_correlation), expected)


def test_access_inequality(run, tracts):
    def compute_concentration_index(rows, rank_col):
        weights = (rows.total_pop / rows.total_pop.sum()).values
        x = rows.area.values
        signs = np.sign(np.subtract.outer(rows[rank_col].values, rows[rank_col].values))
        total = weights @ (np.subtract.outer(x, x) * signs) @ weights
        return total / (2 * weights @ x) if x.any() else None

    expected = [
        {
            "county_id": county_id,
            "tract_count": len(rows),
            "population": rows.total_pop.sum(),
            "gini": compute_concentration_index(rows, "area"),
            "concentration": compute_concentration_index(
                rows.dropna(subset="med_income"), "med_income"
            ),
        }
        for county_id, rows in tracts.groupby("county_id")
    ]
    assert_rows_match(run(findings.access_inequality), expected)


def test_underserved_ranking(run, tracts):
    underserved = tracts.assign(
        county_median_income=tracts.groupby("county_id").med_income.transform("median"),
        shortfall_sqm=23 * tracts.total_pop - tracts.park_area_sqm,
    ).query("med_income < county_median_income and area < 23")
    ordered = underserved.sort_values(
        ["shortfall_sqm", "geoid"], ascending=[False, True]
    )
    ranked = ordered.assign(priority=ordered.groupby("county_id").cumcount() + 1)
    expected = ranked[ranked.priority <= 10].to_dict("records")
    assert_rows_match(run(findings.underserved_ranking), expected)


def test_tier_income_intervals_are_close_to_normal_approximation(run, tracts):
    intervals = index_by_key(run(findings.tier_income_intervals), "access_tier")
    assert_rows_match(run(findings.tier_income_intervals), intervals.values())
    for tier, incomes in (
        tracts.dropna(subset="med_income").groupby("access_tier").med_income
    ):
        row = intervals.pop(tier)
        mean = incomes.mean()
        std_error = incomes.sem()
        assert (row["tract_count"], row["mean_income"]) == (
            len(incomes),
            pytest.approx(mean),
        )
        assert incomes.min() <= row["ci_low"] <= row["ci_high"] <= incomes.max()
        if len(incomes) >= 30:
            assert row["ci_low"] == pytest.approx(
                mean - 1.96 * std_error, abs=0.5 * std_error
            )
            assert row["ci_high"] == pytest.approx(
                mean + 1.96 * std_error, abs=0.5 * std_error
            )
    assert not intervals


def test_park_catchments(run, model):
    tracts_by_park = group_by_key(model.access, lambda tract: tract["nearest_park_id"])
    expected = []
    for park in model.parks:
        catchment_tracts = tracts_by_park[park["park_id"]]
        population = sum(tract["total_pop"] for tract in catchment_tracts)
        distances = [tract["nearest_park_distance_m"] for tract in catchment_tracts]
        expected.append(
            {
                "park_id": park["park_id"],
                "tract_count": len(catchment_tracts),
                "population": population,
                "sqm_per_person": park["area_sqm"] / population if population else None,
                "max_distance_m": max(distances, default=None),
            }
        )
    assert_rows_match(run(findings.park_catchments), expected, slack=1e-5)


def test_shared_park_supply(run, model, tracts):
    populations = tracts[["geoid", "total_pop"]]
    pairs = pd.DataFrame(
        model.in_reach, columns=["geoid", "park_id", "park_sqm"]
    ).merge(populations)
    supply_ratios = pairs.park_sqm / pairs.groupby("park_id").total_pop.transform("sum")
    totals = (
        supply_ratios.groupby(pairs.geoid)
        .agg(["size", "sum"])
        .reindex(populations.geoid, fill_value=0)
    )
    expected = populations.assign(
        reachable_parks=totals["size"].values,
        shared_sqm_per_capita=totals["sum"].values,
    )
    assert_rows_match(run(findings.shared_park_supply), expected.to_dict("records"))


def test_park_buffer_coverage_matches_dense_sampling(run, model):
    estimates = index_by_key(run(findings.park_buffer_coverage), "geoid")
    valid_tracts = [tract for tract in model.access if tract["status"] == "valid"]
    assert estimates.keys() == {tract["geoid"] for tract in valid_tracts}
    for tract in valid_tracts:
        row, nearby_parks = estimates[tract["geoid"]], model.parks.near(
            [tract[b] for b in BBOX_COLUMNS], 0.007
        )
        park_polygons = [polygons_of(park["geometry"]) for park in nearby_parks]
        coverage = geodesy.estimate_coverage_fraction(
            polygons_of(tract["geometry"]), park_polygons, 457
        )
        assert row["covered_share"] == pytest.approx(
            coverage, abs=0.025 if nearby_parks else 0
        )
        assert row["covered_pop"] == row["covered_share"] * tract["total_pop"]


def test_morans_i(run, model, tracts):
    expected = []
    for (scope, rows), measure in product(scopes(tracts), [*ACCESS, "med_income"]):
        values = rows.set_index("geoid")[measure].dropna()
        neighbours = neighbours_among(model, set(values.index))
        z = (values[list(neighbours)] - values[list(neighbours)].mean()).to_dict()
        cross_product_sum = sum(
            z[geoid] * np.mean([z[other] for other in neighbours[geoid]]) for geoid in z
        )
        expected.append(
            {
                "scope": scope,
                "measure": measure,
                "tract_count": len(z),
                "morans_i": (
                    cross_product_sum / sum(v * v for v in z.values())
                    if len(z) > 2
                    else None
                ),
                "expected_i": -1 / (len(z) - 1) if len(z) > 2 else None,
            }
        )
    assert_rows_match(run(findings.morans_i), expected)


def test_getis_ord_hotspots(run, model, tracts):
    expected = []
    for _, rows in tracts.dropna(subset="distance").groupby("county_id"):
        x, n = rows.set_index("geoid").distance, len(rows)
        neighbours, mean, std_dev = (
            neighbours_among(model, set(x.index)),
            x.mean(),
            x.std(ddof=0),
        )
        for geoid in x.index:
            window = [x[member] for member in (geoid, *neighbours.get(geoid, []))]
            k, z = len(window), np.nan
            if k < n and std_dev:
                z = (sum(window) - k * mean) / (
                    std_dev * np.sqrt(k * (n - k) / (n - 1))
                )
            spot = "hot" if z >= 1.96 else "cold" if z <= -1.96 else "neither"
            expected.append({"geoid": geoid, "window_size": k, "gi_z": z, "spot": spot})
    assert_rows_match(run(findings.getis_ord_hotspots), expected)


def test_low_access_regions(run, model, tracts):
    low_access = tracts[tracts.is_low]
    edges = (
        (p["geoid"], p["neighbor_geoid"])
        for p in model.adjacency
        if p["contact"] != "corner"
    )
    labels = label_connected_components(
        low_access.geoid, filter(set(low_access.geoid).issuperset, edges)
    )
    region_tracts = low_access.assign(
        region_id=low_access.geoid.map(labels),
        worst=low_access.access_tier.str[0] == "V",
    )
    totals = region_tracts.groupby("region_id", as_index=False).agg(
        tract_count=("geoid", "size"),
        population=("total_pop", "sum"),
        very_low_count=("worst", "sum"),
    )
    assert_rows_match(
        run(findings.low_access_regions), region_tracts.merge(totals).to_dict("records")
    )


def test_site_new_parks(run, model):
    with_distance = (
        tract for tract in model.access if tract["nearest_park_distance_m"] is not None
    )
    assert_rows_match(
        run(findings.site_new_parks), select_sites_greedily(with_distance), rel=1e-7
    )


def test_place_access(run, model):
    access_by_geoid = index_by_key(model.access, "geoid")
    expected = []
    for place in model.valid(model.places):
        tract_populations = [
            (
                access_by_geoid[zone["geoid"]],
                access_by_geoid[zone["geoid"]]["total_pop"] * sqm / zone["area_sqm"],
            )
            for zone, sqm in model.zones.overlaps(place)
            if sqm > 1 and zone["geoid"] in access_by_geoid
        ]
        park_areas = [sqm for _, sqm in model.parks.overlaps(place) if sqm > 1]
        population = sum(count for _, count in tract_populations)
        totals = {
            "park_sqm_per_capita": sum(park_areas),
            "mean_distance_m": sum(
                n * tract["nearest_park_distance_m"] for tract, n in tract_populations
            ),
            "low_access_share": sum(
                n for tract, n in tract_populations if "Low" in tract["access_tier"]
            ),
        }
        expected.append(
            {
                "place_id": place["place_id"],
                "tract_count": len(tract_populations),
                "population": population,
            }
            | {"park_count": len(park_areas), "park_area_sqm": sum(park_areas)}
            | {
                name: total / population if population else None
                for name, total in totals.items()
            }
        )
    assert_rows_match(run(findings.place_access), expected, rel=1e-7, slack=1e-4)
