import json
import random

from greensward.analysis.siting import site_new_parks
from greensward.operators.shapes import with_geometry
from tests.support.compare import assert_rows_match
from tests.support.model import select_sites_greedily
from tests.support.shapes import make_polygon, make_bbox_ring

SCHEMA = "geoid string, total_pop long, nearest_park_distance_m double, geometry string"


def test_candidate_pruning_preserves_selection_in_large_county_without_parks(spark):
    rng, tracts = random.Random(17), []
    county_distances = [("01025", 40_000.0)] * 700 + [
        ("01027", 90.0),
        ("01027", 0.0),
        ("01029", 0.0),
    ]
    for i, (county_id, distance_m) in enumerate(county_distances):
        x = rng.uniform(-89.5, -89.2)
        y = rng.uniform(43, 43.2)
        tracts.append(
            {
                "geoid": f"{county_id}{i:06d}",
                "total_pop": rng.randint(1, 5000),
                "nearest_park_distance_m": distance_m,
                "geometry": json.dumps(
                    make_polygon(make_bbox_ring(x - 1e-3, y - 1e-3, x + 1e-3, y + 1e-3))
                ),
                "centre": (x, y),
            }
        )
    access_df = with_geometry(spark.createDataFrame(tracts, SCHEMA))
    assert_rows_match(
        site_new_parks(access_df, 3), select_sites_greedily(tracts, 3), rel=1e-7
    )
