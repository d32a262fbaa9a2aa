"""Reference implementation of the full study in plain Python and JTS."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property

import duckdb
import numpy as np
import pyarrow.parquet as pq

from greensward.plans.zones import ZONE_FIELDS
from greensward.queries import equivalent_sql
from greensward.sources.raw import REQUIRED_COLUMNS
from tests.support import geodesy
from tests.support.compare import index_by_key
from tests.support.jts import JtsConverter, polygons_of, extract_positions

BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
LOW_ACCESS_TIERS = ("Low Access", "Very Low Access")


def group_by_key(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def try_parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def transform_positions(item, transform: Callable):
    """Return a copy of a geometry with ``transform`` applied to every position."""
    if isinstance(item, dict):
        return {
            name: transform_positions(value, transform) for name, value in item.items()
        }
    if isinstance(item, list) and item and isinstance(item[0], int | float):
        return list(transform(*item[:2]))
    return (
        [transform_positions(child, transform) for child in item]
        if isinstance(item, list)
        else item
    )


def summarize_geometry(geometry: dict | None) -> dict:
    """Return the geometry with its type, position count and bounding box, as query columns."""
    points = extract_positions(geometry)
    has_bbox = points and geometry["type"] != "GeometryCollection"
    bbox = (
        [*np.min(points, axis=0), *np.max(points, axis=0)] if has_bbox else [None] * 4
    )
    return {
        "geometry": geometry,
        "geometry_kind": geometry and geometry["type"],
        "position_count": geometry and len(points),
        **dict(zip(BBOX_COLUMNS, bbox)),
    }


def map_zone_fields(fields: dict) -> dict:
    return {column: fields.get(field) for field, column in ZONE_FIELDS.items()}


def classify_access_tier(
    area: float, distance: float | None, thresholds=(23, 111, 107, 457)
) -> str:
    low_area, high_area, near_distance, far_distance = thresholds
    is_near = distance is not None and distance <= near_distance
    is_far = distance is not None and distance > far_distance
    if area >= high_area and is_near:
        return "High Access"
    return ["Moderate Access", "Low Access", "Very Low Access"][
        int(area < low_area) + int(is_far)
    ]


class ReferenceLayer:
    """In-memory layer of rows with valid geometry, searched by a linear bounding-box scan."""

    def __init__(self, jts: JtsConverter, rows: Iterable[dict]):
        self.jts = jts
        self.rows = [row if "shape" in row else self._shaped(row) for row in rows]
        self._boxes = np.array(
            [[row[b] for b in BBOX_COLUMNS] for row in self.rows]
        ).reshape(-1, 4)

    def __iter__(self):
        return iter(self.rows)

    def where(self, condition: Callable[[dict], bool]) -> ReferenceLayer:
        return ReferenceLayer(self.jts, filter(condition, self.rows))

    def near(self, bbox: list[float], radius_deg: float = 0) -> list[dict]:
        return [self.rows[i] for i in np.flatnonzero(self._gaps(bbox) <= radius_deg)]

    def meeting(self, row: dict) -> list[dict]:
        candidates = self.near([row[bound] for bound in BBOX_COLUMNS])
        return [
            other for other in candidates if row["shape"].intersects(other["shape"])
        ]

    def overlaps(self, row: dict) -> list[tuple[dict, float]]:
        overlapping = [
            other
            for other in self.meeting(row)
            if not row["shape"].touches(other["shape"])
        ]
        intersections = (
            self.jts.intersection(row["shape"], other["shape"]) for other in overlapping
        )
        return [
            (o, geodesy.area_sqm(self.jts.polygons(shape)))
            for o, shape in zip(overlapping, intersections)
        ]

    def within(
        self, lon: float, lat: float, radius_m: float
    ) -> list[tuple[float, dict]]:
        candidates = self.near(
            [lon, lat] * 2, radius_m / 100_000 / np.cos(np.radians(lat))
        )
        pairs = (
            (geodesy.distance_m(lon, lat, polygons_of(row["geometry"])), row)
            for row in candidates
        )
        return [(distance, row) for distance, row in pairs if distance <= radius_m]

    def nearest(self, lon: float, lat: float, k: int = 1) -> list[dict]:
        """Return the ``k`` nearest rows by planar distance in degrees, breaking ties by row order."""
        point = self.jts.point(lon, lat)
        bbox_distances = self._gaps([lon, lat] * 2)
        candidates = []
        for index in np.argsort(bbox_distances):
            if (
                len(candidates) >= k
                and bbox_distances[index] > sorted(candidates)[k - 1][0] + 1e-11
            ):
                break
            candidates.append((self.rows[index]["shape"].distance(point), index))
        tie_threshold = min(candidates, default=[0])[0] + 1e-11
        return [
            self.rows[i]
            for _, i in sorted((max(d, tie_threshold), i) for d, i in candidates)[:k]
        ]

    def _gaps(self, bbox: list[float]) -> np.ndarray:
        axis_gaps = np.maximum(
            self._boxes[:, :2] - bbox[2:], bbox[:2] - self._boxes[:, 2:]
        )
        return np.hypot(*axis_gaps.clip(0).T)

    def _shaped(self, row: dict) -> dict:
        shape = self.jts.shape(row["geometry"])
        is_polygon = row["geometry"]["type"].endswith("Polygon")
        area = geodesy.area_sqm(polygons_of(row["geometry"])) if is_polygon else 0
        return {
            **row,
            **summarize_geometry(row["geometry"]),
            "shape": shape,
            "area_sqm": area,
        }


class Model:
    """Expected layers and tables computed from the study data in ``data_dir``."""

    def __init__(self, jts: JtsConverter, data_dir: str):
        self.jts = jts
        self.data_dir = data_dir

    def raw(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in REQUIRED_COLUMNS:
                connection.read_parquet(f"{self.data_dir}/{name}.parquet").create_view(
                    name
                )
            return connection.sql(statement).to_arrow_table().to_pylist()

    def status(self, geometry: dict | None) -> str:
        if geometry is None:
            return "missing"
        if geometry["type"] not in ("Polygon", "MultiPolygon"):
            return "not_polygon"
        if not extract_positions(geometry):
            return "empty"
        return "valid" if self.jts.is_valid(geometry) else "invalid"

    def judged(self, row: dict, geometry: dict | None) -> dict:
        return {**row, **summarize_geometry(geometry), "status": self.status(geometry)}

    def valid(self, rows: Iterable[dict]) -> ReferenceLayer:
        return ReferenceLayer(
            self.jts, (row for row in rows if row["status"] == "valid")
        )

    def read_features(self, table_name: str) -> list[dict]:
        rows = (
            {**row, "tags": dict(row["tags"] or [])} for row in self.raw(table_name)
        )
        return [self.judged(row, try_parse_json(row["geometry"])) for row in rows]

    @cached_property
    def zone_rows(self) -> list[dict]:
        return [
            self.judged(row, try_parse_json(row["geometry"]))
            for row in self.raw("tract_features")
        ]

    @cached_property
    def unique_zones(self) -> dict[str, dict]:
        distinct_rows = {tuple(row.items()) for row in self.raw("tract_features")}
        geoid_counts = Counter(dict(row)["geoid"] for row in distinct_rows)
        return {
            row["geoid"]: row
            for row in self.zone_rows
            if geoid_counts[row["geoid"]] == 1
        }

    @cached_property
    def zones(self) -> ReferenceLayer:
        layer = self.valid(self.unique_zones.values())
        for zone in layer:
            centroid = zone["shape"].getCentroid()
            zone["centre"] = centroid.getX(), centroid.getY()
        return layer

    @cached_property
    def zone_updates(self) -> list[dict]:
        updates = []
        for response in index_by_key(
            self.raw("boundary_responses"), "response_id"
        ).values():
            body = (
                try_parse_json(response["body"])
                if response["http_status"] == 200
                else None
            )
            for feature_no, feature in enumerate((body or {}).get("features", []), 1):
                fields = {
                    name.lower(): value for name, value in feature["properties"].items()
                }
                row = {**response, "feature_no": feature_no, **map_zone_fields(fields)}
                updates.append(self.judged(row, feature["geometry"]))
        return updates

    @cached_property
    def attributes(self) -> dict[str, dict]:
        return index_by_key(self.sql(equivalent_sql.CLEAN_ATTRIBUTES), "geoid")

    @cached_property
    def enriched(self) -> list[dict]:
        rows = self.sql(equivalent_sql.ENRICH_ZONES)
        return [{**self.unique_zones[row["geoid"]], **row} for row in rows]

    @cached_property
    def places(self) -> list[dict]:
        places = []
        for response in self.raw("place_responses"):
            body = try_parse_json(response["body"])
            polygon_candidates = (
                {**candidate, "candidate_no": candidate_no}
                for candidate_no, candidate in enumerate(
                    body if isinstance(body, list) else [], 1
                )
                if candidate["geojson"]["type"].endswith("Polygon")
            )
            first_match = next(polygon_candidates, {})
            places.append(
                self.judged(
                    {**response, "candidate": first_match}, first_match.get("geojson")
                )
            )
        return places

    @cached_property
    def features(self) -> list[dict]:
        return self.read_features("tagged_features")

    @staticmethod
    def in_degrees(features: Iterable[dict]) -> list[dict]:
        supported_features = (
            f for f in features if f["geometry"] and f["srid"] in (4326, 3857)
        )
        return [
            (
                f
                | summarize_geometry(
                    transform_positions(f["geometry"], geodesy.from_mercator)
                )
                if f["srid"] == 3857
                else f
            )
            for f in supported_features
        ]

    @staticmethod
    def latest(features: Iterable[dict]) -> list[dict]:
        versions = group_by_key(features, lambda f: (f["element"], f["id"]))
        return [
            min(versions[key], key=lambda f: (-f["version"], f["place_id"]))
            for key in sorted(versions)
        ]

    def share_a_point(self, a: dict, b: dict) -> bool:
        """Check whether two possibly invalid polygons intersect.

        They do if their boundaries intersect or one contains a ring of the other.
        """
        if not (a["position_count"] and b["position_count"]):
            return False
        if any(
            a[f"{axis}min"] > b[f"{axis}max"] or b[f"{axis}min"] > a[f"{axis}max"]
            for axis in "xy"
        ):
            return False
        rings_a, rings_b = (sum(polygons_of(row["geometry"]), []) for row in (a, b))
        for inner, outer in ((rings_a, rings_b), (rings_b, rings_a)):
            if any(geodesy.contains_points([outer], *ring[0][:2]) for ring in inner):
                return True
        boundary_a, boundary_b = (
            self.jts.shape(
                {"type": "MultiLineString", "coordinates": [r + r[:1] for r in rings]}
            )
            for rings in (rings_a, rings_b)
        )
        return boundary_a.intersects(boundary_b)

    def select_parks(self, features: Iterable[dict]) -> list[dict]:
        places = index_by_key(self.places, "place_id")
        park_features = (
            f
            for f in self.in_degrees(features)
            if f["tags"].get("leisure") in ("park", "recreation_ground")
            and f["status"] != "not_polygon"
            and f["place_id"] in places
            and self.share_a_point(f, places[f["place_id"]])
        )
        return [
            {**f, "park_id": park_id, "osm_element": f["element"], "osm_id": f["id"]}
            | {
                k: f["tags"].get(k)
                for k in ("name", "leisure", "access", "operator", "landuse")
            }
            for park_id, f in enumerate(self.latest(park_features), 1)
        ]

    @cached_property
    def all_parks(self) -> list[dict]:
        return self.select_parks(self.features)

    @cached_property
    def parks(self) -> ReferenceLayer:
        return self.valid(self.all_parks)

    def measure(self, zone: dict, parks: ReferenceLayer) -> dict:
        """Compute park overlap and nearest-park metrics for a zone, which may lack valid geometry."""
        overlaps = parks.overlaps(zone) if "shape" in zone else []
        nearest = (parks.nearest(*zone["centre"]) if "shape" in zone else []) or [{}]
        park = nearest[0]
        distance = park and geodesy.distance_m(
            *zone["centre"], polygons_of(park["geometry"])
        )
        return {
            "pieces": overlaps,
            "intersecting_park_count": len(overlaps),
            "park_area_sqm": sum(area for _, area in overlaps),
            "nearest_park_id": park.get("park_id"),
            "nearest_park_name": park.get("name"),
            "nearest_osm_element": park.get("element"),
            "nearest_osm_id": park.get("id"),
            "nearest_park_distance_m": distance if park else None,
        }

    @staticmethod
    def rate(tract: dict) -> dict:
        area_per_capita = tract["park_area_sqm"] / tract["total_pop"]
        tier = classify_access_tier(area_per_capita, tract["nearest_park_distance_m"])
        return {**tract, "park_sqm_per_capita": area_per_capita, "access_tier": tier}

    @cached_property
    def measured(self) -> dict[str, dict]:
        zones = self.unique_zones | index_by_key(self.zones, "geoid")
        return {
            geoid: zone | self.measure(zone, self.parks)
            for geoid, zone in zones.items()
        }

    @cached_property
    def access(self) -> list[dict]:
        populated_zones = (zone for zone in self.enriched if zone["has_population"])
        return [
            self.rate(self.measured[zone["geoid"]] | zone) for zone in populated_zones
        ]

    @cached_property
    def in_reach(self) -> list[dict]:
        return [
            {
                **park,
                "geoid": zone["geoid"],
                "distance_m": distance_m,
                "park_sqm": park["area_sqm"],
            }
            for zone in self.zones
            for distance_m, park in self.parks.within(*zone["centre"], 457)
        ]

    @cached_property
    def adjacency(self) -> list[dict]:
        return [
            {
                "geoid": zone["geoid"],
                "neighbor_geoid": other["geoid"],
                "contact": self.jts.contact(zone["shape"], other["shape"]),
            }
            for zone in self.zones
            for other in self.zones.meeting(zone)
            if other is not zone
        ]


def label_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Label each node with the smallest node in its component, using depth-first search."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    labels = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def select_sites_greedily(tracts: Iterable[dict], max_sites: int = 5) -> list[dict]:
    """Greedily select new park sites in each county using the full pairwise distance matrix."""
    selected_sites = []
    for county_id, county_tracts in group_by_key(
        tracts, lambda tract: tract["geoid"][:5]
    ).items():
        county_tracts.sort(key=lambda tract: tract["geoid"])
        lon, lat = np.array([tract["centre"] for tract in county_tracts]).T
        population = np.array([tract["total_pop"] for tract in county_tracts])
        park_distances = np.array(
            [tract["nearest_park_distance_m"] for tract in county_tracts]
        )
        distance_matrix = geodesy.vincenty_distance(
            lon[:, None], lat[:, None], lon, lat
        )
        for pick_no in range(1, max_sites + 1):
            gains = (park_distances - distance_matrix).clip(0) @ population
            best_index = gains.round(3).argmax()
            if gains[best_index] > 0:
                selected_sites.append(
                    {
                        "county_id": county_id,
                        "pick_no": pick_no,
                        "geoid": county_tracts[best_index]["geoid"],
                        "person_metres_saved": gains[best_index],
                        "people_helped": population[
                            distance_matrix[best_index] < park_distances
                        ].sum(),
                    }
                )
            park_distances = np.minimum(park_distances, distance_matrix[best_index])
    return selected_sites
