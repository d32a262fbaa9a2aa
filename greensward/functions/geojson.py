"""GeoJSON parsing and serialization."""

from __future__ import annotations

from collections.abc import Sequence

from greensward.functions.geometry import LON_LAT, make_geometry
from greensward.functions.sql import Sql, let, parse_json

# Coordinate array nesting depth of a single part. The Multi types are one level deeper.
_NESTING_DEPTHS = {"Polygon": 3, "LineString": 2, "Point": 1}


def parse_geometry(text: Sql, srid: Sql | int = LON_LAT) -> Sql:
    """Parse a GeoJSON geometry string, returning null if it is malformed.

    The input must be complete JSON with a geometry type and coordinates that are either empty or
    correctly nested for that type. Geometric validity is not checked: rings may be unclosed.
    """
    # Extract the innermost objects to flatten collections at any nesting depth.
    member_jsons = (
        f"""regexp_extract_all({text}, '[{{][^{{}}]*"coordinates"[^{{}}]*[}}]', 0)"""
    )
    members = f"""CASE
        WHEN declared != 'GeometryCollection'
            THEN array(named_struct('kind', declared, 'text', {text}))
        WHEN {parse_json(text, "struct<geometries:array<string>>")}.geometries IS NOT NULL
            THEN transform({member_jsons}, piece ->
                named_struct('kind', get_json_object(piece, '$.type'), 'text', piece))
        END"""
    parts = f"""flatten(transform({members}, member ->
        transform({_coordinates_by_part("member.kind", "member.text")}, part -> named_struct(
            'kind', replace(member.kind, 'Multi', ''),
            'paths', transform(part, path -> named_struct(
                'x', transform(path, position -> get(position, 0)),
                'y', transform(path, position -> get(position, 1))))))))"""
    has_finite_coords = f"forall(flatten(pieces.paths), path -> {_all_finite('path.x')} AND {_all_finite('path.y')})"
    geometry = make_geometry("declared", "pieces.paths", srid, "pieces.kind")
    geometry_or_null = let(
        "pieces", parts, f"IF({has_finite_coords}, {geometry}, NULL)"
    )
    return let("declared", extract_geometry_type(text), geometry_or_null)


def extract_geometry_type(text: Sql) -> Sql:
    """Extract the GeoJSON ``type``, skipping JSON parsing for the common Polygon prefix."""
    has_polygon_prefix = f"""startswith({text}, '{{"type":"Polygon",')"""
    return f"IF({has_polygon_prefix}, 'Polygon', get_json_object({text}, '$.type'))"


def format_geometry(geometry: Sql = "geometry") -> Sql:
    """Serialize a geometry to GeoJSON with coordinates that round-trip exactly."""
    kind = f"{geometry}.kind"
    positions = (
        "transform(part, path -> zip_with(path.x, path.y, (x, y) -> array(x, y)))"
    )
    coords_json = f"""CASE coalesce(get({geometry}.part_kinds, i), replace({kind}, 'Multi', ''))
        WHEN 'Polygon' THEN to_json(paths)
        WHEN 'LineString' THEN to_json(paths[0])
        ELSE to_json(paths[0][0]) END"""
    part_jsons = f"transform({geometry}.parts, (part, i) -> {let('paths', positions, coords_json)})"
    members = f"""zip_with({geometry}.part_kinds, texts, (part_kind, text) ->
        concat('{{"type":"', part_kind, '","coordinates":', text, '}}'))"""
    content = f"""CASE
        WHEN {kind} = 'GeometryCollection'
            THEN concat('"geometries":[', array_join({members}, ','), ']')
        WHEN startswith({kind}, 'Multi') THEN concat('"coordinates":[', array_join(texts, ','), ']')
        ELSE concat('"coordinates":', coalesce(get(texts, 0), '[]')) END"""
    return f"""concat('{{"type":"', {kind}, '",', {let("texts", part_jsons, content)}, '}}')"""


def format_feature(properties: Sequence[str], geometry: Sql = "geometry") -> Sql:
    """Serialize a row as a single-line GeoJSON Feature, including null properties."""
    fields = ", ".join(f"`{name}`" for name in properties)
    return f"""concat(
        '{{"type":"Feature","properties":',
        to_json(struct({fields}), map('ignoreNullFields', 'false')),
        ',"geometry":', coalesce({format_geometry(geometry)}, 'null'), '}}')"""


def _coordinates_by_part(kind: Sql, text: Sql) -> Sql:
    """Normalize any geometry type's coordinates to four levels: part, path, position, ordinate."""
    branches = []
    for base_type, depth in _NESTING_DEPTHS.items():
        single_part = f"filter(array({_parse_coordinates(text, depth)}), given -> NOT size(given) <=> 0)"
        for type_name, parts in (
            (base_type, single_part),
            (f"Multi{base_type}", _parse_coordinates(text, depth + 1)),
        ):
            if missing_levels := 3 - depth:
                parts = f"transform({parts}, given -> {'array(' * missing_levels}given{')' * missing_levels})"
            branches.append(f"WHEN '{type_name}' THEN {parts}")
    return f"CASE {kind} {' '.join(branches)} END"


def _parse_coordinates(text: Sql, depth: int) -> Sql:
    schema = f"struct<coordinates:{'array<' * depth}double{'>' * depth}>"
    return f"{parse_json(text, schema)}.coordinates"


def _all_finite(values: Sql) -> Sql:
    """Return true only if all values are finite; nulls propagate through ``array_contains``."""
    has_pos_inf, has_neg_inf = (
        f"array_contains({values}, double('{infinity}'))"
        for infinity in ("inf", "-inf")
    )
    return f"NOT ({has_pos_inf} OR {has_neg_inf})"
