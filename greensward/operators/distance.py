"""Point-to-point and point-to-shape distances for rows that are already joined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.ellipsoid import (
    ECCENTRICITY_SQUARED,
    FLATTENING,
    SEMI_MAJOR_AXIS_M,
    meridian_radius,
    normal_radius,
    buffer_box,
)
from greensward.functions.geometry import box, boxes_intersect
from greensward.functions.outline import (
    EDGE_TOLERANCE_DEGREES,
    Edge,
    edge_intersects_box,
    exploded_edge,
    crosses_west_ray,
)
from greensward.functions.sql import Sql, clamp, compute_once, extend, number
from greensward.operators.blocks import pair_grouping_keys

_JUST_BELOW_ONE = number(1 - 1e-15)


def with_distance_m(
    pairs: DataFrame,
    start: tuple[Sql, Sql],
    end: tuple[Sql, Sql],
    output_column: str = "distance_m",
) -> DataFrame:
    """Add the ellipsoidal distance in metres between two ``(lon, lat)`` points.

    The closed-form approximation matches the geodesic to a tenth of a millimetre at 100 km, and to
    a few parts per million at intercontinental distances.
    """
    terms = {
        **_geocentric_terms("_p", start[1]),
        **_geocentric_terms("_q", end[1]),
        **_geodesic_terms("_p", "_q", f"{end[0]} - {start[0]}", "_metres"),
    }
    distance_expr = f"IF({start[1]} + {end[1]} IS NULL, NULL, _metres)"
    return compute_once(extend(pairs, **terms), output_column, distance_expr).select(
        *pairs.columns, output_column
    )


def shape_distances(
    pairs: DataFrame, id_columns: Sequence[str], search_radius_m: Sql
) -> DataFrame:
    """Compute the minimum distance from the point ``(lon, lat)`` to the shape in ``_outline``.

    The result has ``id_columns``, which must identify a pair, then ``planar_degrees`` and
    ``distance_m``. Each is minimised independently, and both are exactly 0 inside the shape or on
    its boundary. Edges beyond ``search_radius_m`` are pruned, so a pair farther apart than that
    may have an overestimated distance or be dropped.
    """
    edge = Edge("_x0", "_y0", "_x1", "_y1")
    spans_latitude = "_chain.box.ymin <= lat AND lat < _chain.box.ymax"
    # The point-in-polygon test needs all edges at the point's latitude, even beyond the radius.
    edges = (
        extend(
            pairs,
            _at=box("lon", "lat", "lon", "lat"),
            _view=buffer_box("_at", search_radius_m),
            **_geocentric_terms("_p", "lat"),
        )
        .selectExpr("*", "explode(_outline) AS _chain")
        .where(f"{boxes_intersect('_chain.box', '_view')} OR ({spans_latitude})")
        .selectExpr("*", "posexplode(_chain.y) AS (_i, _y)")
        .transform(
            extend,
            **dict(zip(edge, exploded_edge("_chain", "_i"))),
            _crossed=f"_chain.side != 0 AND {crosses_west_ray(edge, 'lon', 'lat')}",
        )
        .where(
            f"_i > 0 AND ({edge_intersects_box(edge, '_view')} OR (_y0 > lat) != (_y > lat))"
        )
    )
    # _east and _north are the edge start's offsets from the point. Estimate the closest point in
    # the plane, apply one correction for the earth's curvature, then compute the geodesic distance.
    edge_distances = extend(
        edges,
        _east="_x0 - coalesce(lon, 0D)",
        _north="_y0 - coalesce(lat, 0D)",
        _run="_x1 - _x0",
        _rise="_y1 - _y0",
        _flat=_closest_point_fraction("1"),
        _degrees="sqrt(pow(_east + _flat * _run, 2) + pow(_north + _flat * _rise, 2))",
        _guess=_closest_point_fraction("_p_cos * _p_cos"),
        **_geocentric_terms("_g", "_y0 + _guess * _rise"),
        _best=_gauss_newton_step("_guess", "_g"),
        **_geocentric_terms("_q", "_y0 + _best * _rise"),
        **_geodesic_terms("_p", "_q", "_east + _best * _run", "_metres"),
    )
    covers_point = f"count_if(_crossed) % 2 = 1 OR min(_degrees) <= {number(EDGE_TOLERANCE_DEGREES)}"
    min_distances = edge_distances.groupBy(*pair_grouping_keys(pairs, id_columns)).agg(
        F.expr(f"IF({covers_point}, 0D, min(_degrees)) AS planar_degrees"),
        F.expr(f"IF({covers_point}, 0D, min(_metres)) AS distance_m"),
    )
    return min_distances.select(*id_columns, "planar_degrees", "distance_m")


def _closest_point_fraction(lon_weight: Sql) -> Sql:
    """Return the closest point's fraction along the edge, in a plane with weighted longitudes."""
    dot_product = f"-({lon_weight} * _east * _run + _north * _rise)"
    return clamp(
        f"try_divide({dot_product}, {lon_weight} * _run * _run + _rise * _rise)"
    )


def _gauss_newton_step(fraction: str, prefix: str) -> Sql:
    """Refine the closest-point ``fraction`` by one Gauss-Newton step in the local tangent plane."""
    delta_lon = f"radians(_east + {fraction} * _run)"
    east = f"-_p_radius * sin({delta_lon})"
    north = f"{prefix}_cos * (_p_z - {prefix}_z) - {prefix}_sin * (_p_radius * cos({delta_lon}) - {prefix}_radius)"
    dx = f"({prefix}_radius * _run)"
    dy = f"({meridian_radius(f'{prefix}_n')} * _rise)"
    step = f"try_divide(({east}) * {dx} + ({north}) * {dy}, {dx} * {dx} + {dy} * {dy})"
    return clamp(f"{fraction} + degrees({step})")


def _geocentric_terms(prefix: str, lat: Sql) -> dict[str, Sql]:
    """Build the distances from the polar axis (``_radius``) and equatorial plane (``_z``)."""
    return {
        f"{prefix}_sin": f"coalesce(sin(radians({lat})), 0D)",
        f"{prefix}_cos": f"coalesce(cos(radians({lat})), 0D)",
        f"{prefix}_n": f"coalesce({normal_radius(f'{prefix}_sin')}, 0D)",
        f"{prefix}_radius": f"abs({prefix}_n * {prefix}_cos)",
        f"{prefix}_z": f"{number(1 - ECCENTRICITY_SQUARED)} * {prefix}_n * {prefix}_sin",
    }


def _geodesic_terms(
    p: str, q: str, delta_lon_degrees: Sql, output_column: str
) -> dict[str, Sql]:
    """Build the geodesic distance between two points from their exact chord, by Lambert's formula.

    ``_sine`` is the sine of half their central angle on the auxiliary sphere.
    """
    major = SEMI_MAJOR_AXIS_M
    minor = SEMI_MAJOR_AXIS_M * (1 - FLATTENING)
    z_term_template = "pow({}_z {} {}_z, 2) * " + number(1 / minor**2)
    return {
        "_level": f"""pow({q}_radius - {p}_radius, 2)
            + 4 * {p}_radius * {q}_radius * pow(sin(radians({delta_lon_degrees}) * 0.5D), 2)""",
        "_apart": z_term_template.format(q, "-", p),
        "_sine": clamp(
            f"sqrt(_level * {number(1 / major**2)} + _apart) * 0.5D",
            "1e-30",
            _JUST_BELOW_ONE,
        ),
        "_stretch": "asin(_sine) / _sine",
        "_tilt": f"{z_term_template.format(q, '+', p)} / (1 - _sine * _sine) - _apart / (_sine * _sine)",
        output_column: f"""sqrt(_level + _apart * {number(minor**2)}) * _stretch
            * (1 - {number(FLATTENING / 8)} * _tilt * (1 - sqrt(1 - _sine * _sine) / _stretch))""",
    }
