"""Compact, lossless coordinate encoding to reduce shuffle size.

Source coordinates have six or seven decimal places, but as doubles they take 16 bytes per vertex
and compress poorly. Encoding each vertex as a cell index in a grid over the geometry's bounding box
takes about four bytes. A geometry is packed only if every double round-trips bit for bit.
"""

from __future__ import annotations

from greensward.functions.geometry import box_from_coordinates
from greensward.functions.sql import Sql, let, number

_CELLS_PER_DEGREE = (1e6, 1e7)


def pack_parts(parts: Sql, bbox: Sql) -> Sql:
    """Pack a geometry's parts, returning null if they cannot be packed losslessly."""
    cells = f"transform({parts}, part -> transform(part, path -> {_encode_positions('path')}))"
    return _packed(f"flatten({parts})", bbox, cells)


def unpack_parts(packed: Sql, bbox: Sql) -> Sql:
    """Decode the output of ``pack_parts``. ``bbox`` must match the one used for packing."""
    parts = f"transform({packed}.cells, part -> transform(part, path -> {_decode_positions('path')}))"
    return let("grid", _grid_layout(bbox, f"{packed}.scale"), parts)


def pack_chains(chains: Sql, bbox: Sql) -> Sql:
    """Pack an outline contained in ``bbox``, returning null if it cannot be packed losslessly."""
    cells = f"transform({chains}, chain -> (chain.side AS side, {_encode_positions('chain')} AS path))"
    return _packed(chains, bbox, cells)


def unpack_chains(packed: Sql, bbox: Sql) -> Sql:
    """Decode the output of ``pack_chains``. ``bbox`` must match the one used for packing."""
    fields = f"'box', {box_from_coordinates('run.x', 'run.y')}, 'x', run.x, 'y', run.y, 'side', chain.side"
    chain = let("run", _decode_positions("chain.path"), f"named_struct({fields})")
    chains = f"transform({packed}.cells, chain -> {chain})"
    return let("grid", _grid_layout(bbox, f"{packed}.scale"), chains)


def _packed(paths: Sql, bbox: Sql, cells: Sql) -> Sql:
    def is_on_grid(axis: str, scale: Sql) -> Sql:
        # Negative zero compares equal to zero but would lose its sign in a round trip.
        return f"""forall(path.{axis}, v ->
            rint(v * {scale}) / {scale} = v AND (v != 0 OR string(v) = '0.0'))"""

    def is_in_bounds(axis: str, limit: int) -> Sql:
        return f"""-{limit} <= {bbox}.{axis}min AND {bbox}.{axis}min <= array_min(path.{axis})
            AND array_max(path.{axis}) <= {bbox}.{axis}max AND {bbox}.{axis}max <= {limit}"""

    scale_branches = " ".join(
        f"WHEN forall(paths, path -> {is_on_grid('x', scale)} AND {is_on_grid('y', scale)}) THEN {scale}"
        for scale in map(number, _CELLS_PER_DEGREE)
    )
    has_valid_paths = f"""size(paths) > 0 AND forall(paths, path ->
        size(path.x) = size(path.y) AND {is_in_bounds("x", 180)} AND {is_in_bounds("y", 90)})"""
    coarsest_scale = let(
        "paths", paths, f"IF({has_valid_paths}, CASE {scale_branches} END, NULL)"
    )
    packed = let(
        "grid",
        _grid_layout(bbox, "fit"),
        f"named_struct('scale', fit, 'cells', {cells})",
    )
    return let("fit", coarsest_scale, f"IF(fit IS NULL, NULL, {packed})")


def _grid_layout(bbox: Sql, scale: Sql) -> Sql:
    """Return the grid's scale, origin, height in cells and hex digits per cell index."""
    west, south = (f"rint({bbox}.{axis}min * {scale})" for axis in "xy")
    width = f"bigint(rint({bbox}.xmax * {scale}) - {west} + 1)"
    height = f"bigint(rint({bbox}.ymax * {scale}) - {south} + 1)"
    return f"""named_struct('scale', {scale}, 'west', {west}, 'south', {south}, 'height', {height},
        'digits', greatest(2, length(hex({width} * {height} - 1))))"""


def _encode_positions(path: Sql) -> Sql:
    cell_index = """bigint(rint(at_x * grid.scale) - grid.west) * grid.height
        + bigint(rint(at_y * grid.scale) - grid.south)"""
    hex_indices = f"zip_with({path}.x, {path}.y, (at_x, at_y) -> lpad(hex({cell_index}), grid.digits, '0'))"
    padding = f"repeat('0', size({path}.x) % 2 * grid.digits % 2)"
    return f"unhex(concat(concat_ws('', {hex_indices}), {padding}))"


def _decode_positions(encoded: Sql) -> Sql:
    cell_indices = f"""transform(regexp_extract_all(hex({encoded}), repeat('.', grid.digits), 0),
        digits -> bigint(conv(digits, 16, 10)))"""
    path = """named_struct(
        'x', transform(cells, cell -> (grid.west + cell div grid.height) / grid.scale),
        'y', transform(cells, cell -> (grid.south + cell % grid.height) / grid.scale))"""
    return let("cells", cell_indices, path)
