"""Hilbert curve sort key for preserving spatial locality."""

from __future__ import annotations

from greensward.functions.sql import Sql, clamp, let

_BITS_PER_STEP = 4
_NUM_STEPS = 7
_CELLS_PER_AXIS = 1 << (_BITS_PER_STEP * _NUM_STEPS)


def hilbert_key(bbox: Sql) -> Sql:
    """Return the Hilbert index of a lon/lat bounding box's centre, using cells of about 15 cm.

    Each step encodes four bits per axis. The accumulator holds the partial key and, in its two
    lowest bits, the curve's orientation in the current cell.
    """
    mask = (1 << _BITS_PER_STEP) - 1
    cell_x, cell_y = (
        f"int({clamp(f'(({bbox}.{axis}min + {bbox}.{axis}max) / 2 + 180) / 360')} "
        f"* {_CELLS_PER_AXIS - 1})"
        for axis in "xy"
    )
    lookup_index = f"""int(walk & 3) * {1 << 2 * _BITS_PER_STEP}
        + (shiftright(cell[0], low) & {mask}) * {1 << _BITS_PER_STEP}
        + (shiftright(cell[1], low) & {mask})"""
    key_expr = f"""aggregate(
        sequence({_BITS_PER_STEP * (_NUM_STEPS - 1)}, 0, -{_BITS_PER_STEP}),
        0L,
        (walk, low) -> shiftleft(walk & -4, {2 * _BITS_PER_STEP})
            + from_json('{_build_step_table()}', 'array<int>')[{lookup_index}],
        walk -> shiftright(walk, 2))"""
    return let("cell", f"array({cell_x}, {cell_y})", key_expr)


def _build_step_table() -> list[int]:
    indices = range(1 << _BITS_PER_STEP)
    return [
        _encode_step(orientation, x, y)
        for orientation in range(4)
        for x in indices
        for y in indices
    ]


def _encode_step(orientation: int, x: int, y: int) -> int:
    """Return a subgrid cell's Hilbert index, followed by two bits for the next orientation."""
    swapped = orientation & 1
    mirrored = orientation >> 1
    index = 0
    for bit in reversed(range(_BITS_PER_STEP)):
        x_bit = (x >> bit & 1) ^ mirrored
        y_bit = (y >> bit & 1) ^ mirrored
        if swapped:
            x_bit, y_bit = y_bit, x_bit
        index = index * 4 + ((3 * x_bit) ^ y_bit)
        if not y_bit:
            swapped, mirrored = swapped ^ 1, mirrored ^ x_bit
    return index * 4 + mirrored * 2 + swapped
