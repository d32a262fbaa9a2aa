"""A minimal Mapbox Vector Tile (MVT) decoder."""

from __future__ import annotations

import io
import struct
from collections import defaultdict


def read_tile(data: bytes) -> dict[str, list[dict]]:
    """Return features by layer name, each with its properties and ``polygons`` in tile coordinates."""
    layers = {}
    for layer in map(_parse_message, _parse_message(data)[3]):
        assert layer[15] == [2] and layer[5] == [4096]
        keys, values = [key.decode() for key in layer[3]], [
            _decode_value(value) for value in layer[4]
        ]
        features = layers.setdefault(layer[1][0].decode(), [])
        assert not features
        for feature in map(_parse_message, layer[2]):
            tags = _decode_packed_varints(feature[2][0])
            properties = {
                keys[key]: values[value] for key, value in zip(tags[::2], tags[1::2])
            }
            features.append(
                {
                    **properties,
                    "polygons": _decode_polygons(_decode_packed_varints(feature[4][0])),
                }
            )
    return layers


def signed_area(ring: list) -> float:
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2


def _decode_polygons(encoded_geometry: list[int]) -> list:
    polygons = []
    ring = []
    x = 0
    y = 0
    stream = iter(encoded_geometry)
    for command in stream:
        if command & 7 == 7:
            if signed_area(ring + ring[:1]) > 0:
                polygons.append([])
            polygons[-1].append(ring + ring[:1])
            ring = []
            continue
        assert (command == 9) == (not ring)
        for _ in range(command >> 3):
            x = x + _decode_zigzag(next(stream))
            y = y + _decode_zigzag(next(stream))
            ring.append((x, y))
    return polygons


def _decode_value(data: bytes):
    ((field_number, (value,)),) = _parse_message(data).items()
    return {
        1: bytes.decode,
        3: lambda raw: struct.unpack("<d", raw)[0],
        6: _decode_zigzag,
    }[field_number](value)


def _decode_zigzag(number: int) -> int:
    return -(number + 1) // 2 if number % 2 else number // 2


def _read_varint(stream: io.BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)


def _decode_packed_varints(data: bytes) -> list[int]:
    stream = io.BytesIO(data)
    return [_read_varint(stream) for byte in data if byte < 128]


def _parse_message(data: bytes) -> dict[int, list]:
    fields = defaultdict(list)
    stream = io.BytesIO(data)
    while stream.tell() < len(data):
        number, wire_type = divmod(_read_varint(stream), 8)
        value = 8 if wire_type == 1 else _read_varint(stream)
        fields[number].append(stream.read(value) if wire_type else value)
    return fields
