"""Strict numeric parsing of untrusted strings."""

from __future__ import annotations

from greensward.functions.sql import Sql, let

# A plain cast would also accept NaN, Infinity, hexadecimal and suffixes such as 12d.
_DECIMAL_PATTERN = r"r'\A *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z'"


def parse_double(text: Sql) -> Sql:
    """Parse a finite decimal number as a double, allowing surrounding spaces; otherwise null."""
    parsed = f"IF({text} RLIKE {_DECIMAL_PATTERN}, try_cast({text} AS double), NULL)"
    return let("parsed", parsed, "IF(abs(parsed) < double('inf'), parsed, NULL)")


def parse_bigint(text: Sql) -> Sql:
    """Parse an exact 64-bit integer in any format ``parse_double`` accepts; otherwise null."""
    exact_value = let(
        "exact",
        f"try_cast({text} AS decimal(38, 18))",
        "IF(exact % 1 = 0, try_cast(exact AS bigint), NULL)",
    )
    fallback = f"CASE WHEN rough = 0 THEN 0L WHEN abs(rough) BETWEEN 1 AND 1e19 THEN {exact_value} END"
    is_plain_integer = rf"{text} RLIKE r'\A-?[0-9]{{1,18}}\z'"
    return f"IF({is_plain_integer}, try_cast({text} AS bigint), {let('rough', parse_double(text), fallback)})"
