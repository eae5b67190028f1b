"""The same column rules spelled as DuckDB SQL text.

Used to write independent cross-check queries that the test suite runs in
DuckDB over the same Parquet tables and compares with the Spark results.
Numeric literals use exponent form (``1e2``) so that DuckDB treats them as
doubles rather than decimals.
"""

from __future__ import annotations

from marketlens.functions.numeric import MISSING_NUMBER_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_NUMBER_TOKENS)


def trimmed(expr: str) -> str:
    return f"trim({expr})"


def missing_number(expr: str) -> str:
    return f"({expr} IS NULL OR {trimmed(expr)} IN ({_TOKENS}))"


def parse_number(expr: str) -> str:
    t = trimmed(expr)
    value = (
        f"CASE WHEN regexp_full_match({t}, "
        r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )
    return f"(CASE WHEN abs({value}) < 'inf'::DOUBLE THEN {value} END)"


def nan_to_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def safe_div(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) <> 0e0 THEN ({num}) / ({den}) END)"


def round_even(expr: str, n: int) -> str:
    s = f"1e{n}"
    return f"(round_even(({expr}) * {s}, 0) / {s} + 0e0)"


def round_half_up(expr: str, n: int) -> str:
    s = f"1e{n}"
    return f"(round(({expr}) * {s}, 0) / {s} + 0e0)"


def parse_time(expr: str) -> str:
    return f"strptime(trim({expr}), '%Y-%m-%d %H:%M:%S')"
