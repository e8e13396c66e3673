"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordinal codes of the ordered categories: plans, contracts, complexity and risk.
PLAN_ORDER = ["starter", "growth", "enterprise"]
CONTRACT_ORDER = ["monthly", "annual"]
COMPLEXITY_ORDER = ["basic", "advanced", "power"]
RISK_ORDER = ["low", "medium", "high"]


def ordinal(col: Column | str, order: list[str]) -> Column:
    """Zero-based code of ``col`` within ``order``; null when not listed."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(None).cast("int")
    for i, value in reversed(list(enumerate(order))):
        expr = F.when(c == F.lit(value), F.lit(i)).otherwise(expr)
    return expr


def round_half_up(col: Column | str, places: int) -> Column:
    """Round half away from zero on the decimal value (Spark's ``round``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)


def round_decimal_half_up(col: Column | str, places: int) -> Column:
    """Round half away from zero as the decimal arithmetic intends.

    A product of short decimals can land just below a half in binary, for
    example 0.2145 x 0.3 = 0.06434999999999999, which is the half 0.06435 as
    a decimal. Values within 1e-7 of a unit in the last kept place below a
    half are taken as the half.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5 + 1e-7)) / F.lit(scale)


def clean_label(col: Column | str) -> Column:
    """Trim surrounding white space and lower-case; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def uniform_hash(salt: str, key: Column, seed: int = 42) -> Column:
    """Reproducible uniform draw in [0, 1) for ``key``.

    The first 13 hex digits (52 bits) of md5('<seed>:<salt>:<key>') read as an
    integer and divided by 2^52. It depends only on the key, so it gives the
    same draw on every executor and every rerun, whatever the partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string")))
    as_int = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return as_int.cast("double") / F.lit(float(2**52))


def display_name(col: Column | str) -> Column:
    """Readable name: underscores become spaces and each run of letters is
    capitalised (first letter upper, the rest lower), so 'no-code_flows'
    becomes 'No-Code Flows'."""
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.regexp_replace(c, "_", " ")
    parts = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), F.lower(p.substr(F.lit(2), F.length(p)))),
        ).otherwise(p),
    )
    return F.array_join(cased, "")


def parse_tag_list(col: Column | str) -> Column:
    """Split a pipe-joined tag string into a clean list.

    Parts are trimmed, empty parts dropped and later repeats removed, keeping
    the order of first appearance and the original case; null gives [].
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.coalesce(c, F.lit("")), r"\|")
    trimmed = F.transform(parts, lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    kept = F.filter(trimmed, lambda p: p != F.lit(""))
    return F.array_distinct(kept)
