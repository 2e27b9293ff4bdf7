"""Point-in-time joins to effective-dated tables, using binning to avoid a nested loop join.

Each interval is exploded into the bins it overlaps, at the finest width that needs at most ``MAX_BINS``, so one ending
in the year 9999 costs no more than a one-year interval. Each date then probes one bin per width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns, first_match
from ballast.operators.joins import lookup

# Bins are 2 ** bits days wide: about a month, three years, ninety years, and so on up to the full date range.
BIN_BITS = (5, 10, 15, 20, 27)
MAX_BINS = 32


def in_force(
    as_of: str, start: str = "effective_from", end: str = "effective_to"
) -> str:
    """Build an inclusive range predicate on ``as_of``. A null start is unbounded; a null end or date never matches."""
    return f"(coalesce({start} <= {as_of}, true) AND {end} >= {as_of})"


def join_effective(
    df: DataFrame,
    intervals: DataFrame,
    as_of: str,
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each row of ``df`` to all ``intervals`` that match its ``on`` keys and are ``in_force`` at ``as_of``.

    ``as_of`` is a date column, and ``how`` is ``inner`` or ``left``. Null keys never match. Both tables may be large:
    only distinct keys and dates probe the bins, and ``df`` is shuffled once, to join the matches.
    """
    start = f"coalesce(unix_date(effective_from), {-(2**31)})"
    end = "unix_date(effective_to)"
    width_cases = (
        (f"shiftright({end}, {bits}) - shiftright({start}, {bits}) < {MAX_BINS}", bits)
        for bits in BIN_BITS
    )
    binned = derive_columns(
        intervals.where(f"{start} <= {end}"), _bits=first_match(width_cases)
    ).selectExpr(
        "*",
        f"explode(sequence(shiftright({start}, _bits), shiftright({end}, _bits))) AS _bin",
    )
    bins = ", ".join(
        f"struct({bits} AS _bits, shiftright(unix_date({as_of}), {bits}) AS _bin)"
        for bits in BIN_BITS
    )
    probes = df.select(*on, as_of).distinct().selectExpr("*", f"inline(array({bins}))")
    matches = lookup(probes, binned, [*on, "_bin", "_bits"], how="inner").where(
        in_force(as_of)
    )
    return lookup(df, matches.drop("_bin", "_bits"), [*on, as_of], how=how)
