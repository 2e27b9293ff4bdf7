"""Deterministic sums that do not depend on row order or partitioning.

Booked amounts are converted to their shortest decimal representation, rounded once to a fixed scale (half away from
zero), and summed as fixed-point numbers. Computed values have no decimal representation to preserve, so they are
split into a few small integers (limbs), which sum several times faster than decimals.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Observation

from ballast.functions.expressions import derive_columns, literal, to_named_columns
from ballast.operators.reshape import union_tagged, unpivot_groups
from ballast.operators.totals import summarize

# Decimal scale of control totals, and of sums that replace a floating-point sum.
CONTROL_DECIMALS, FINE_DECIMALS = 4, 12
# Maximum integer digits in an amount. A control total can hold 1e14 rows of the largest amount.
AMOUNT_DIGITS = 20
# Fractional bits kept for a computed value (about twelve decimal places), bits per limb, and number of limbs.
FRACTION_BITS, LIMB_BITS, LIMBS = 40, 23, 4
# Limbs are summed without carry propagation, which limits a group to about two trillion rows.
MAX_LIMB_ROWS = 2 ** (64 - LIMB_BITS)
_RAISE_OVERFLOW = "raise_error('An exact total overflowed')"


def is_invalid(value: str) -> str:
    """Build a predicate for doubles that are NaN, infinite or too large. Spark orders NaN above every number."""
    return f"(abs({value}) >= 1e{AMOUNT_DIGITS})"


def fixed_point(value: str, scale: int = CONTROL_DECIMALS) -> str:
    """Build SQL that casts a double to a fixed-point decimal, yielding null for null or invalid input."""
    decimal_type = f"DECIMAL({AMOUNT_DIGITS + scale}, {scale})"
    return f"""CASE
        WHEN abs({value}) < {2**53}D THEN CAST({value} AS {decimal_type})
        WHEN NOT {is_invalid(value)} THEN CAST({_shortest_round_trip_integer(f"({value})")} AS {decimal_type})
    END"""


def _shortest_round_trip_integer(value: str) -> str:
    """Build SQL for the shortest round-trip form of a large double, which Java before 19 prints with extra digits."""
    deltas = (
        f"(rint({value} % 1e{zeros} / 1e{zeros}) * 1e{zeros} - {value} % 1e{zeros})"
        for zeros in range(5, 0, -1)
    )
    when_clauses = " ".join(
        f"WHEN {value} + {delta} = {value} THEN {delta}" for delta in deltas
    )
    return f"bigint({value} / 1024) * 1024BD + bigint({value} % 1024 + CASE {when_clauses} ELSE 0 END)"


def _cast_max_precision(expr: str, scale: int = CONTROL_DECIMALS) -> str:
    return f"CAST({expr} AS DECIMAL(38, {scale}))"


def _checked_sum(decimal_expr: str, scale: int) -> str:
    total = f"try_sum({_cast_max_precision(decimal_expr, scale)})"
    return f"coalesce({total}, IF(count({decimal_expr}) = 0, NULL, {_RAISE_OVERFLOW}))"


def _propagate_invalid(valid_sum: str, value: str) -> str:
    invalid_sum = f"sum(IF({is_invalid(value)}, {value}, NULL))"
    return f"coalesce({valid_sum} + coalesce({invalid_sum}, 0), {invalid_sum})"


def repeatable_sum(value: str) -> str:
    """Build an aggregate that sums doubles exactly in fixed point and rounds the result to a double once.

    Invalid values are added as doubles, so NaN and infinity propagate as they do in a regular sum.
    """
    return _propagate_invalid(
        f"double({_checked_sum(fixed_point(value, FINE_DECIMALS), FINE_DECIMALS)})",
        value,
    )


def repeatable_sums(measures: Iterable[str]) -> dict[str, str]:
    """Map each of ``measures`` to its ``repeatable_sum`` expression, for use with ``summarize``."""
    return {name: repeatable_sum(name) for name in measures}


def _split_into_limbs(value: str) -> list[str]:
    """Split a double into signed limbs, most significant first, by differencing successively finer roundings."""
    units = (
        2.0 ** (index * LIMB_BITS - FRACTION_BITS) for index in reversed(range(LIMBS))
    )
    roundings = [f"rint({value} * {1 / unit!r}D)" for unit in units]
    residuals = (
        f"{fine} - {coarse} * {2**LIMB_BITS}" for coarse, fine in pairwise(roundings)
    )
    return [
        f"IF({is_invalid(value)}, NULL, bigint({limb}))"
        for limb in (roundings[0], *residuals)
    ]


def limb_sum(value: str) -> str:
    """Like ``repeatable_sum``, but for computed values, each rounded half to even at ``FRACTION_BITS``."""
    high_limb, *low_limbs = _split_into_limbs(f"({value})")
    total = _cast_max_precision(f"try_sum({high_limb})", 0)
    for limb in low_limbs:
        total = f"try_add(try_multiply({total}, {2**LIMB_BITS}), sum({limb}))"
    null_or_raise = f"IF(sum({low_limbs[0]}) IS NULL, NULL, {_RAISE_OVERFLOW})"
    checked_total = (
        f"coalesce(IF(count(*) < {MAX_LIMB_ROWS}, {total}, NULL), {null_or_raise})"
    )
    return _propagate_invalid(f"double({checked_total}) / {2**FRACTION_BITS}", value)


def limb_sums(measures: Iterable[str]) -> dict[str, str]:
    """Map each of ``measures`` to its ``limb_sum`` expression, for use with ``summarize``."""
    return {name: limb_sum(name) for name in measures}


@dataclass(frozen=True)
class ControlTotals:
    """Control totals for a table: the row count and exact sums of ``measures``, grouped by ``keys``."""

    keys: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def figures(self) -> dict[str, str]:
        """Map each control metric to the SQL expression for a row's contribution to it."""
        return {
            "row_count": "1",
            "invalid": " + ".join(
                f"IF({is_invalid(name)}, 1, 0)" for name in self.measures
            ),
            **{name: fixed_point(name) for name in self.measures},
            **{
                f"{name}_count": f"IF(NOT {is_invalid(name)}, 1, 0)"
                for name in self.measures
            },
        }

    def totals(self, df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Aggregate ``row_count``, ``invalid``, each measure and ``<measure>_count`` by ``within`` and ``keys``.

        Sums skip null and invalid values and are null if none remain; each count is the number of values summed.
        A sum that exceeds 38 digits fails the job regardless of the session configuration.
        """
        group_keys = [*within, *self.keys]
        sums = {
            n: _checked_sum(n, CONTROL_DECIMALS) if n in self.measures else f"sum({n})"
            for n in self.figures
        }
        return summarize(
            df.select(*group_keys, *to_named_columns(**self.figures)),
            group_keys,
            **sums,
        )

    def stated(self, totals: DataFrame) -> list[str]:
        """Return the control metrics present in ``totals``. A sender may omit some, but not all."""
        if metrics := [name for name in self.figures if name in totals.columns]:
            return metrics
        raise ValueError(
            f"Control totals must state at least one of: {', '.join(self.figures)}"
        )

    def differences(self, expected: DataFrame, actual: DataFrame) -> DataFrame:
        """Return one row per group and mismatched ``figure``, with ``expected``, ``found`` and ``difference``."""
        metrics = [
            {"figure": literal(name), "value": _cast_max_precision(name)}
            for name in self.stated(expected)
        ]
        sides = {
            False: unpivot_groups(expected, self.keys, metrics),
            True: unpivot_groups(actual, self.keys, metrics),
        }
        compared = summarize(
            union_tagged(sides, "is_found"),
            [*self.keys, "figure"],
            expected="sum(IF(is_found, NULL, value))",
            found="sum(IF(is_found, value, NULL))",
        )
        return derive_columns(
            compared.where("NOT expected <=> found"),
            difference="coalesce(found, 0) - coalesce(expected, 0)",
        )

    def sealed(
        self, df: DataFrame, metrics: dict[str, str]
    ) -> tuple[DataFrame, Observation]:
        """Return the rows unchanged, with an observation that checksums their totals in the same pass.

        Observations cannot group, so each of ``metrics`` is weighted by a hash of the group keys. The weighted sum is
        then the same for detail rows as for their totals. The checksum consists of two such sums. A single difference
        always changes it, and multiple differences cancel out with probability 2 ** -60. A sum that overflows is null.
        """
        group_hash = (
            f"xxhash64(0{''.join(f', {key}, {key} IS NULL' for key in self.keys)})"
        )
        values = {
            name: (
                _cast_max_precision(f"coalesce({expr}, 0)")
                if name in self.measures
                else f"coalesce(bigint({expr}), 0)"
            )
            for name, expr in metrics.items()
        }

        def weighted_sum(seed: int) -> str:
            weights = (
                f"pmod(xxhash64({group_hash}, {seed}, {index}), {2**30}) + 1"
                for index in range(len(values))
            )
            terms = (
                f"try_multiply(decimal({weight}), {expr})"
                for weight, expr in zip(weights, values.values())
            )
            return reduce("try_add({}, {})".format, terms)

        observation = Observation()
        checksums = {f"_seal_{seed}": weighted_sum(seed) for seed in range(2)}
        sums = to_named_columns(
            **{
                name: f"IF(count({name}) = count(*), try_sum({name}), NULL)"
                for name in checksums
            }
        )
        return (
            derive_columns(df, **checksums)
            .observe(observation, *sums)
            .drop(*checksums),
            observation,
        )
