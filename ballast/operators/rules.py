"""Effective-dated settings and ordered correction rules.

Corrections behave as if they were applied sequentially. Those that do not read each other's output are grouped into
a wave, which is a single step of the query plan, so plan depth grows with the longest chain of dependent corrections
rather than with the number of corrections.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Row

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns, last_match, literal
from ballast.operators.intervals import in_force
from ballast.operators.joins import collect_settings

# Each wave adds a step to the query plan and each correction adds a column, so materialize at these limits.
WAVES_PER_PASS, CORRECTIONS_PER_PASS = 25, 500

# Corrections and hooks are inlined into the query plan, so a job fails if it exceeds these limits. Put long lists of
# per-key overrides in a lookup table and join it instead, e.g. with ``remap_keys`` or ``overlay``.
MAX_CORRECTIONS, MAX_HOOKED_RULES = 10_000, 1_000

# An extra transform run at a hook. Takes the DataFrame and ``gate``, a SQL predicate for the rows it may modify.
HookStep = Callable[..., DataFrame]


def filter_effective(df: DataFrame, day: date) -> DataFrame:
    """Return the rows effective on ``day``. Both bounds are inclusive, and a null bound is open-ended."""
    return df.where(in_force(literal(day)))


@dataclass(frozen=True)
class Correction:
    """A rule that assigns SQL ``values`` to columns where the SQL ``condition`` holds, and records its ``reason``.

    If ``hook`` is set, the correction runs at that hook instead of at its position in the list.
    """

    reason: str
    condition: str
    values: Mapping[str, str]
    hook: str | None = None

    def reads(self, columns: Collection[str]) -> set[str]:
        """Return the ``columns`` this may read: those named in its SQL, or all if it has a wildcard such as ``(*)``."""
        sql = " ".join([self.condition, *self.values.values()])
        if re.search(r"[(,.]\s*\*", sql):
            return set(columns)
        return {
            name
            for name in columns
            if re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", sql)
        }


@dataclass(frozen=True)
class Hook:
    """An insertion point immediately following the correction whose reason is ``after``.

    If ``within`` is set, the hook applies only to rows that matched the correction and met this SQL predicate when
    the correction was evaluated.
    """

    after: str
    within: str | None = None


def _collect_sheet_rows(sheet: DataFrame) -> list[Row]:
    return collect_settings(
        sheet.orderBy("line_no"), "The sheet of corrections", MAX_CORRECTIONS
    )


def _parse_correction(line: Row) -> Correction:
    return Correction(
        line.reason or f"line {line.line_no}",
        line.condition,
        line.assignments or {},
        line.hook,
    )


def read_corrections(sheet: DataFrame, day: date) -> dict[str, list[Correction]]:
    """Return the corrections effective on ``day``, grouped by target table and in sheet order.

    Their expressions are executed as Spark SQL, so the sheet must be as trusted as the code. Raises an error if more
    than ``MAX_CORRECTIONS`` are effective.
    """
    by_target: dict[str, list[Correction]] = {}
    for line in _collect_sheet_rows(filter_effective(sheet, day)):
        by_target.setdefault(line.target, []).append(_parse_correction(line))
    return by_target


def read_corrections_by_row(
    sheet: DataFrame, target: str, day: str
) -> list[Correction]:
    """Return ``target``'s corrections in sheet order, each limited to rows whose ``day`` is in its effective period."""
    corrections = []
    for line in _collect_sheet_rows(sheet.where(f"target = {literal(target)}")):
        is_effective = in_force(
            day, literal(line.effective_from), literal(line.effective_to)
        )
        corrections.append(
            replace(
                _parse_correction(line),
                condition=f"{is_effective} AND ({line.condition})",
            )
        )
    return corrections


def read_rule_hooks(rule_hooks: DataFrame) -> dict[str, str]:
    """Map each ``rule_id`` to its ``hook``, ignoring duplicate and incomplete rows. Conflicting hooks raise an error."""
    distinct_pairs = (
        rule_hooks.select("rule_id", "hook")
        .dropna()
        .distinct()
        .orderBy("rule_id", "hook")
    )
    hooks: dict[str, str] = {}
    for rule_id, hook in collect_settings(
        distinct_pairs, "The table of rule hooks", MAX_HOOKED_RULES
    ):
        if hooks.setdefault(rule_id, hook) != hook:
            raise ValueError(
                f"Rule {rule_id} is placed at both {hooks[rule_id]} and {hook}"
            )
    return hooks


@dataclass
class Pass:
    """Consecutive ``corrections``, with their indices grouped into ``waves``. A wave sees only earlier waves' writes."""

    corrections: list[Correction] = field(default_factory=list)
    waves: list[list[int]] = field(default_factory=list)
    _last_written: dict[str, int] = field(default_factory=dict)
    _last_used: dict[str, int] = field(default_factory=dict)

    def add(self, correction: Correction, read_cols: set[str]) -> bool:
        """Schedule a correction in the earliest wave its dependencies allow. Return False if it exceeds a pass limit.

        It must run after corrections that write its inputs, and no earlier than those that read or write its outputs.
        """
        after_writers = (self._last_written.get(name, -1) + 1 for name in read_cols)
        wave = max(
            [
                0,
                *after_writers,
                *(self._last_used.get(name, 0) for name in correction.values),
            ]
        )
        if wave == WAVES_PER_PASS or len(self.corrections) == CORRECTIONS_PER_PASS:
            return False
        if wave == len(self.waves):
            self.waves.append([])
        self.waves[wave].append(len(self.corrections))
        self.corrections.append(correction)
        self._last_written |= dict.fromkeys(correction.values, wave)
        self._last_used |= {
            name: max(self._last_used.get(name, 0), wave)
            for name in read_cols.union(correction.values)
        }
        return True


def plan_passes(
    corrections: Iterable[Correction], columns: Collection[str]
) -> list[Pass]:
    """Group the corrections for a table with these ``columns`` into as few waves and passes as their order allows."""
    passes = [Pass()]
    for correction in corrections:
        if unknown := correction.values.keys() - columns:
            raise ValueError(
                f"Correction {correction.reason} assigns to unknown columns: {', '.join(sorted(unknown))}"
            )
        while not passes[-1].add(correction, correction.reads(columns)):
            passes.append(Pass())
    return passes


def apply_in_order(
    df: DataFrame, corrections: Iterable[Correction], stamp: str
) -> DataFrame:
    """Apply each correction to the result of the previous ones, writing the last matching reason to column ``stamp``."""
    return _apply_corrections(df, corrections, stamp, "string(NULL)", trail=False)


def apply_with_hooks(
    df: DataFrame,
    corrections: Iterable[Correction],
    hooks: Mapping[str, Hook],
    stamp: str,
    steps: Mapping[str, HookStep] | None = None,
    trail: bool = False,
) -> DataFrame:
    """Apply corrections like ``apply_in_order``, running each hook's corrections and then its entry in ``steps``.

    If ``trail`` is set, ``stamp`` holds the space-separated reasons of all matching corrections in execution order.
    """
    corrections, steps = list(corrections), steps or {}
    referenced_hooks = {
        correction.hook for correction in corrections if correction.hook
    } | steps.keys()
    anchor_reasons = {
        correction.reason for correction in corrections if not correction.hook
    }
    active_hooks = {
        name: hook
        for name, hook in hooks.items()
        if name in referenced_hooks and hook.after in anchor_reasons
    }
    if unknown := referenced_hooks - active_hooks.keys():
        raise ValueError(f"Rules name unknown hooks: {', '.join(sorted(unknown))}")
    gate_cols = {
        name: f"_gate_{i}"
        for i, (name, hook) in enumerate(active_hooks.items())
        if hook.within
    }

    df = derive_columns(df, **dict.fromkeys(gate_cols.values(), "false"))
    earlier = "string(NULL)"
    for is_step, group in groupby(
        _execution_order(corrections, active_hooks, gate_cols, steps), callable
    ):
        if is_step:
            for step in group:
                df = step(df)
        else:
            df = _apply_corrections(df, group, stamp, earlier, trail)
            earlier = stamp
    return df.drop(*gate_cols.values())


def _execution_order(
    corrections: Sequence[Correction],
    hooks: Mapping[str, Hook],
    gate_cols: Mapping[str, str],
    steps: Mapping[str, HookStep],
) -> Iterator[Correction | Callable[[DataFrame], DataFrame]]:
    """Yield corrections and steps in execution order. Each correction sets its hooks' ``gate_cols`` on matching rows."""
    pending_hooks = dict(hooks)
    for correction in (rule for rule in corrections if not rule.hook):
        current_hooks = {
            name: pending_hooks.pop(name)
            for name in hooks
            if name in pending_hooks and hooks[name].after == correction.reason
        }
        gate_exprs = {
            gate_cols[name]: hook.within
            for name, hook in current_hooks.items()
            if hook.within
        }
        yield replace(correction, values={**correction.values, **gate_exprs})
        for name in current_hooks:
            gate = gate_cols.get(name, "true")
            hook_corrections = (rule for rule in corrections if rule.hook == name)
            yield from (
                replace(rule, condition=f"{gate} AND ({rule.condition})")
                for rule in hook_corrections
            )
            if name in steps:
                yield partial(steps[name], gate=gate)


def _apply_corrections(
    df: DataFrame,
    corrections: Iterable[Correction],
    stamp: str,
    earlier: str,
    trail: bool,
) -> DataFrame:
    for pass_index, current_pass in enumerate(plan_passes(corrections, df.columns)):
        if pass_index:
            df = materialize(df, "corrections")
            earlier = stamp
        for wave in current_pass.waves:
            df = _apply_wave(
                df, {f"_matched_{i}": current_pass.corrections[i] for i in wave}
            )
        match_flags = [
            (f"_matched_{i}", correction.reason)
            for i, correction in enumerate(current_pass.corrections)
        ]
        reasons = "".join(
            f", IF({flag}, {literal(reason)}, NULL)" for flag, reason in match_flags
        )
        stamp_expr = (
            f"nullif(concat_ws(' ', {earlier}{reasons}), '')"
            if trail
            else last_match(match_flags, otherwise=earlier)
        )
        df = derive_columns(df, **{stamp: stamp_expr}).drop(
            *(flag for flag, _ in match_flags)
        )
    return df


def _apply_wave(
    df: DataFrame, corrections_by_flag: Mapping[str, Correction]
) -> DataFrame:
    """Evaluate all conditions on the input row, then assign. The last matching correction of a column takes precedence."""
    flag_fields = ", ".join(
        f"'{flag}', {correction.condition}"
        for flag, correction in corrections_by_flag.items()
    )
    when_clauses: dict[str, str] = {}
    for flag, correction in corrections_by_flag.items():
        for name, value in correction.values.items():
            when_clauses[name] = (
                f"WHEN {flag} THEN {value} {when_clauses.get(name, '')}"
            )
    # Generator output is computed once; a plain expression would be inlined into every later projection and filter.
    flagged = df.selectExpr("*", f"inline(array(named_struct({flag_fields})))")
    return derive_columns(
        flagged,
        **{
            name: f"CASE {cases} ELSE {name} END"
            for name, cases in when_clauses.items()
        },
    )
