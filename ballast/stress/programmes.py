"""Stress programme definitions: the methods and rate parameters for each segment and business unit."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from ballast.stress import methods
from ballast.stress.methods import StressMethod
from ballast.stress.parameters import BASE, ParameterCell

# Wildcard for units with no explicit rule in a segment.
OTHER_UNITS = "*"

# Units with their own default rates in the standard programmes.
RATED_UNITS = (
    "CORP",
    "REALEST",
    "MAINLAND",
    "INTL",
    "BRANCH",
    "RETAIL",
    "SMALLBIZ",
    "TREASURY",
)
# Units whose collateral is mainland property.
MAINLAND_UNITS = ("MAINLAND", "REALEST")
# Non-lending units. The reverse programmes apply growth to their exposures, but no NPL split.
EXEMPT_UNITS = ("CONSOL", "HEADOFFICE", "WORKOUT")


@dataclass(frozen=True)
class Parameter:
    """A reference to a parameter sheet row, read for the current scenario unless ``scenario`` overrides it."""

    segment: str
    kind: str
    scenario: str | None = None

    def cell(self, scenario: str) -> ParameterCell:
        return (self.segment, self.kind, self.scenario or scenario)


@dataclass(frozen=True)
class StressRule:
    """The methods for the base and stress scenarios, and their input rates."""

    base: StressMethod
    stressed: StressMethod
    rates: Mapping[str, Parameter | float] = field(default_factory=dict)


@dataclass(frozen=True)
class Programme:
    """A parameter sheet and its stress rules, keyed by segment and unit.

    ``reverse`` programmes segment by concentration. Setting ``unit`` restricts the programme to that business unit.
    """

    name: str
    sheet: str
    reverse: bool
    recipes: Mapping[str, Mapping[str, StressRule]]
    unit: str | None = None

    def recipe(self, segment: str, unit: str) -> StressRule:
        rules_by_unit = self.recipes[segment]
        return rules_by_unit.get(unit, rules_by_unit[OTHER_UNITS])

    def units(self) -> list[str]:
        """Return the sorted, distinct units across all segments."""
        return sorted(
            {unit for rules_by_unit in self.recipes.values() for unit in rules_by_unit}
        )

    def methods(self) -> list[StressMethod]:
        """Return the programme's methods, deduplicated by name."""
        methods_by_name = {
            method.name: method
            for rule in self._all_recipes()
            for method in (rule.base, rule.stressed)
        }
        return list(methods_by_name.values())

    def parameters(self) -> set[Parameter]:
        """Return the parameters that the programme reads from its sheet."""
        return {
            rate
            for rule in self._all_recipes()
            for rate in rule.rates.values()
            if isinstance(rate, Parameter)
        }

    def _all_recipes(self) -> list[StressRule]:
        return [
            rule
            for rules_by_unit in self.recipes.values()
            for rule in rules_by_unit.values()
        ]

    def only(self, *segments: str) -> Programme:
        """Return a copy of the programme restricted to ``segments``."""
        return replace(
            self, recipes={segment: self.recipes[segment] for segment in segments}
        )


def _property_shock_parameters(unit: str) -> dict[str, Parameter]:
    region = "MAINLAND" if unit in MAINLAND_UNITS else "HOME"
    return {
        "price_change": Parameter(region, "PROPERTY_PRICE_YOY"),
        "haircut": Parameter(region, "PROPERTY_COLL_HAIRCUT"),
    }


def _growth_parameters(segment: str) -> dict[str, Parameter]:
    return {
        "growth": Parameter(segment, "LOAN_GROWTH"),
        "base_growth": Parameter(segment, "LOAN_GROWTH", BASE),
    }


_HOLD_RULES = {OTHER_UNITS: StressRule(methods.HOLD, methods.HOLD)}

_BANK_RATES = {
    "base_notches": Parameter("FI", "NOTCH", BASE),
    "notches": Parameter("FI", "NOTCH"),
    "lgd": Parameter("FI", "LGD"),
}
_BANK_RULES = {
    "CONSOL": StressRule(methods.KEEP_RATING, methods.KEEP_RATING, _BANK_RATES),
    OTHER_UNITS: StressRule(methods.KEEP_RATING, methods.DOWNGRADE, _BANK_RATES),
}

_DERIVATIVE_RATES = {
    "multiplier": Parameter("DERIV", "CURR_EXP_MULTIPLIER"),
    "npl": Parameter("DERIV", "NPL"),
    "base_npl": 0.0,
}
_DERIVATIVE_RULES = {
    OTHER_UNITS: StressRule(
        methods.DERIVATIVE_BASE, methods.DERIVATIVE_SHOCK, _DERIVATIVE_RATES
    )
}


def build_standard_programme(
    name: str, sheet: str, borrowed: Mapping[str, str]
) -> Programme:
    """Build a programme segmented by asset class, with uniform growth and per-unit increases over base default rates.

    ``borrowed`` maps a unit to the unit whose loss parameters it uses.
    """

    def build_rates(loss_segment: str, unit: str) -> dict[str, Parameter]:
        loss_parameters = {
            "npl": Parameter(loss_segment, "NPL"),
            "base_npl": Parameter(loss_segment, "NPLBASE", BASE),
            "lgd": Parameter(loss_segment, "LGD"),
        }
        return (
            loss_parameters
            | _growth_parameters("ALL")
            | _property_shock_parameters(unit)
        )

    def build_loan_rule(unit: str) -> StressRule:
        loss_segment = borrowed.get(unit, unit)
        return StressRule(
            methods.GROW,
            methods.SPLIT,
            build_rates(loss_segment, unit)
            | {"npl_cover": Parameter(loss_segment, "NPLCOV")},
        )

    def build_mortgage_rule(unit: str) -> StressRule:
        return StressRule(
            methods.MORTGAGE_BASE, methods.MORTGAGE_SPLIT, build_rates("MORTGAGE", unit)
        )

    rules = {
        "SOVEREIGN": _HOLD_RULES,
        "PASTDUE": _HOLD_RULES,
        "CASH": {
            "CONSOL": _HOLD_RULES[OTHER_UNITS],
            OTHER_UNITS: StressRule(
                methods.GROW_ON_BALANCE,
                methods.GROW_ON_BALANCE,
                _growth_parameters("ALL"),
            ),
        },
        "BANK": _BANK_RULES,
        "DERIVATIVE": _DERIVATIVE_RULES,
        "MORTGAGE": {
            "CONSOL": StressRule(
                methods.MORTGAGE_BASE,
                methods.GROW_AMOUNT_ONLY,
                _growth_parameters("ALL"),
            ),
            **{
                unit: build_mortgage_rule(unit)
                for unit in (*MAINLAND_UNITS, OTHER_UNITS)
            },
        },
        "LOANS": {
            **{unit: build_loan_rule(unit) for unit in RATED_UNITS},
            OTHER_UNITS: StressRule(methods.HOLD_IMPLIED, methods.HOLD_IMPLIED),
        },
        "EXCEPTION": {OTHER_UNITS: StressRule(methods.UNSTRESSED, methods.UNSTRESSED)},
    }
    return Programme(name, sheet, reverse=False, recipes=rules)


def build_reverse_programme(name: str, sheet: str) -> Programme:
    """Build a programme segmented by concentration, with a growth rate and an absolute default rate per segment."""

    def build_rates(segment: str, unit: str) -> dict[str, Parameter | float]:
        loss_parameters = {
            "npl": Parameter(segment, "NPL"),
            "base_npl": 0.0,
            "lgd": Parameter(segment, "LGD"),
        }
        return (
            loss_parameters
            | _growth_parameters(segment)
            | _property_shock_parameters(unit)
        )

    def build_loan_rules(segment: str) -> dict[str, StressRule]:
        coverage_parameters = {"npl_cover": Parameter(segment, "NPLCOV")}
        exempt_rule = StressRule(
            methods.GROW, methods.GROW_WITHOUT_AMOUNT, _growth_parameters(segment)
        )
        return dict.fromkeys(EXEMPT_UNITS, exempt_rule) | {
            unit: StressRule(
                methods.GROW,
                methods.SPLIT,
                build_rates(segment, unit) | coverage_parameters,
            )
            for unit in (*MAINLAND_UNITS, OTHER_UNITS)
        }

    rules = {
        "PASTDUE": _HOLD_RULES,
        "BANK": _BANK_RULES,
        "DERIVATIVE": _DERIVATIVE_RULES,
        "MORTGAGE": {
            "CONSOL": StressRule(
                methods.MORTGAGE_BASE, methods.GROW, _growth_parameters("MORTGAGE")
            ),
            OTHER_UNITS: StressRule(
                methods.MORTGAGE_BASE,
                methods.MORTGAGE_SPLIT,
                build_rates("MORTGAGE", OTHER_UNITS),
            ),
        },
        **{
            segment: build_loan_rules(segment)
            for segment in ("PROPERTY", "MAINLAND", "OTHER")
        },
    }
    return Programme(name, sheet, reverse=True, recipes=rules)


# The supervisory stress test, the internal capital assessment, and the variant of the supervisory test
# required by the branch's local regulator.
ST = build_standard_programme("ST", "ST", borrowed={"BRANCH": "INTL"})
ICAAP = build_standard_programme("ICAAP", "ICAAP", borrowed={"BRANCH": "INTL"})
BRANCH = replace(build_standard_programme("BRANCH", "ST", borrowed={}), unit="BRANCH")

# The reverse stress test, and a second parameter set on the same segments.
RST = build_reverse_programme("RST", "RST")
RP = build_reverse_programme("RP", "RP")
