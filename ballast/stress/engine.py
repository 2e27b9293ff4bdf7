"""Apply a stress programme to segmented exposures in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ballast.execution import split_codegen_stage
from ballast.functions.expressions import derive_columns, literal_table, is_in
from ballast.sources.master_scale import MasterScale
from ballast.stress import methods
from ballast.stress.parameters import (
    BASE,
    SCENARIOS,
    ParameterCell,
    fetch_parameter_values,
)
from ballast.stress.programmes import OTHER_UNITS, Parameter, Programme, StressRule

_RATE_CARD_SCHEMA = """
    segment string, card_unit string,
    scenarios array<struct<
        scenario string, method string,
        growth double, base_growth double, npl double, base_npl double, npl_cover double, lgd double,
        price_change double, haircut double, notches double, base_notches double, multiplier double
    >>
"""


@dataclass(frozen=True)
class RateCard:
    """A stress programme and the parameter values effective on a given date."""

    programme: Programme
    values: Mapping[ParameterCell, float | None]

    @classmethod
    def read(
        cls, programme: Programme, stress_parameters: DataFrame, as_of_date: date
    ) -> RateCard:
        """Load every parameter value that the programme references."""
        cells = {
            parameter.cell(scenario)
            for parameter in programme.parameters()
            for scenario in SCENARIOS
        }
        return cls(
            programme,
            fetch_parameter_values(
                stress_parameters, programme.sheet, as_of_date, cells
            ),
        )

    @property
    def missing(self) -> list[ParameterCell]:
        """The required parameter cells that have no value in the parameter sheet."""
        return sorted(cell for cell, value in self.values.items() if value is None)

    def table(self, spark: SparkSession) -> DataFrame:
        """Build a lookup table of scenario methods and rates, with one row per segment and unit (about 100 rows)."""
        rows = [
            {
                "segment": segment,
                "card_unit": unit,
                "scenarios": self._scenarios(self.programme.recipe(segment, unit)),
            }
            for segment in self.programme.recipes
            for unit in self.programme.units()
        ]
        return literal_table(spark, rows, _RATE_CARD_SCHEMA)

    def _scenarios(self, rule: StressRule) -> list[dict[str, Any]]:
        return [
            {
                "scenario": scenario,
                "method": (rule.base if scenario == BASE else rule.stressed).name,
            }
            | {
                name: (
                    self.values[rate.cell(scenario)]
                    if isinstance(rate, Parameter)
                    else rate
                )
                for name, rate in rule.rates.items()
            }
            for scenario in SCENARIOS
        ]


def apply_stress(
    exposures: DataFrame, rate_card: RateCard, master_scale: MasterScale | None = None
) -> DataFrame:
    """Compute all stressed measures, with one row per scenario and exposure whose ``segment`` is in the rate card.

    Mortgages require the ``cmv`` column; banks require the ``notch`` column and ``master_scale``. Measures that
    depend on a missing rate are null.
    """
    programme = rate_card.programme
    known_unit_expr = f"IF({is_in('unit', programme.units())}, unit, NULL)"
    with_join_key = derive_columns(
        split_codegen_stage(exposures),
        card_unit=f"coalesce({known_unit_expr}, '{OTHER_UNITS}')",
    )
    with_rates = with_join_key.join(
        broadcast(rate_card.table(exposures.sparkSession)), ["segment", "card_unit"]
    )
    with_terms = derive_columns(
        with_rates.selectExpr("* EXCEPT (scenarios)", "inline(scenarios)"),
        **methods.COMMON_TERMS,
    )
    if "MORTGAGE" in programme.recipes:
        with_terms = methods.add_mortgage_terms(with_terms)
    if "BANK" in programme.recipes:
        with_terms = methods.add_bank_terms(with_terms, master_scale)
    if "DERIVATIVE" in programme.recipes:
        with_terms = methods.add_derivative_terms(with_terms)

    result_exprs = {
        name: f"CAST({_method_case_expr(programme, name)} AS {data_type})"
        for name, data_type in methods.RESULT_TYPES.items()
    }
    stressed = methods.add_default_provisions(
        derive_columns(split_codegen_stage(with_terms), **result_exprs)
    )
    result_cols = (
        "actual_ead",
        *methods.MEASURES,
        *methods.NPL_RWA_PARTS,
        *methods.ATTRIBUTES,
    )
    return stressed.selectExpr(*exposures.columns, "scenario", *result_cols)


def _method_case_expr(programme: Programme, result_col: str) -> str:
    """Build a CASE expression for ``result_col`` with one branch per distinct formula in the programme's methods."""
    methods_by_formula: dict[str, list[str]] = {}
    for method in programme.methods():
        if result_col in method.formulas:
            methods_by_formula.setdefault(method.formulas[result_col], []).append(
                method.name
            )
    branches = " ".join(
        f"WHEN {is_in('method', names)} THEN {formula}"
        for formula, names in methods_by_formula.items()
    )
    return f"CASE {branches} END" if branches else "NULL"
