import numpy as np
from pytest import approx

from ballast.functions.expressions import derive_columns
from ballast.monitoring import breakeven, concentration, movement, queries
from tests.support import run_sql, table, values


def bisect_breakeven_price_drop(amounts, collateral, target_percent):
    """Compute the breakeven collateral price drop by bisection over all accounts."""
    amounts, collateral = np.array(amounts), np.array(collateral)

    def reaches_target(price_drop):
        return (
            np.maximum(0, amounts - collateral * (1 - price_drop)).sum()
            >= amounts.sum() * target_percent / 100
        )

    low, high = 0.0, 0.0 if reaches_target(0) else 1.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (low, mid) if reaches_target(mid) else (mid, high)
    return high


def test_breakeven_matches_bisection(spark, rough_data):
    portfolios = run_sql(
        rough_data,
        """
        SELECT entity, list(amount) AS amounts, list(cmv) AS collateral
        FROM (
            SELECT entity, account_id, sum(amount) AS amount FROM exposures
            WHERE orig_portfolio = 'IX' AND last_day(as_of) = DATE '2014-06-30' GROUP BY ALL
        )
        JOIN (SELECT account_id, sum(list_sum([allocated_cmv, residual_cmv])) AS cmv FROM collateral GROUP BY ALL)
            USING (account_id)
        WHERE amount > 0 AND cmv > 0 GROUP BY entity
        """,
    )
    portfolios = {
        row["entity"]: (row["amounts"], row["collateral"])
        for row in portfolios.to_pylist()
    }
    actual = queries.mortgage_breakeven_shock(spark, rough_data).collect()
    assert len(actual) == 3 * len(portfolios) > 0
    for row in actual:
        amounts, collateral = portfolios[row.entity]
        assert (row.accounts, row.amount) == (len(amounts), approx(sum(amounts)))
        assert row.price_fall == approx(
            bisect_breakeven_price_drop(amounts, collateral, row.target_percent),
            rel=1e-4,
            abs=0,
        )


def test_breakeven_is_zero_when_shortfall_already_meets_target(spark):
    accounts = {"short": (100.0, 80.0), "covered": (100.0, 200.0)}
    exposures = (
        {"entity": "E", "account_id": a, "orig_portfolio": "IX", "amount": x}
        for a, (x, _) in accounts.items()
    )
    collateral = (
        {"account_id": account, "allocated_cmv": cmv}
        for account, (_, cmv) in accounts.items()
    )
    shocks_df = breakeven.breakeven_shock(
        table(spark, "exposures", *exposures), table(spark, "collateral", *collateral)
    )
    assert values(shocks_df, "price_fall", by="target_percent") == [
        0,
        approx(0),
        approx(0.375),
    ]


def test_distinct_estimates_are_accurate_beyond_sketch_size_and_ignore_duplicates(
    spark,
):
    exposures_df = spark.range(0, 120_000, 1, 4).selectExpr(
        "IF(id % 2 = 0, TIMESTAMP_NTZ '2014-05-31', TIMESTAMP_NTZ '2014-06-30') AS as_of",
        "IF(id < 4, 'SMALL', 'LARGE') AS entity",
        "IF(id < 2, '', string(id DIV 2)) AS customer_id",
        "IF(id < 4, NULL, string(id)) AS account_id",
    )

    def collect_estimates(df):
        return values(
            movement.distinct_obligors(df),
            "customers accounts",
            by="grain report_month entity",
        )

    estimates = collect_estimates(exposures_df)
    exact = (
        [(59_998, 59_998), (2, 0)] * 2 + [(60_000, 59_998)] * 2 + [(60_000, 119_996)]
    )
    assert estimates == [approx(counts, rel=0.03) for counts in exact]
    assert (
        collect_estimates(exposures_df.union(exposures_df).repartition(3)) == estimates
    )


def test_obligor_counts_are_exact_at_low_cardinality(spark, rough_data):
    agg_sql = "count(*) AS n, count(DISTINCT customer_id) AS customers, count(DISTINCT account_id) AS accounts"
    exact = run_sql(
        rough_data,
        f"SELECT {agg_sql} FROM exposures WHERE as_of NOTNULL GROUP BY ROLLUP (last_day(as_of), entity)",
    )
    result_df = queries.distinct_obligor_estimates(spark, rough_data)
    assert values(result_df, "row_count customers accounts") == sorted(
        tuple(row.values()) for row in exact.to_pylist()
    )


def test_guarantee_links_creates_one_edge_per_account_party(spark):
    exposures_df = derive_columns(
        spark.range(300), account_id="'A'", customer_id="'borrower ' || id"
    )
    guarantees_df = derive_columns(
        spark.range(300),
        account_id="'A'",
        guarantor_id="'company ' || id",
        collateral_type="'COMPANY'",
    )
    assert concentration.guarantee_links(exposures_df, guarantees_df).count() == 600


def test_guarantors_are_not_connected_through_placeholder_borrowers(spark):
    borrowers = {"own": "solo", "placeholder": "*", "first": "b", "second": "c"}
    exposures_df = table(
        spark,
        "exposures",
        *(
            {"account_id": a, "customer_id": c, "amount": 1.0}
            for a, c in borrowers.items()
        ),
    )
    account_guarantors = [
        ("own", "solo"),
        ("placeholder", "x"),
        ("placeholder", "y"),
        ("first", "a"),
        ("second", "b"),
    ]
    guarantees = (
        {"account_id": a, "guarantor_id": g, "collateral_type": "COMPANY"}
        for a, g in account_guarantors
    )
    groups_df = concentration.guarantee_groups(
        exposures_df, table(spark, "collateral", *guarantees)
    )
    assert values(groups_df, "customer_id group_id members group_amount") == [
        (member, "a", 3, 2) for member in "abc"
    ]
