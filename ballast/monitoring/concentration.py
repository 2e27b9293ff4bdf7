"""Borrower concentration, by borrower group and by groups connected through guarantees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from ballast.codes import OBLIGOR
from ballast.functions.expressions import derive_columns, select_columns
from ballast.operators.graph import connected_components
from ballast.operators.joins import lookup
from ballast.operators.ranking import running_totals, with_range_chunks
from ballast.operators.reshape import union_tagged
from ballast.operators.totals import summarize


def rank_obligors(scoped_slices: DataFrame) -> DataFrame:
    """Rank borrower groups by consolidated exposure, adding ``position`` and the cumulative portfolio share."""
    exposures = derive_columns(
        scoped_slices.where("consolidated AND amount > 0"), obligor=OBLIGOR
    )
    obligors = summarize(exposures, ["obligor"], amount="round(sum(amount), 2)")
    # Decimal running sums are exact, so the share never decreases and ends at exactly 1.
    ranked = running_totals(
        with_range_chunks(obligors, desc("amount"), asc("obligor")),
        [],
        "amount DESC, obligor",
        "chunk",
        {"rows": "1", "amount": "CAST(amount AS DECIMAL(26, 2))"},
    )
    share = "try_divide(double(running_amount), double(total_amount))"
    return ranked.selectExpr(
        "obligor", "amount", "running_rows AS position", f"{share} AS cumulative_share"
    )


def guarantee_links(slices: DataFrame, collateral: DataFrame) -> DataFrame:
    """Build the edges connecting each account's borrowers to its company guarantors.

    Every party to an account is linked to the guarantor with the lowest ID. This yields the same connected components
    as linking every guarantor to every borrower, with only one edge per party.
    """
    guarantors = collateral.where("collateral_type = 'COMPANY'").selectExpr(
        "account_id", "guarantor_id AS customer_id"
    )
    roles = union_tagged(
        {True: guarantors, False: slices.select("account_id", "customer_id")},
        "guarantor",
    )
    parties = roles.where("account_id IS NOT NULL AND customer_id <> '*'")
    anchors = summarize(
        parties.where("guarantor"), ["account_id"], anchor="min(customer_id)"
    )
    borrower_edges = lookup(
        parties.where("NOT guarantor"), anchors, "account_id", how="inner"
    )
    matched_anchors = borrower_edges.select("account_id", "anchor").distinct()
    guarantor_edges = lookup(
        parties.where("guarantor"), matched_anchors, "account_id", how="inner"
    )
    return select_columns(
        borrower_edges.unionByName(guarantor_edges), "customer_id anchor"
    )


def guarantee_groups(slices: DataFrame, collateral: DataFrame) -> DataFrame:
    """Return each customer connected to others through company guarantees, with its group's size and total exposure."""
    members = connected_components(
        guarantee_links(slices, collateral), "customer_id", "anchor"
    ).selectExpr("node AS customer_id", "component AS group_id")
    member_exposures = members.join(
        summarize(slices, ["customer_id"], ["amount"]), "customer_id", "left"
    )
    groups = summarize(
        member_exposures,
        ["group_id"],
        members="count(*)",
        group_amount="coalesce(sum(amount), 0)",
    )
    return lookup(members, groups, "group_id")
