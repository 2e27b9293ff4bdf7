"""Tests for fact tables bucketed by account and the reconciliation that joins them."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path
from ballast.exposures.jobs import EXPOSURE_FACT
from ballast.functions.expressions import derive_columns
from ballast.loans.jobs import LOAN_FACT
from ballast.loans.reconciliation import reconcile
from ballast.operators.joins import lookup
from ballast.sources.buckets import BucketLayout
from ballast.sources.store import Store
from ballast.specifications import render_sql
from ballast.stress.jobs import build_stress_mart
from ballast.stress.programmes import RST, ST
from ballast.stress.segments import join_loan_attributes
from tests.support import assert_same_rows, get_final_plan, create_dataframe, values

REPORTING_DATE = date(2014, 6, 30)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffles(df):
    return len(re.findall(r"\bExchange", get_final_plan(df)))


def test_skewed_and_null_keys_are_distributed_and_bucketed_join_avoids_shuffle(
    spark, tmp_path, configure
):
    store = Store(spark, str(tmp_path))
    fact_df = derive_columns(
        spark.range(3_000),
        key="CASE id % 3 WHEN 0 THEN 'it\\'s hot' WHEN 1 THEN string(id % 500) END",
    )
    lookup_df = derive_columns(
        fact_df.select("key").distinct().where("key IS DISTINCT FROM '7'"),
        name="'name of ' || key",
    )
    layout = BucketLayout.suiting(fact_df, "key", 5)
    assert layout.crowded == ("it's hot",)
    store.write_in_buckets("fact/rows", REPORTING_DATE, fact_df, layout, "id")
    store.write_in_buckets(
        "fact/names", REPORTING_DATE, lookup_df, BucketLayout("key", 5), "key"
    )

    reopened_store = Store(spark, str(tmp_path))
    partition_dir = Path(store.path("fact/rows", REPORTING_DATE))
    bucketed_fact = reopened_store.bucketed("fact/rows", REPORTING_DATE)
    bucketed_lookup_df = reopened_store.bucketed("fact/names", REPORTING_DATE).buckets
    assert len(list(partition_dir.glob("in_bucket=true/*.parquet"))) == 5
    assert (
        len(
            {path.name[:10] for path in partition_dir.glob("in_bucket=false/*.parquet")}
        )
        == 5
    )
    assert_same_rows(
        reopened_store.read("fact/rows", REPORTING_DATE).toArrow(), fact_df.toArrow()
    )

    configure(NO_BROADCAST_CONF)
    assert count_shuffles(bucketed_fact.enrich(bucketed_lookup_df)) == 0
    assert values(bucketed_fact.enrich(bucketed_lookup_df), "id key name") == values(
        lookup(fact_df, lookup_df, "key"), "id key name"
    )

    def count_and_join(left_df, right_df):
        return left_df.groupBy("key").count().join(right_df, "key")

    assert values(
        bucketed_fact.by_key(bucketed_lookup_df, count_and_join), "key count name"
    ) == values(count_and_join(fact_df, lookup_df), "key count name")
    assert not spark.catalog.listTables()


def test_empty_bucketed_table_preserves_schema_and_allows_unbucketed_overwrite(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.write_in_buckets(
        "fact/rows",
        REPORTING_DATE,
        spark.range(0),
        BucketLayout.suiting(spark.range(0), "id", 3),
        "id",
    )
    assert store.read("fact/rows", REPORTING_DATE).columns == ["id"]
    assert store.bucketed("fact/rows", REPORTING_DATE).enrich(spark.range(2)).isEmpty()
    store.write("fact/rows", REPORTING_DATE, spark.range(2))
    assert (
        store.bucketed("fact/rows", REPORTING_DATE) is None
        and store.read("fact/rows", REPORTING_DATE).count() == 2
    )


def test_reconcile_reports_each_status(spark):
    slices = [
        ("agreed", "VI", 0.1),
        ("agreed", None, 0.2),
        ("half a cent", "VI", 100.005),
        ("class", "XI", None),
    ]
    slices += [
        ("warehouse", "VI", 5.0),
        ("books", "B1", 5.0),
        (None, "VI", 5.0),
        ("closed", "VI", 5.0),
    ]
    loans = [
        ("agreed", 0.3),
        ("half a cent", 100.0),
        ("class", None),
        ("books", 5.0),
        (None, 5.0),
        ("closed", 5.0),
    ]
    column_exprs = {
        "orig_portfolio": "portfolio",
        "source": "'SYSTEM'",
        "source_app": "'LOAN'",
        "deleted": "false",
    }
    exposures_df = derive_columns(
        create_dataframe(
            spark, "account_id string, portfolio string, amount double", slices
        ),
        **column_exprs,
    )
    loans_df = create_dataframe(spark, "account_id string, principal double", loans)
    reconciled_df = reconcile(
        exposures_df,
        derive_columns(loans_df, classified="false", live="account_id <> 'closed'"),
    )
    assert values(reconciled_df, "account_id status slices difference") == [
        ("agreed", "AGREED", 2, 0),
        ("books", "LOAN_ONLY", 0, -5),
        ("class", "CLASS_BREAK", 1, 0),
        ("closed", "EXPOSURE_ONLY", 1, 5),
        ("half a cent", "AMOUNT_BREAK", 1, 0.01),
        ("warehouse", "EXPOSURE_ONLY", 1, 5),
    ]
