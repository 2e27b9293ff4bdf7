"""Test the physical plans of the most expensive jobs when no lookup table is small enough to broadcast."""

import re
from itertools import takewhile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from ballast.batch import Batch
from ballast.disclosure import jobs as disclosure
from ballast.exposures import jobs as exposures
from ballast.functions.expressions import derive_columns
from ballast.sources import schemas
from ballast.sources.inputs import Inputs
from ballast.sources.store import exported
from ballast.specifications import render_sql
from ballast.stress import jobs as stress
from ballast.stress import queries as stress_queries
from ballast.stress import reports
from ballast.stress.programmes import RST, ST
from tests.support import assert_same_rows, get_final_plan, run_sql, write_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Columns each stored fact table appends to its input schema. Consumers of the CSV export rely on this order.
FACT_COLUMNS = """
    warehouse_orig_portfolio warehouse_portfolio warehouse_short_term warehouse_orig_rw warehouse_rw warehouse_amount
    warehouse_rwa adjustment reclassified reclassified_portfolio reclassified_rwa deleted elim_combined
    elim_consolidated adjusted slot source issuing_bank_id maturity level ledger_item ledger_nature notional solo_book
    consolidated solo slices allocated real_estate unit guarantor_id currency_group notch basis proxy symbol
    known asset_class debt_security
""".split()
DISCLOSURE_COLUMNS = """
    side origin exposure branch_maturity account_maturity facility_maturity card_maturity maturity_source
    sector quality rule years
""".split()
TAG_COLUMNS = ["mainland_code", "industry_code", "cmv", "property"]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stress_mart_avoids_unbounded_broadcasts_and_single_partitions(
    spark, tiny_data, configure
):
    configure(NO_BROADCAST_CONF)
    plan = get_physical_plan(
        stress.get_stress_mart(Batch.scratch(spark, tiny_data), ST)
    )
    assert not re.findall("CartesianProduct|NestedLoop|SinglePartition|Python", plan)
    (broadcast_join,) = re.findall("BroadcastHashJoin.*", plan)
    assert "card_unit" in broadcast_join


def test_codegen_methods_stay_within_jit_size_limit(spark, tiny_data, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    stages = (
        exposures.exposure_fact(Batch.scratch(spark, tiny_data))
        ._jdf.queryExecution()
        .debug()
        .codegenToSeq()
    )
    assert (
        max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        <= 8000
    )


def find_path_to_exposure_scan(node):
    """Return the physical plan operators from `node` down to the warehouse exposures scan, or None if not found."""
    if node.nodeName().startswith("Scan parquet"):
        return [node] if "as_of" in node.toString() else None
    child_paths = (
        find_path_to_exposure_scan(node.children().apply(n))
        for n in range(node.children().size())
    )
    return next(([node, *path] for path in child_paths if path), None)


def get_fact_side_operators(df):
    return [
        node.simpleString(999)
        for node in find_path_to_exposure_scan(df._jdf.queryExecution().executedPlan())
    ]


def test_rating_waterfall_shuffles_exposures_four_times(spark, tiny_data, configure):
    configure(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    operators = get_fact_side_operators(
        exposures.load_rated_slices(Batch.scratch(spark, tiny_data))
    )
    assert sum(op.startswith("Exchange") for op in operators) == 4


@pytest.mark.parametrize(
    "query", [stress_queries.stress_bank, stress_queries.stress_mortgage]
)
def test_segment_filter_is_pushed_below_joins(spark, tiny_data, configure, query):
    configure(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    pre_join_operators = takewhile(
        lambda op: "Join" not in op,
        reversed(get_fact_side_operators(query(spark, tiny_data))),
    )
    assert any(
        op.startswith("Filter") and "CASE WHEN" in op for op in pre_join_operators
    )


def test_reverse_stress_reports_use_skew_join_without_forced_optimization(
    spark, data_root, tmp_path, configure
):
    for name in (
        "collateral",
        "ratings",
        "side_lists",
        "master_scale",
        "stress_parameters",
    ):
        write_table(
            tmp_path, name, pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        )
    exposures_df = Inputs(spark, str(data_root / "sf0.01"))["exposures"]
    skew_exprs = {
        "account_id": "IF(row_id % 2 = 0, 'hot', account_id)",
        "product": "'REPO'",
    }
    derive_columns(exposures_df, **skew_exprs).repartition(8).write.parquet(
        str(tmp_path / "exposures.parquet")
    )
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    mart_df = stress.get_stress_mart(Batch.scratch(spark, str(tmp_path)), RST)
    extract_df = reports.build_securities_extract(mart_df)
    for report_df in (
        reports.cross_summary(mart_df, "segment"),
        extract_df.select("stressed_rwa"),
        extract_df.select("crm"),
    ):
        account_joins = re.findall(
            r"SortMergeJoin\S* \[if \(isnull\(account_id", get_final_plan(report_df)
        )
        assert account_joins and all("skew=true" in join for join in account_joins)


@pytest.fixture
def large_batch(spark, tiny_data, configure):
    configure(NO_BROADCAST_CONF)
    return Batch.scratch(spark, tiny_data)


def test_stored_facts_scan_warehouse_once_and_preserve_column_order(
    large_batch, tiny_data, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    facts = {
        "exposure_fact": exposures.build_exposure_fact(large_batch),
        "spread_risk_fact": disclosure.build_spread_risk_fact(large_batch),
    }
    assert len(re.findall(r"FileScan.*IsNotNull\(as_of\)", "\n".join(plans))) == 1
    for name, fact_df in facts.items():
        expected = run_sql(tiny_data, render_sql(name))
        assert_same_rows(fact_df.select(*expected.column_names).toArrow(), expected)

    stress.build_tagged_fact(large_batch)
    stress.review_tagged_fact(large_batch)
    export_path = large_batch.store.path(
        exported(stress.TAGGED_FACT), large_batch.month
    )
    assert (
        facts["exposure_fact"].columns
        == StructType.fromDDL(schemas.EXPOSURES).names + FACT_COLUMNS
    )
    assert (
        facts["spread_risk_fact"].columns
        == facts["exposure_fact"].columns + DISCLOSURE_COLUMNS
    )
    assert (
        large_batch.spark.read.csv(export_path, header=True).columns
        == facts["exposure_fact"].columns + TAG_COLUMNS
    )
