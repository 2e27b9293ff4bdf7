"""Test how often the monthly jobs shuffle wide rows when no lookup table is small enough to broadcast."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ballast.batch import Batch
from ballast.disclosure import jobs as disclosure
from ballast.disclosure import securities
from ballast.execution import materialize
from ballast.exposures import jobs as exposures
from ballast.operators.joins import DEFAULT_LOOKUP_STRATEGY, NarrowLookupStrategy
from ballast.sources import files
from ballast.sources.store import Store, exported
from ballast.stress import jobs as stress
from ballast.stress.methods import MEASURES
from ballast.stress.programmes import RP
from tests.support import create_dataframe, table, values


@pytest.fixture
def batch(spark, tiny_data, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    return Batch.scratch(spark, tiny_data)


def find_shuffles_with_column(df, column):
    """Return the Exchange nodes in the physical plan of ``df`` whose schema includes ``column``."""

    def find_exchanges(node):
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            yield node
        children = node.children()
        for i in range(children.size()):
            yield from find_exchanges(children.apply(i))

    return list(find_exchanges(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize(("null_safe", "of_null"), [((), None), (("code",), "none")])
def test_narrow_lookup_matches_default_lookup(spark, null_safe, of_null):
    df = create_dataframe(
        spark, "key string, id int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    lookup_df = create_dataframe(
        spark, "code string, name string", [("A", "first"), (None, "none")]
    )
    for strategy in (DEFAULT_LOOKUP_STRATEGY, NarrowLookupStrategy(df, ["id"])):
        joined_df = strategy.add(
            df, lookup_df, "code", null_safe=null_safe, code="upper(key)"
        )
        assert joined_df.columns == ["key", "id", "name"]
        assert values(joined_df, "name", by="id") == ["first", "first", None, of_null]


def test_exposure_fact_joins_all_lookups_in_one_shuffle(batch):
    assert (
        len(find_shuffles_with_column(exposures.exposure_fact(batch, whole=True), "rw"))
        == 1
    )


def test_tagged_fact_is_exported_as_gzipped_csv_with_header(batch):
    batch.write(
        stress.TAGGED_FACT,
        create_dataframe(batch.spark, "account_id string", [("a",), ("b",)]),
    )
    stress.review_tagged_fact(batch)
    export_path = batch.store.path(exported(stress.TAGGED_FACT), batch.month)
    assert all(
        path.endswith(".csv.gz")
        for path in files.matching(batch.spark, export_path, "part-*")
    )
    assert values(batch.spark.read.csv(export_path, header=True), "account_id") == [
        "a",
        "b",
    ]


def test_rows_without_deal_ref_skip_deal_shuffle_and_are_still_selected(batch):
    schema = "row_id long, account_id string, deal_ref string, ledger_account string, exposure double"
    deal_legs = [(1, "a", "repo", "GL103", 1.0), (2, "b", "repo", None, 1.0)]
    non_deal_rows = [(3, "bond", None, None, 1.0), (4, "d", None, "GL103", 1.0)]
    bonds_df = table(
        batch.spark, "side_lists", {"list_name": "BONDS", "account_id": "bond"}
    )
    selection_filters = {
        number: securities.SELECTION_FILTERS[number] for number in (3, 8)
    }
    selected_df = securities.select_debt_securities(
        create_dataframe(batch.spark, schema, deal_legs + non_deal_rows),
        bonds_df,
        selection_filters,
    )
    assert sorted((row.selection, row.row_id) for row in selected_df.collect()) == [
        (3, 1),
        (3, 2),
        (8, 3),
    ]
    shuffled_counts = [
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in find_shuffles_with_column(selected_df, "exposure")
    ]
    assert shuffled_counts == [len(deal_legs + non_deal_rows), len(deal_legs)]


def test_derived_disclosure_fact_joins_ratings_and_dates_in_one_shuffle(batch):
    assert (
        len(find_shuffles_with_column(disclosure.spread_risk_fact(batch), "product"))
        == 1
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames passed to ``Store.write``, keyed by table name, without evaluating them."""
    tables = {}
    monkeypatch.setattr(
        Store,
        "write",
        lambda store, name, month, df, partition_by: tables.setdefault(name, df),
    )
    return tables


def test_disclosure_fact_does_not_shuffle_full_stored_exposures(batch, written):
    exposures.build_exposure_fact(batch)
    reopened_batch = Batch(
        batch.inputs, Store(batch.spark, batch.store.root), batch.month
    )
    disclosure.build_spread_risk_fact(reopened_batch)
    assert "customer_name" in written[disclosure.SPREAD_RISK_FACT].columns
    assert not find_shuffles_with_column(
        written[disclosure.SPREAD_RISK_FACT], "customer_name"
    )


def test_ledger_account_join_adds_one_shuffle_to_disclosure_fact(batch):
    joined_df = securities.with_ledger_accounts(
        disclosure.spread_risk_fact(batch), batch["exposure_details"]
    )
    assert len(find_shuffles_with_column(joined_df, "facility_type")) == 2


def test_tag_join_adds_no_shuffle_to_derived_fact(batch, written):
    stress.build_tagged_fact(batch)
    assert len(find_shuffles_with_column(written[stress.TAGGED_FACT], "rw")) == 1


@pytest.fixture
def set_aside(monkeypatch):
    """Capture the DataFrames that the disclosure jobs materialize, keyed by purpose."""
    tables = {}

    def materialize_spy(df, purpose, *options):
        return materialize(tables.setdefault(purpose, df), purpose, *options)

    monkeypatch.setattr(disclosure, "materialize", materialize_spy)
    return tables


def test_ledger_account_and_bond_joins_add_no_shuffle_to_derived_fact(batch, set_aside):
    disclosure.export_debt_securities(batch)
    assert len(find_shuffles_with_column(set_aside["ledger"], "facility_type")) == 1
    assert "listed_bond" in set_aside["ledger"].columns


def test_candidate_filter_keeps_only_rows_relevant_to_a_selection(spark):
    columns = "account_id deal_ref ledger_account source source_app portfolio product facility_type".split()
    records = [
        {"account_id": "ledger", "ledger_account": "GL101"},
        {"account_id": "leg", "deal_ref": "repo"},
        {"account_id": "listed"},
        {"account_id": "lookalike", "product": "AFS_NOTE"},
        {
            "account_id": "nostro",
            "source": "BRANCH",
            "source_app": "NOSTRO",
            "portfolio": "Ib",
        },
        {"account_id": "no deal", "ledger_account": "GL103"},
        {"account_id": "loan", "product": "TERM"},
        {},
    ]
    df = create_dataframe(
        spark,
        ", ".join(f"{name} string" for name in columns),
        [tuple(map(r.get, columns)) for r in records],
    )
    flagged_df = securities.flag_bonds(
        df, table(spark, "side_lists", {"list_name": "BONDS", "account_id": "listed"})
    )
    candidates_df = securities.filter_security_candidates(flagged_df)
    assert candidates_df.columns == flagged_df.columns
    assert values(candidates_df, "account_id") == [
        "ledger",
        "leg",
        "listed",
        "lookalike",
        "nostro",
    ]


def test_missed_securities_report_does_not_shuffle_ratings_or_dates(batch, set_aside):
    disclosure.list_missed_debt_securities(batch)
    for unused_column in (
        "_BOND",
        "_CUSTOMER",
        "account_maturity",
        "facility_maturity",
        "card_maturity",
    ):
        assert not find_shuffles_with_column(set_aside["ledger"], unused_column)


def test_mart_dictionary_encodes_codes_but_not_amounts(batch):
    stress.build_tagged_fact(batch)
    mart_df = stress.build_stress_mart(batch, RP)
    row_groups = [
        pq.read_metadata(urlparse(path).path).row_group(0)
        for path in mart_df.inputFiles()
    ]
    column_chunks = [
        group.column(i) for group in row_groups for i in range(group.num_columns)
    ]
    dictionary_columns = {
        chunk.path_in_schema for chunk in column_chunks if chunk.has_dictionary_page
    }
    assert {"scenario", "segment"} <= dictionary_columns
    assert not dictionary_columns & {"row_id", "account_id", "amount", "rwa", *MEASURES}
