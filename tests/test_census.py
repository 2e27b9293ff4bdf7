"""Tests for exact distinct counts computed from stored bitmaps."""

from datetime import date, datetime

import pytest

from ballast.functions.expressions import derive_columns
from ballast.monitoring.census import CENSUS_BITMAPS, census, write_monthly_bitmaps
from ballast.operators.bitmaps import count_members, to_bitmaps
from ballast.sources.dictionary import NULL_CODE, KeyDictionary
from ballast.sources.store import Store
from tests.support import create_dataframe, table, values


def texts(spark, *strings):
    return create_dataframe(spark, "value string", ((text,) for text in strings))


def test_dictionary_codes_are_contiguous_and_stable(spark, tmp_path):
    dictionary = KeyDictionary(spark, str(tmp_path))
    initial_codes = dict(
        values(dictionary.encode(texts(spark, "a", "a", "", None)), "value code")
    )
    updated_codes = dict(
        values(dictionary.encode(texts(spark, "A", "a ", "a", "", None)), "value code")
    )
    assert (
        initial_codes.items() <= updated_codes.items()
        and updated_codes[None] == NULL_CODE
    )
    assert sorted(updated_codes.values()) == [1, 2, 3, 4, 5]


def test_concurrent_dictionary_update_fails_for_second_writer(
    spark, tmp_path, monkeypatch
):
    stale_writer = KeyDictionary(spark, str(tmp_path))
    concurrent_writer = KeyDictionary(spark, str(tmp_path))
    stale_entries_df = stale_writer.entries()
    monkeypatch.setattr(stale_writer, "entries", lambda: stale_entries_df)
    concurrent_writer.encode(texts(spark, "theirs"))
    with pytest.raises(OSError):
        stale_writer.encode(texts(spark, "ours"))
    assert values(concurrent_writer.entries(), "value") == ["theirs"]


def test_each_grouping_set_matches_distinct_count_across_multiple_bitmaps(
    spark, tmp_path
):
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 11 > 0 THEN string(id % 70001) END"
    )
    df = derive_columns(
        spark.range(150_000), value=value_expr, a="nullif(id % 2, 0)", b="id DIV 60000"
    )
    grains = {"AB": ["a", "b"], "A": ["a"], "B": ["b"], "TOTAL": []}
    bitmaps_df = to_bitmaps(KeyDictionary(spark, str(tmp_path)).encode(df), ["a", "b"])
    distinct_counts = values(count_members(bitmaps_df, [], grains), "grain a b members")
    for grain, keys in grains.items():
        expected_df = df.select(*keys, "value").distinct().groupBy(*keys).count()
        assert [row[3] for row in distinct_counts if row[0] == grain] == values(
            expected_df, "count", by=" ".join(keys) or None
        )


def test_adds_or_overwrites_month_without_recomputing_other_months(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def write_month(month, *customer_ids):
        slices = (
            {
                "entity": "PARENT",
                "as_of": datetime(2014, month, 5),
                "customer_id": customer_id,
            }
            for customer_id in customer_ids
        )
        write_monthly_bitmaps(
            store, table(spark, "exposures", *slices), [date(2014, month, 1)]
        )

    def get_customer_counts():
        counts_df = census(store).where("grain IN ('M', 'TOTAL')")
        return values(counts_df, "customers new_customers", by="grain report_month")

    write_month(1, "a", "b", None)
    january_stored_at = store.stored_at(CENSUS_BITMAPS, date(2014, 1, 31))
    write_month(3, "a", "c")
    write_month(2, "a", "c", "d", None)
    assert get_customer_counts() == [(3, 3), (4, 2), (2, 0), (5, None)]
    write_month(2)
    assert get_customer_counts() == [(3, 3), (2, 2), (4, None)]
    assert store.stored_at(CENSUS_BITMAPS, date(2014, 1, 31)) == january_stored_at
