import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from xxhash import xxh64_intdigest

from ballast.llm.queries import document_shards
from ballast.llm.sharding import (
    assign_shards,
    plan_shard_moves,
    rendezvous_shard,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import get_final_plan, create_dataframe, values

NUM_KEYS = 40_000


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = (
        spark.range(NUM_KEYS)
        .groupBy(rendezvous_shard(col("id"), {0: 1, 3: 2, 4: 0, 7: 5}).alias("shard"))
        .count()
    )
    assert dict(values(sizes, "shard count")) == pytest.approx(
        {0: NUM_KEYS / 8, 3: NUM_KEYS / 4, 7: 5 * NUM_KEYS / 8}, rel=0.05
    )


def test_resharding_moves_rows_only_to_or_from_the_changed_shard(spark):
    def count_moves(old_shards, new_shards, group_col):
        return dict(
            values(
                plan_shard_moves(spark.range(NUM_KEYS), "id", old_shards, new_shards)
                .groupBy(group_col)
                .count(),
                f"{group_col} count",
            )
        )

    assert count_moves(16, 17, "to_shard") == pytest.approx(
        {16: NUM_KEYS / 17}, rel=0.08
    )
    assert count_moves(4, {0: 1, 2: 1, 3: 1}, "from_shard") == pytest.approx(
        {1: NUM_KEYS / 4}, rel=0.05
    )
    assert count_moves(2, {0: 3, 1: 1}, "to_shard") == pytest.approx(
        {0: NUM_KEYS / 4}, rel=0.05
    )


def test_slots_are_contiguous_and_written_in_order_with_null_and_duplicate_keys(
    spark, tmp_path
):
    keys = [None, None, "", "long" * 100_000, *["hot"] * 100, *map(str, range(200))]
    assigned = assign_shards(
        with_clashing_columns(create_dataframe(spark, "name string", zip(keys))),
        "name",
        3,
    )
    write_shards(assigned, str(tmp_path / "shards"))
    shards = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(map(len, shards)) == len(keys)
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert sum("hot" in shard["name"].to_pylist() for shard in shards) == 1
    assert set(shards[0]["_order"].to_pylist() + shards[0]["count"].to_pylist()) == {
        "mine"
    }


def test_skewed_key_stays_in_one_shard_but_is_numbered_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = spark.range(3_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS name", "map('visit', id) AS details"
    )
    assigned = (
        assign_shards(records, "name", 4)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    hot_key_rows = [row for row in assigned if row.name == "hot"]
    (shard,) = {row.shard for row in hot_key_rows}
    slots = sorted(row.slot for row in assigned if row.shard == shard)
    assert slots == list(range(len(slots)))
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 3
    )


def test_shard_assignment_is_independent_of_partitioning_and_key_type(spark):
    int_key_df = spark.range(300).selectExpr("int(id) AS id").repartition(7)
    assert values(assign_shards(int_key_df, "id", 4), "id shard slot") == values(
        assign_shards(spark.range(300), "id", 4), "id shard slot"
    )
    assert assign_shards(spark.range(0), "id", 4).isEmpty()


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: -1, 1: 2}, {0: float("nan")}])
def test_invalid_weights_raise_value_error(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(lit(1), shards)


def test_query_runs_in_jvm_and_moves_rows_only_to_the_new_shard(spark, tiny_data):
    sharded = document_shards(spark, tiny_data)
    assert not any(
        operator in get_final_plan(sharded)
        for operator in ("Python", "Arrow", "SinglePartition")
    )
    assert values(
        sharded.where("grown_shard <> shard").select("grown_shard").distinct(),
        "grown_shard",
    ) == [16]


def test_query_matches_reference_rendezvous_hashing(spark, tmp_path):
    def select_shard(doc_id, num_shards):
        key_hash = xxh64_intdigest(b"%d" % doc_id, xxh64_intdigest(bytes(4), 42))
        return max(
            range(num_shards),
            key=lambda shard: xxh64_intdigest(shard.to_bytes(4, "little"), key_hash),
        )

    documents(spark, 40 * EDGE_CASE_TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded = enumerate((text or "").encode() for text in 40 * EDGE_CASE_TEXTS)
    expected = [
        (
            n,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            select_shard(n, 16),
            select_shard(n, 17),
        )
        for n, text in encoded
    ]
    assert (
        values(
            document_shards(spark, str(tmp_path)),
            "doc_id size text_crc32 law shard grown_shard",
        )
        == expected
    )
