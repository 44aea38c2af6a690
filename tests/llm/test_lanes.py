from collections import Counter

import pytest
from pyspark.sql import functions as F

from cytolake.llm import lanes, sharding, warc

pytestmark = pytest.mark.usefixtures("no_broadcasts", "uncoalesced")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_and_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(lanes, "MAX_SPLIT_GROUPS", 1)
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN -1 ELSE nullif(id % 40, 7) END AS key"
    )
    groups_df = (
        df.filter("key IS DISTINCT FROM 5")
        .groupBy("key")
        .agg(F.min("id").alias("first"), F.expr("count(*) n"))
    )
    joined_df = lanes.salted_join(df, groups_df, "key", "n", 20, F.col("id"), how)
    assert joined_df.columns == ["key", "id", "first"]

    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        map(tuple, df.join(groups_df.drop("n"), "key", how).collect())
    )
    assert max(Counter(row.task for row in rows if row.key == -1).values()) < 800


def test_revisits_refer_to_the_same_response_across_salt_buckets(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "LANE_BYTES", 50)
    pages = [
        (page_id, None, "<p>the same</p>" if page_id % 3 == 0 else f"<p>{page_id}</p>")
        for page_id in range(90)
    ]
    index_df = warc.write_archives(
        table("page_id long, url string, html string", *pages), f"{tmp_path}/archives"
    )
    records = {
        row.page_id: row
        for row in warc.read_records(index_df, f"{tmp_path}/archives").collect()
    }
    revisits = {
        page_id: row.refers_to
        for page_id, row in records.items()
        if row.record_type == "revisit"
    }
    assert index_df.count() == 90 and revisits == dict.fromkeys(
        range(0, 87, 3), records[87].record_id
    )


def test_salted_group_is_assigned_to_a_single_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_ROWS", 4)
    df = spark.range(90).selectExpr("id", "if(id % 3 = 0, NULL, id) AS text")
    assigned = sharding.assign_shards(
        df, F.lit(1), F.col("text"), F.col("id"), n_shards=3
    ).collect()
    assert len({row.shard for row in assigned if row.text is None}) == 1
    assert sorted((row.shard, row.slot) for row in assigned) == [
        divmod(position, 30) for position in range(90)
    ]
