"""Session settings scale shuffle partitions with the shuffled volume and keep merged ones small."""

import pytest

from staylake.session import MB, recommended_settings
from staylake.sources import Tables, files, tables
from staylake.sources.tables import FIRST_PARTITIONS_SETTING, PARTITION_BYTES, PARTITION_SETTING, SPLIT_BYTES, SPLIT_SETTING


def test_partitions_follow_cores_then_volume():
    small = recommended_settings(total_cores=64)
    assert small["spark.sql.shuffle.partitions"] == str(192)
    big = recommended_settings(total_cores=64, shuffle_bytes=100 * 1024 * 1024 * MB)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024 * 4)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


@pytest.mark.parametrize(("before", "after"), [(None, PARTITION_BYTES), ("1g", PARTITION_BYTES), ("65536KB", PARTITION_BYTES), ("2m", "2m")])
def test_stored_tables_are_shuffled_in_small_partitions(spark, before, after):
    session = spark.newSession()
    if before:
        session.conf.set(PARTITION_SETTING, before)
    Tables.read(session, "/nowhere")
    assert session.conf.get(PARTITION_SETTING) == str(after)


@pytest.mark.parametrize(("before", "after"), [(None, SPLIT_BYTES), ("1g", SPLIT_BYTES), ("2m", "2m")])
def test_stored_tables_are_read_in_small_splits(spark, before, after):
    session = spark.newSession()
    if before:
        session.conf.set(SPLIT_SETTING, before)
    Tables.read(session, "/nowhere")
    assert session.conf.get(SPLIT_SETTING) == str(after)


def test_larger_tables_are_shuffled_in_more_partitions(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "PARTITION_BYTES", 100)
    session = spark.newSession()
    session.range(5000).selectExpr("id as reservation_id", "id as room_id").write.parquet(f"{scratch_dir}/overnight_room_reservation.parquet")
    stored = files.size(session, f"{scratch_dir}/overnight_room_reservation.parquet")
    links = Tables.read(session, scratch_dir).overnight_room_reservation
    number = -(-stored // 100)
    assert number > 8 and session.conf.get(FIRST_PARTITIONS_SETTING) == str(number)
    plan = links.groupBy("room_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(room_id#" in plan and f", {number})" in plan
    session.conf.set(FIRST_PARTITIONS_SETTING, str(2 * number))
    Tables.read(session, scratch_dir)
    assert session.conf.get(FIRST_PARTITIONS_SETTING) == str(2 * number)
