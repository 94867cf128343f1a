"""Test atomic table updates and materialization of intermediate data in the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor

from tests.comparing import assert_same_rows
from tillsight.sources.scratch import materialize, get_shared_dir
from tillsight.sources.store import BatchId, Store, TableSpec


def make_partitioned_table(name="numbers"):
    return TableSpec(name, ["id"], floor(col("id") / 10))


def distinct(rows):
    return rows.distinct()


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path), {"width": 10})
    with store.transaction(BatchId("feed", 0)) as txn:
        txn.append(make_partitioned_table(), spark.range(30))
    return store


def test_merge_writes_only_incoming_keys(spark, store):
    before = store.snapshot()
    with store.transaction() as txn:
        written = txn.merge(make_partitioned_table(), spark.range(28, 33), distinct)
    after = store.snapshot()
    assert_same_rows(written, spark.range(28, 33))
    assert after.folders("numbers", {0, 1}) == before.folders("numbers", {0, 1})
    assert_same_rows(after.read("numbers"), spark.range(33))
    assert_same_rows(before.read("numbers"), spark.range(30))


def test_merge_can_delete_and_reinsert_keys(spark, store, either_merge):
    with store.transaction() as txn:
        txn.merge(make_partitioned_table(), spark.range(12), lambda rows: rows.limit(0))
        assert_same_rows(txn.read("numbers"), spark.range(12, 30))
        txn.merge(make_partitioned_table(), spark.range(9, 12), distinct)
    assert_same_rows(store.snapshot().read("numbers"), spark.range(9, 30))


def test_partitions_compact_at_layer_limit_and_writer_expires_only_own_directories(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tillsight.sources.store.COMPACTION_LAYERS", (3, 100))
    restarted = Store(spark, store.root.path, {"width": 10})
    for expected_layers in (6, 3):
        with restarted.transaction() as txn:
            txn.merge(make_partitioned_table(), spark.range(30), distinct)
        assert len(restarted.snapshot().folders("numbers")) == expected_layers
    assert len(restarted.unused_folders()) == 3
    restarted.expire()
    assert len(restarted.unused_folders()) == 1
    store.expire()
    assert restarted.unused_folders() == []
    assert_same_rows(restarted.snapshot().read("numbers"), spark.range(30))


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    with pytest.raises(RuntimeError), store.transaction(BatchId("feed", 1)) as txn:
        txn.append(make_partitioned_table(), spark.range(5))
        txn.append(make_partitioned_table("others"), spark.range(5))
        raise RuntimeError("stopped")
    assert store.has_applied(BatchId("feed", 0))
    assert not store.has_applied(BatchId("feed", 1)) and not store.has_applied(
        BatchId("history")
    )
    assert store.snapshot().read("numbers").count() == 30
    assert len(store.unused_folders()) == 2
    with pytest.raises(LookupError):
        store.snapshot().read("others")


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.transaction(), store.transaction():
        pass


def test_store_rejects_mismatched_layout(spark, store):
    with pytest.raises(ValueError, match="width"), Store(
        spark, store.root.path, {"width": 20}
    ).transaction():
        pass


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(10), "numbers").inputFiles()
    assert files and all(Path(get_shared_dir(spark)).name in file for file in files)


def session_stub(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_stub(master, {}))
