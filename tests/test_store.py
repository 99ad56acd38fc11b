"""Tests for atomic commits, upserts and queue consumption."""

import shutil

import pyarrow.parquet as pq
import pytest

from reelfactor.scratch import create_local_dataframe
from reelfactor.sources import store as store_module
from reelfactor.sources.schemas import SCHEMAS
from reelfactor.sources.store import Append, MetadataEntry, Replace, Store, Upsert
from tests.made_up_site import to_arrow_table, records, write_tables


def table(spark, name, *rows):
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def test_failed_write_aborts_entire_commit(spark, tmp_path, store_dir):
    store = Store(spark, str(tmp_path), store_dir)
    queue_append = Append("refresh_queue", table(spark, "refresh_queue", (1, 1)))
    failing = Replace(
        "other", spark.range(1).selectExpr("int(raise_error('disk full')) AS x")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit("both", queue_append, failing, MetadataEntry("count", 1))

    for reader in (store, Store(spark, str(tmp_path), store_dir)):
        assert (reader.version, reader.note("count")) == (0, None)
        assert reader.read("refresh_queue").isEmpty()


def test_second_concurrent_writer_is_rejected(spark, store_dir):
    first = Store(spark, root=store_dir)
    second = Store(spark, root=store_dir)
    first.commit("first", MetadataEntry("owner", "first"))
    with pytest.raises(FileExistsError):
        second.commit("second", MetadataEntry("owner", "second"))
    assert Store(spark, root=store_dir).note("owner") == "first"


def test_store_opens_latest_version_and_retains_history(spark, store_dir):
    for count in range(1, 10):
        Store(spark, root=store_dir).commit("count", MetadataEntry("count", count))
    store = Store(spark, root=store_dir)
    assert (store.version, store.note("count"), store.at(4).note("count")) == (9, 9, 4)


def test_upserts_are_consistent_before_and_after_compaction(
    spark, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    inputs = {
        "seen_lists": records("seen_lists", [(1, [1]), (1, [2]), (2, None), (3, [3])])
    }
    store = Store(spark, write_tables(tmp_path, inputs), store_dir)
    expected = {2: None, 3: [3]}
    for updates in ({1: [4], 4: [4]}, {4: None}, {3: []}, {1: [5]}):
        store.commit(
            "upsert", Upsert("seen_lists", table(spark, "seen_lists", *updates.items()))
        )
        expected |= updates
        assert sorted(store.read("seen_lists").collect()) == sorted(expected.items())


def test_rows_arriving_during_run_stay_in_backlog(spark, tmp_path, store_dir):
    data_dir = tmp_path / "100% odd name"
    queue_dir = data_dir / "refresh_queue.parquet"
    queue_dir.mkdir(parents=True)

    def enqueue(user):
        rows = to_arrow_table("refresh_queue", records("refresh_queue", [(user, user)]))
        pq.write_table(rows, queue_dir / f"{user}.parquet")

    store = Store(spark, str(data_dir), store_dir)
    enqueue(1)
    backlog = store.backlog("refresh_queue")
    enqueue(2)
    assert backlog.rows.collect() == [(1, 1)]
    store.commit(
        "consume",
        backlog,
        Append("refresh_queue", table(spark, "refresh_queue", (3, 3))),
    )

    relocated = Store(
        spark, str(shutil.copytree(data_dir, tmp_path / "moved")), store_dir
    )
    for reader in (store, relocated):
        assert sorted(reader.backlog("refresh_queue").rows.collect()) == [
            (2, 2),
            (3, 3),
        ]
        assert reader.read("refresh_queue").count() == 3


def test_log_compaction_limits_part_count_and_preserves_backlog(
    spark, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 3)
    store = Store(spark, str(tmp_path), store_dir)
    for user in range(28):
        consumed = [store.backlog("refresh_queue")] if user == 13 else []
        queue_append = Append("refresh_queue", table(spark, "refresh_queue", (user, 0)))
        store.commit("mark", queue_append, *consumed)

    log = store.read("refresh_queue")
    assert len({file.rpartition("/")[0] for file in log.inputFiles()}) == 2
    assert sorted(row.user_id for row in log.collect()) == list(range(28))
    pending = store.backlog("refresh_queue").rows.collect()
    assert sorted(row.user_id for row in pending) == list(range(13, 28))


def test_modified_queue_file_is_reprocessed(spark, tmp_path, store_dir):
    def write_queue(*users):
        entries = records("refresh_queue", [(user, user) for user in users])
        return Store(
            spark, write_tables(tmp_path, {"refresh_queue": entries}), store_dir
        )

    store = write_queue(1)
    store.commit("consume", store.backlog("refresh_queue"))
    assert not write_queue(1).backlog("refresh_queue").has_files
    assert write_queue(2).backlog("refresh_queue").rows.collect() == [(2, 2)]


def test_reading_missing_table_raises_unless_it_is_a_job_output(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read("recommendations").isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store.read("movies")
    with pytest.raises(KeyError):
        store.read("unheard_of")
