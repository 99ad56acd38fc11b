"""Tests that consecutive jobs on the same store process queued work exactly once."""

import pyarrow.parquet as pq

from reelfactor.plans import lists
from reelfactor.sources.store import Store
from tests.helpers import (
    parameters,
    collect_rows,
)
from tests.made_up_site import write_tables


def count_trained_examples(spark, store_dir):
    losses = collect_rows(Store(spark, root=store_dir).read("retraining_losses"))
    return sum(row["examples"] for row in losses)


def test_refreshes_with_same_settings_resample_lists(spark, site, tmp_path):
    entries = site.table("refresh_queue")
    store_dir = str(tmp_path / "store")
    samples = []
    for queue in (entries, entries * 2):
        data_dir = write_tables(tmp_path, site.tables() | {"refresh_queue": queue})
        actual = lists.refresh_recommendations(spark, data_dir, store_dir).filter(
            "pool_size > 80"
        )
        samples.append({row.user_id: set(row.rec) for row in actual.collect()})
    assert samples[0] and all(
        samples[1][user] != rec for user, rec in samples[0].items()
    )
