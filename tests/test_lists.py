"""Tests for sampling, storing and pruning recommendation lists."""

from statistics import fmean

import pytest

from reelfactor.operators.catalog import known_movies
from reelfactor.operators.serving import clean_recommendations
from reelfactor.plans import lists, ranking
from reelfactor.sources.store import Store
from tests.brute_force import ReferenceSite, score
from tests.helpers import (
    assert_sampled_from,
    collect_by_key,
    get_query_plan,
    collect_rows,
    stopped_before_commit,
)


def read_stored_lists(store):
    rows = collect_by_key(store.read("recommendations"), "user_id")
    return {user: row["rec"] for user, row in rows.items()}


def test_refresh_replaces_lists_only_for_queued_users(spark, site, store_dir):
    before = {row["user_id"]: row["rec"] for row in site.table("recommendations")}
    with stopped_before_commit("refresh"):
        lists.refresh_recommendations(spark, site.folder, store_dir)
    assert read_stored_lists(Store(spark, site.folder, store_dir)) == before

    actual = collect_by_key(
        lists.refresh_recommendations(spark, site.folder, store_dir), "user_id"
    )

    pools = {
        user: pool
        for user, pool in site.pools(site.model()).items()
        if user in site.queued
    }
    assert actual.keys() == pools.keys() | before.keys()
    for user, row in actual.items():
        assert (row["refreshed"], row["rec_size"]) == (
            user in pools,
            len(row["rec"] or []),
        )
        if user in pools:
            assert row["pool_size"] == len(pools[user])
            assert_sampled_from(row["rec"], pools[user], 40)
        else:
            assert (row["rec"], row["pool_size"]) == (before[user], None)
    store = Store(spark, site.folder, store_dir)
    assert (
        collect_by_key(store.read("unrefreshed_users"), "user_id").keys()
        == site.queued - pools.keys()
    )

    assert (
        collect_by_key(
            lists.refresh_recommendations(spark, site.folder, store_dir), "user_id"
        )
        == actual
    )
    assert Store(spark, root=store_dir).version == store.version


def test_rebuild_creates_list_for_every_known_user(spark, site, store_dir):
    actual = collect_by_key(
        lists.recommend_all_users(spark, site.folder, store_dir), "user_id"
    )

    model = site.model()
    rankings = site.rankings(model)
    pools = site.pools(model)
    assert actual.keys() == pools.keys()
    for user, row in actual.items():
        cutoff_movie = rankings[user][:350][-1]
        assert row["cutoff_score"] == pytest.approx(
            score(model, site.pair(user, cutoff_movie))
        )
        assert (row["pool_size"], row["rec_size"]) == (
            len(pools[user]),
            len(row["rec"]),
        )
        assert row["best_movie_id"] == next(iter(pools[user]), None)
        assert_sampled_from(row["rec"], pools[user], 40)
    stored = read_stored_lists(Store(spark, site.folder, store_dir))
    assert stored == {user: row["rec"] for user, row in actual.items()}

    lists.recommend_all_users(spark, site.folder, store_dir, run_id="next day")
    resampled = read_stored_lists(Store(spark, site.folder, store_dir))
    assert all(
        set(resampled[user]) != set(stored[user])
        for user in pools
        if len(pools[user]) > 80
    )


def test_all_lists_are_empty_without_candidates(spark, site, site_with):
    low_rated = [row | {"review_score": 5.0} for row in site.table("movies")]
    rows = collect_rows(
        lists.recommend_all_users(spark, site_with(movies=low_rated).folder)
    )
    assert len(rows) == len(site.rankings(site.model()))
    assert all(
        (r["cutoff_score"], r["pool_size"], r["rec"]) == (None, 0, []) for r in rows
    )


def test_pruning_is_idempotent(spark, site, store_dir):
    first_run = collect_rows(lists.prune_stale_lists(spark, site.folder, store_dir))
    second_run = collect_rows(lists.prune_stale_lists(spark, site.folder, store_dir))

    store = Store(spark, site.folder, store_dir)
    assert {row["removed"] for row in second_run} == {0}
    assert read_stored_lists(store) == {row["user_id"]: row["rec"] for row in first_run}
    to_refresh = {
        row["user_id"] for row in first_run if row["needs_refresh"]
    } & site.users.keys()
    added = store.read("refresh_queue").exceptAll(store.at(0).read("refresh_queue"))
    assert sorted(added.collect()) == sorted(
        (u, site.users[u][0]) for u in to_refresh - site.queued
    )


def test_pruning_semi_joins_rating_history_before_aggregating(spark, site):
    store = Store(spark, site.folder)
    ratings = store.read("ratings").select("user_id", "movie_id")
    cleaned = clean_recommendations(
        store.read("recommendations"), known_movies(store.read("movies")), ratings
    )
    above_join, _, below_join = get_query_plan(cleaned).partition("LeftSemi")
    assert "collect_set" in above_join and "collect_set" not in below_join
    assert "struct<user_id:bigint,movie_id:bigint>" in below_join


def test_compaction_deduplicates_refresh_queue_by_user(spark, site, store_dir):
    lists.refresh_users(spark, site.folder, store_dir)
    pending = Store(spark, site.folder, store_dir).backlog("refresh_queue").rows
    assert collect_by_key(pending, "user_id").keys() == site.queued


def test_approx_top_candidates_meets_recall_targets(spark, supplied):
    site = ReferenceSite(supplied("sf0.01"))
    actual = collect_by_key(
        ranking.approx_top_candidates(spark, site.folder), "user_id"
    )

    rankings = site.rankings(site.model())
    recalls = []
    assert actual.keys() == rankings.keys()
    for user, row in actual.items():
        retrieved = set(row["movie_ids"])
        assert row["list_size"] == len(retrieved) == 350
        assert row["movie_ids"] == [
            movie for movie in rankings[user] if movie in retrieved
        ]
        recalls.append(len(retrieved & set(rankings[user][:350])) / 350)
    assert fmean(recalls) >= 0.9
    assert sum(recall >= 0.7 for recall in recalls) >= 0.99 * len(recalls)
