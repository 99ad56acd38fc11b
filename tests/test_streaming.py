"""Test the streaming jobs with incremental input and a failure and replay between batches."""

from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelfactor.jobs import STREAM_JOBS
from reelfactor.plans import sql
from reelfactor.sources.documents import read_inbox
from reelfactor.sources.store import Store
from reelfactor.streaming.batches import run_batch
from tests.brute_force import mean_loss, filter_scorable, score
from tests.compare import run_sql
from tests.helpers import (
    assert_sampled_from,
    assert_retrained,
    collect_by_key,
    parameters,
    collect_rows,
    stopped_before_commit,
)
from tests.made_up_site import START_TIME, to_arrow_table, records


class StreamingJobHarness:
    """Run a streaming job against its own inbox directory and store."""

    def __init__(self, spark, site, folder, job_name):
        self.spark = spark
        self.site = site
        self.folder = folder
        self.table, self.job = STREAM_JOBS[job_name]
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    @property
    def store(self):
        return Store(self.spark, self.site.folder, str(self.folder / "store"))

    def deliver(self, rows):
        filename = f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(to_arrow_table(self.table, rows), self.inbox / filename)

    def run(self):
        return self.job(self.store, read_inbox(self.spark, str(self.inbox), self.table))

    def whole_table(self):
        """Process the table in two batches, then return the result of a run with no new input.

        The second batch is interrupted before commit and replayed.
        """
        rows = self.site.table(self.table)
        self.deliver(rows[::2])
        self.run()
        self.deliver(rows[1::2])
        with stopped_before_commit(""):
            self.run()
        self.run()
        result_df = self.run()
        assert self.store.version == 2
        return result_df


@pytest.fixture
def feed(spark, site, tmp_path):
    return lambda job_name: StreamingJobHarness(spark, site, tmp_path, job_name)


def test_batch_retry_after_staging_failure_includes_new_input(feed):
    harness = feed("stream_refresh_recommendations")
    processed_batches = []

    def run_with_filter(condition):
        def record_batch(batch_df, batch_id):
            processed_batches.append(
                (batch_id, sorted(row.user_id for row in batch_df.collect()))
            )
            return []

        markers_df = read_inbox(
            harness.spark, str(harness.inbox), harness.table, maxFilesPerTrigger="1"
        )
        run_batch(harness.store, "markers", markers_df.filter(condition), record_batch)

    for user_id in (1, 2):
        harness.deliver(records("refresh_queue", [(user_id, user_id)]))
    with pytest.raises(StreamingQueryException):
        run_with_filter("assert_true(user_id != 2) IS NULL")
    for user_id in (3, 4):
        harness.deliver(records("refresh_queue", [(user_id, user_id)]))
        run_with_filter("true")
    assert processed_batches == [(0, [1, 2, 3]), (1, [4])]


def test_drain_processes_each_example_exactly_once(site, feed):
    actual = collect_by_key(feed("stream_drain_pending").whole_table(), "example_id")

    valid_ids = {example.id for example in site.pending}
    assert len(actual) == len(site.table("pending_examples"))
    for index, row in enumerate(site.table("pending_examples")):
        key = row["example_id"]
        payload = [
            row[name] if key in valid_ids else None for name in ("label", "pos", "val")
        ]
        assert list(actual[key].values()) == [
            key,
            index % 2,
            key in valid_ids,
            *payload,
        ]


def test_ingestion_registers_each_user_once_across_batches(site, feed):
    harness = feed("stream_ingest_ratings")
    actual = collect_by_key(harness.whole_table(), "request_id")

    outcomes = run_sql(sql.load_job_query("ingest_ratings"), site.folder).to_pylist()
    accepted = {
        row["request_id"]: row for row in outcomes if row["status"] == "accepted"
    }
    assert actual.keys() == accepted.keys()
    for key, row in actual.items():
        assert all(row[name] == accepted[key][name] for name in ("movie_id", "rating"))
        assert row["is_new"] == (row["user_name"] not in site.names)
        assert row["is_new"] or row["user_id"] == site.names[row["user_name"]]
    new_users = {
        (row["user_name"], row["user_id"]) for row in actual.values() if row["is_new"]
    }
    new_ids = {row["user_id"] for row in accepted.values()} - site.users.keys()
    assert sorted(dict(new_users).values()) == sorted(new_ids)
    assert len(new_users) == len(new_ids)
    for table, key in (("ratings", "rating_id"), ("pending_examples", "example_id")):
        assert len(collect_by_key(harness.store.read(table), key)) == len(
            site.table(table)
        ) + len(accepted)


def test_each_newly_seen_movie_is_emitted_once(site, feed):
    harness = feed("stream_seen_sets")
    actual = collect_by_key(harness.whole_table(), "user_id")

    rated_by_user = defaultdict(list)
    for row in site.table("ratings"):
        rated_by_user[row["user_id"]].append(row["movie_id"])
    newly_seen = {
        user_id: set(movies) - site.seen[user_id]
        for user_id, movies in rated_by_user.items()
    }
    assert {user_id: list(row.values())[1:] for user_id, row in actual.items()} == {
        user_id: [
            len(rated_by_user[user_id]),
            len(added),
            len(added | site.seen[user_id]),
        ]
        for user_id, added in newly_seen.items()
    }
    expected_pairs = [
        (user_id, movie_id)
        for user_id, movies in newly_seen.items()
        for movie_id in movies
    ]
    assert sorted(harness.store.read("newly_seen").collect()) == sorted(expected_pairs)


def test_incremental_retrain_uses_each_example_exactly_once(site, feed):
    harness = feed("stream_incremental_retrain")
    rows = collect_by_key(harness.whole_table(), "pos")

    initial_model = site.model()
    train_examples = filter_scorable(
        site.pending, initial_model.keys() | site.user_positions
    )
    assert rows.keys() == set(initial_model).union(
        *(example.features for example in train_examples)
    )
    assert_retrained(rows, initial_model, train_examples)
    scorable = filter_scorable(site.pending, initial_model)
    assert mean_loss(parameters(rows.values()), scorable) < mean_loss(
        initial_model, scorable
    )
    assert harness.store.read("retraining_losses").count() == 2
    rejected_count = len(site.table("pending_examples")) - len(train_examples)
    assert harness.store.read("rejected_examples").count() == rejected_count


def test_late_examples_are_aggregated_by_event_time_hour(site, feed):
    rows = collect_rows(feed("stream_hourly_loss").whole_table())

    model = site.model()
    errors_by_hour = defaultdict(list)
    errors = {
        e.id: score(model, e.features) - e.label
        for e in filter_scorable(site.pending, model)
    }
    for row in site.table("pending_examples"):
        errors_by_hour[row["ts"].date(), row["ts"].hour].append(
            errors.get(row["example_id"])
        )
    assert len(rows) == len(errors_by_hour)
    for day, hour, num_scored, num_skipped, mse, mean_error in (
        row.values() for row in rows
    ):
        valid_errors = [
            error for error in errors_by_hour[day, hour] if error is not None
        ]
        assert (num_scored, num_scored + num_skipped) == (
            len(valid_errors),
            len(errors_by_hour[day, hour]),
        )
        assert mse == pytest.approx(
            fmean(error**2 for error in valid_errors) if valid_errors else None
        )
        assert mean_error == pytest.approx(
            fmean(valid_errors) if valid_errors else None
        )


def test_refresh_updates_only_queued_users(site, feed):
    harness = feed("stream_refresh_recommendations")
    actual = collect_by_key(harness.whole_table(), "user_id")

    pools = site.pools(site.model())
    marker_counts = Counter(row["user_id"] for row in site.table("refresh_queue"))
    assert actual.keys() == site.queued & pools.keys()
    for user_id, row in actual.items():
        assert (row["markers"], row["pool_size"]) == (
            marker_counts[user_id],
            len(pools[user_id]),
        )
        assert_sampled_from(row["rec"], pools[user_id], 40)
    stored = collect_by_key(harness.store.read("recommendations"), "user_id")
    unchanged_rows = [
        row for row in site.table("recommendations") if row["user_id"] not in actual
    ]
    assert all(stored[row["user_id"]] == row for row in unchanged_rows)


def test_each_request_is_served_exactly_once(site, feed):
    actual = collect_by_key(
        feed("stream_serve_recommendations").whole_table(), "request_id"
    )

    assert actual.keys() == site.shows.keys()
    for request_id, row in actual.items():
        user_id = site.names.get(site.shows[request_id])
        pool = site.lists.get(user_id) or site.reviewed_above(8)
        source = "personal" if site.lists.get(user_id) else "cold_start"
        assert (row["user_id"], row["source"], row["pool_size"]) == (
            user_id,
            source,
            len(pool),
        )
        assert_sampled_from(row["movie_ids"], pool, 10)


def test_new_user_gets_personalized_results_in_same_batch_as_first_rating(site, feed):
    harness = feed("stream_closed_loop")
    movie_id = min(next(iter(site.rankings(site.model()).values())))
    title = next(
        row["title"] for row in site.table("movies") if row["movie_id"] == movie_id
    )
    first_request = (1, START_TIME, "show", "stranger", None, None)
    second_batch = [
        (2, START_TIME, "new_rating", "stranger", title, "5"),
        (3, *first_request[1:]),
        first_request,
    ]

    for requests in ([first_request], second_batch):
        harness.deliver(records("web_requests", requests))
        actual = collect_by_key(harness.run(), "request_id")

    summary = {key: (row["batch_id"], row["source"]) for key, row in actual.items()}
    assert summary == {1: (0, "cold_start"), 3: (1, "personal")}
    user_recs = collect_by_key(harness.store.read("recommendations"), "user_id")[
        actual[3]["user_id"]
    ]["rec"]
    assert_sampled_from(actual[3]["movie_ids"], user_recs, 10)
    assert movie_id not in user_recs


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_empty_inbox_leaves_store_unchanged(feed, job):
    harness = feed(job)
    assert harness.run().isEmpty() == (job != "stream_incremental_retrain")
    assert harness.store.version == 0
