"""Registry of batch and streaming jobs for the CLI and schedulers."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelfactor import plans
from reelfactor.sources.store import Store
from reelfactor.streaming import examples, ratings, recommendations


class StreamJob(NamedTuple):
    """A streaming job. ``table`` names the input table that defines the stream's schema."""

    table: str
    run: Callable[[Store, DataFrame], DataFrame]


STREAM_JOBS = {
    "stream_ingest_ratings": StreamJob("web_requests", ratings.ingest_submissions),
    "stream_seen_sets": StreamJob("ratings", ratings.track_seen_sets),
    "stream_drain_pending": StreamJob("pending_examples", examples.drain_examples),
    "stream_incremental_retrain": StreamJob(
        "pending_examples", examples.retrain_continuously
    ),
    "stream_hourly_loss": StreamJob("pending_examples", examples.monitor_hourly_loss),
    "stream_refresh_recommendations": StreamJob(
        "refresh_queue", recommendations.refresh_on_markers
    ),
    "stream_serve_recommendations": StreamJob(
        "web_requests", recommendations.serve_requests
    ),
    "stream_closed_loop": StreamJob("web_requests", recommendations.run_closed_loop),
}


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all functions in :mod:`reelfactor.plans` that take ``(spark, data_dir, ...)``."""
    modules = (
        import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
