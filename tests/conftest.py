from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reelfactor.operators import lookup
from reelfactor.session import build_session
from tests.brute_force import ReferenceSite
from tests.made_up_site import generate_tables, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", help="check the jobs on this folder instead of the made-up site"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to catch date fields that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*, 3]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def site(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> ReferenceSite:
    """Provide small synthetic tables covering the edge cases, unless ``--tables`` is set."""
    folder = request.config.getoption("--tables", None)
    return ReferenceSite(
        folder or write_tables(tmp_path_factory.mktemp("site"), generate_tables())
    )


@pytest.fixture
def site_with(
    site: ReferenceSite, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., ReferenceSite]:
    """Return a factory that copies ``site`` with the given tables overridden."""

    def build(**overrides: list[dict]) -> ReferenceSite:
        return ReferenceSite(
            write_tables(tmp_path_factory.mktemp("site"), site.tables() | overrides)
        )

    return build


@pytest.fixture(scope="session")
def supplied() -> Callable[[str], str]:
    """Return a function that maps a scale factor to its directory under ``TEST_DATA_DIR``."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def large_tables(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Lower the broadcast threshold to force the join strategy for large tables."""
    monkeypatch.setattr(lookup, "SAMPLE_SHARE", 0.5)
    conf = {
        lookup.BROADCAST_SETTING: "1200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    yield from _with_conf(spark, conf)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Prevent AQE from coalescing a small shuffle into a single partition."""
    yield from _with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def _with_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name in conf:
        spark.conf.unset(name)
