"""Assertions and fault injection shared by the tests."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout

import numpy as np
import pytest
from pyspark.sql import DataFrame

from reelfactor.sources.folders import Folder
from reelfactor.sources.models import load_current_model
from reelfactor.sources.store import Store
from tests.brute_force import Example, Parameters


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute ``df`` and return the column names and row count of each shuffle in its plan."""

    def walk(node) -> Iterator[tuple[set[str], int]]:
        if node.nodeName() == "Exchange":
            yield set(node.schema().names()), node.longMetric(
                "shuffleRecordsWritten"
            ).value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect the rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = collect_rows(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def parameters(rows: Iterable[dict]) -> Parameters:
    """Build model parameters from rows with the columns pos, w, v1, v2 and so on."""
    return {
        row["pos"]: [
            row["w"],
            *(x for name, x in row.items() if name[0] == "v" and x is not None),
        ]
        for row in rows
    }


def load_published_parameters(store: Store, name: str = "rating") -> Parameters:
    return parameters(collect_rows(load_current_model(store, name).spread()))


def assert_same_model(actual: Parameters, expected: Parameters) -> None:
    assert actual.keys() == expected.keys()
    flat = [
        [value for pos in expected for value in model[pos]]
        for model in (actual, expected)
    ]
    np.testing.assert_allclose(*flat, rtol=0, atol=1e-10)


def assert_sampled_from(sample: list[int], pool: Collection[int], size: int) -> None:
    assert len(sample) == len(set(sample)) == min(size, len(pool))
    assert set(sample) <= set(pool)


def assert_retrained(
    rows: dict[int, dict], stored: Parameters, examples: list[Example]
) -> None:
    """Assert each example counted once and changed its parameters by at most the learning rate."""
    counts = Counter(pos for example in examples for pos in (-1, *example.features))
    for pos, values in parameters(rows.values()).items():
        assert (rows[pos]["is_new"], rows[pos]["examples"]) == (
            pos not in stored,
            counts[pos],
        )
        assert np.isfinite(values).all()
        if pos in stored:
            assert np.abs(np.subtract(values, stored[pos])).max() <= 0.01 * counts[
                pos
            ] * (1 + 1e-9)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit(step: str) -> Iterator[None]:
    """Crash the enclosed job after ``step`` writes its data but before it writes its manifest."""
    original_create = Folder.create

    def create_or_crash(folder: Folder, name: str, text: str) -> None:
        if json.loads(text)["step"].startswith(step):
            raise SimulatedCrash
        original_create(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "create", create_or_crash)
        yield
