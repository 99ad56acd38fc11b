"""Brute-force reference implementations in plain Python, used to compute expected results."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from reelfactor.sources.schemas import SCHEMAS

# A model maps each position to [w, v1, ..., vk], and position -1 to [intercept].
Parameters = dict[int, list[float]]
Features = dict[int, float]


class Example(NamedTuple):
    id: int
    label: float
    features: Features


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def parse_features(pos: list | None, val: list | None) -> Features | None:
    if pos is None or val is None or not len(set(pos)) == len(pos) == len(val):
        return None
    is_valid = all(p is not None and p >= 0 for p in pos) and all(map(is_finite, val))
    return dict(zip(pos, val)) if is_valid else None


def score(model: Parameters, features: Features) -> float:
    total = model[-1][0] + sum(model[pos][0] * x for pos, x in features.items())
    for (i, x_i), (j, x_j) in combinations(features.items(), 2):
        total += x_i * x_j * sum(a * b for a, b in zip(model[i][1:], model[j][1:]))
    return total


def sigmoid(value: float) -> float:
    return 1 / (1 + math.exp(min(-value, 700)))


def mean_loss(
    model: Parameters, examples: list[Example], loss: str = "mse"
) -> float | None:
    def compute_loss(example: Example) -> float:
        raw_score = score(model, example.features)
        if loss == "mse":
            return (raw_score - example.label) ** 2
        probability = min(max(sigmoid(raw_score), 1e-12), 1 - 1e-12)
        return -math.log(probability if example.label > 0 else 1 - probability)

    return fmean(map(compute_loss, examples)) if examples else None


def train_shard(initial: Parameters, examples: list[Example], loss: str) -> Parameters:
    """Run AdaGrad with learning rate and L2 penalty 0.01, returning only the updated rows."""
    model = {
        pos: list(initial[pos])
        for example in examples
        for pos in (-1, *example.features)
    }
    grad_sq_sums = defaultdict(lambda: 1.0)
    for _, label, features in examples:
        raw_score = score(model, features)
        dloss = (
            2 * (raw_score - label)
            if loss == "mse"
            else -label * sigmoid(-label * raw_score)
        )
        partials = {(-1, 0): 1.0}
        for pos, x in features.items():
            partials[pos, 0] = x
            for f in range(1, len(model[pos])):
                other_sum = sum(
                    model[p][f] * value for p, value in features.items() if p != pos
                )
                partials[pos, f] = x * other_sum
        for (pos, f), partial in partials.items():
            gradient = dloss * partial + 0.01 * model[pos][f]
            grad_sq_sums[pos, f] += gradient**2
            model[pos][f] -= 0.01 * gradient / math.sqrt(grad_sq_sums[pos, f])
    return model


def train_shards(
    initial: Parameters, examples: list[Example], epochs: int, loss: str = "mse"
) -> dict[int, Parameters]:
    shards = defaultdict(list)
    for example in sorted(examples):
        shards[example.id // 1000].append(example)
    return {
        shard: train_shard(initial, rows * epochs, loss)
        for shard, rows in shards.items()
    }


def train_round(
    initial: Parameters, examples: list[Example], epochs: int = 1, loss: str = "mse"
) -> Parameters:
    shard_updates = train_shards(initial, examples, epochs, loss).values()
    models = [initial | rows for rows in shard_updates] or [initial]
    return {
        pos: [fmean(values) for values in zip(*(m[pos] for m in models))]
        for pos in initial
    }


def filter_scorable(examples: list[Example], positions) -> list[Example]:
    return [
        example
        for example in examples
        if all(pos in positions for pos in example.features)
    ]


def split(examples: list[Example]) -> tuple[list[Example], list[Example]]:
    """Split the examples into training and validation sets."""
    return [e for e in examples if e.id % 5], [e for e in examples if e.id % 5 == 0]


@dataclass(frozen=True)
class ReferenceSite:
    """Reads a directory of input tables and derives expected results from them."""

    folder: str

    @cache
    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def tables(self) -> dict[str, list[dict]]:
        return {name: self.table(name) for name in SCHEMAS}

    @cache
    def model(self, name: str = "rating") -> Parameters:
        k = 5 if name == "rating" else 4
        model = {-1: [0.0]}
        for row in self.table("user_weights") + self.table("base_weights"):
            if row["model_name"] != name or not is_finite(row["w"]):
                continue
            if row["pos"] == -1:
                model[-1] = [row["w"]]
            elif (
                row["pos"] >= 0 and len(row["v"]) == k and all(map(is_finite, row["v"]))
            ):
                model[row["pos"]] = [row["w"], *row["v"]]
        return model

    @cached_property
    def movies(self) -> dict[int, Features]:
        """Features by movie ID, excluding movies with invalid features."""
        float_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

        def parse(text: str | None, pattern: str, dtype: type) -> list | None:
            if text is None:
                return None
            return [
                dtype(p) if re.fullmatch(pattern, p) else None
                for p in text.split(" ")
                if p
            ]

        parsed = {
            row["movie_id"]: parse_features(
                parse(row["pos"], "[0-9]{1,18}", int),
                parse(row["val"], float_pattern, float),
            )
            for row in self.table("movies")
        }
        return {
            movie: features
            for movie, features in parsed.items()
            if features is not None
        }

    @cached_property
    def users(self) -> dict[int, tuple[int, float]]:
        rows = sorted(
            self.table("users"), key=lambda row: (row["pos"], row["val"]), reverse=True
        )
        return {row["user_id"]: (row["pos"], row["val"]) for row in rows}

    @cached_property
    def user_positions(self) -> set[int]:
        return {row["pos"] for row in self.table("users")}

    @cached_property
    def names(self) -> dict[str, int]:
        rows = sorted(self.table("users"), key=lambda row: -row["user_id"])
        return {
            row["user_name"]: row["user_id"]
            for row in rows
            if row["user_name"] is not None
        }

    @cached_property
    def queued(self) -> set[int]:
        return {row["user_id"] for row in self.table("refresh_queue")}

    @cached_property
    def seen(self) -> dict[int, set[int]]:
        seen = defaultdict(set)
        for row in self.table("seen_lists"):
            seen[row["user_id"]] |= set(row["seen"] or []) - {None}
        return seen

    @cached_property
    def lists(self) -> dict[int, set[int]]:
        known_ids = {row["movie_id"] for row in self.table("movies")}
        return {
            r["user_id"]: set(r["rec"] or []) & known_ids
            for r in self.table("recommendations")
        }

    @cached_property
    def shows(self) -> dict[int, str | None]:
        """The user name of each recommendation request, keyed by request ID."""
        requests = self.table("web_requests")
        return {
            row["request_id"]: row["user_name"]
            for row in requests
            if row["route"] == "show"
        }

    @cached_property
    def rating_examples(self) -> list[Example]:
        return [
            Example(
                row["rating_id"],
                row["rating"],
                self.pair(row["user_id"], row["movie_id"]),
            )
            for row in self.table("ratings")
            if is_finite(row["rating"])
            and row["user_id"] in self.users
            and row["movie_id"] in self.movies
        ]

    @cached_property
    def pending(self) -> list[Example]:
        """The valid queued examples."""
        examples = (
            Example(
                row["example_id"], row["label"], parse_features(row["pos"], row["val"])
            )
            for row in self.table("pending_examples")
        )
        return [e for e in examples if is_finite(e.label) and e.features is not None]

    @cached_property
    def dense(self) -> list[Example]:
        """The valid dense examples, with labels mapped to -1 or +1."""
        return [
            Example(row["example_id"], -1.0 if row["label"] == 0 else 1.0, features)
            for row in self.table("dense_examples")
            if is_finite(row["label"])
            and (features := parse_features(range(16), row["features"]))
        ]

    @cache
    def reviewed_above(self, threshold: float) -> set[int]:
        reviews = (
            (row["movie_id"], row["review_score"]) for row in self.table("movies")
        )
        return {
            movie
            for movie, review in reviews
            if is_finite(review) and review > threshold
        }

    def pair(self, user: int, movie: int) -> Features:
        return self.movies[movie] | dict([self.users[user]])

    def rankings(self, model: Parameters) -> dict[int, list[int]]:
        """Rank all scorable candidates by descending score for each user in the model."""
        movies = sorted(m for m in self.reviewed_above(5) if m in self.movies)
        movies = [m for m in movies if all(pos in model for pos in self.movies[m])]
        base_scores = np.array([score(model, self.movies[movie]) for movie in movies])
        entries = [
            (n, pos, x)
            for n, m in enumerate(movies)
            for pos, x in self.movies[m].items()
        ]
        movie_idx = np.array([n for n, _, _ in entries])
        factors = np.array([[x * v for v in model[pos][1:]] for _, pos, x in entries])
        rankings = {}
        for user, (pos, x) in self.users.items():
            if pos in model:
                w, *v = model[pos]
                scores = base_scores + x * (
                    w + np.bincount(movie_idx, factors @ v, len(movies))
                )
                rankings[user] = [
                    movies[n] for n in np.argsort(-scores.round(6), kind="stable")
                ]
        return rankings

    def pools(
        self, model: Parameters, seen: dict | None = None
    ) -> dict[int, list[int]]:
        """Take each user's top 350 candidates, then drop the movies they have already seen."""
        seen = self.seen if seen is None else seen
        return {
            user: [movie for movie in ranking[:350] if movie not in seen.get(user, ())]
            for user, ranking in self.rankings(model).items()
        }


def ridge_fit(
    model: Parameters, pos: int, examples: list[Example], k: int = 5
) -> list[float]:
    """Fit the row for ``pos`` by ridge regression with L2 penalty ``0.005 * len(examples)``."""

    def residuals(row: np.ndarray) -> np.ndarray:
        trial_model = model | {pos: list(row)}
        return np.array([score(trial_model, e.features) - e.label for e in examples])

    baseline = residuals(np.zeros(k + 1))
    design = np.column_stack([residuals(unit) - baseline for unit in np.eye(k + 1)])
    augmented = np.vstack([design, math.sqrt(0.005 * len(examples)) * np.eye(k + 1)])
    return np.linalg.lstsq(augmented, np.append(-baseline, np.zeros(k + 1)))[0].tolist()


def get_new_user_examples(
    site: ReferenceSite, model: Parameters
) -> dict[int, list[Example]]:
    """For each user missing from the model, return their rating examples of scorable movies."""
    raters = {row["rating_id"]: row["user_id"] for row in site.table("ratings")}
    examples = defaultdict(list)
    for example in site.rating_examples:
        if example.features.keys() - model.keys() == {
            site.users[raters[example.id]][0]
        }:
            examples[raters[example.id]].append(example)
    return examples
