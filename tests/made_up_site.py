"""Test data for a small movie site. All names, titles and invalid values are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelfactor.sources.schemas import SCHEMAS

START_TIME = datetime(2024, 5, 30, tzinfo=timezone.utc)

# The movie count exceeds the ranking size. Feature positions are ordered: movies, genres, users.
NUM_MOVIES = 400
GENRES = ["Drama", "Comedy", "Noir", "Western"]
FIRST_USER_POS = 410
NUM_MODELLED_USERS = 26
NUM_USERS = 30
GUEST_USER_ID = 100
DAMAGED_MOVIE_POS = 7
DAMAGED_USER_POS = FIRST_USER_POS + 5

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)


def records(table: str, rows: list[tuple]) -> list[dict]:
    names = [column.split()[0] for column in SCHEMAS[table].split(",")]
    return [dict(zip(names, row, strict=True)) for row in rows]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    base_weights, user_weights = _weights(rng)
    tables = {
        "movies": _generate_movies(rng),
        "users": _generate_users(),
        "ratings": _generate_ratings(rng),
        "web_requests": _requests(rng),
        "pending_examples": _generate_pending_examples(rng),
        "refresh_queue": _generate_refresh_queue(),
        "seen_lists": _generate_seen_lists(rng),
        "recommendations": _generate_recommendations(rng),
        "base_weights": base_weights,
        "user_weights": user_weights,
        "flat_weights": _generate_flat_weights(rng),
        "dense_examples": _generate_dense_examples(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return {table: records(table, rows) for table, rows in tables.items()}


def _random_timestamp(rng: random.Random, days: int) -> datetime:
    return START_TIME + timedelta(minutes=rng.randrange(days * 24 * 60))


def _random_skewed_user_id(rng: random.Random) -> int:
    """Return a random user ID, skewed so the guest account gets about a third of all rows."""
    return (
        GUEST_USER_ID
        if rng.random() < 1 / 3
        else GUEST_USER_ID + rng.randrange(NUM_USERS)
    )


def _generate_movies(rng: random.Random) -> list[tuple]:
    valid_rows = [
        (
            n,
            f"Film {n}",
            GENRES[n % 4],
            rng.uniform(5.1, 8.4),
            f"{n} {NUM_MOVIES + n % 4}",
            "1 0.5",
        )
        for n in range(NUM_MOVIES)
    ]
    edge_cases = [
        ("Film 1", "Comedy", 7.0, "1 401", "1 0.5"),
        ("film 1", " Noir | Noir||Drama ", 9.0, "  402 2 ", " +.5 1e0"),
        ("Film 1 ", "", 8.0, "3", "2."),
        ("", None, 5.0, "4", "1"),
        (None, " | ", 8.5, "", "  "),
        ("Café", "noir", nan, "5", "1"),
        ("Café", "Noir", None, "6", "1"),
        ("Endless", "Noir", inf, "8", "1"),
        ("Still", "Noir", 6.0, "9", "0"),
        ("Unheard of", "Noir", 7.0, "409", "1"),
        ("Broken", "Noir", 9.5, None, "1"),
        ("Broken", "Noir", 7.0, "10", "1"),
        ("Uneven", "Noir", 7.0, "1 2", "1"),
        ("Twice", "Noir", 7.0, "1 01", "1 1"),
        ("Signed", "Noir", 7.0, "-1", "1"),
        ("Long", "Noir", 7.0, "1234567890123456789", "1"),
        ("Tabbed", "Noir", 7.0, "1\t2", "1"),
        ("Eastern digits", "Noir", 7.0, "١", "1"),
        ("Line break", "Noir", 7.0, "1\n", "1"),
        ("Suffix", "Noir", 7.0, "1", "1f"),
        ("Overflow", "Noir", 7.0, "1", "1e999"),
    ]
    rows = valid_rows + [(1000 + n, *row) for n, row in enumerate(edge_cases)]
    return [
        (n, title, genres, f"Director {n % 9}", "Lead", None, "Erewhon", *rest)
        for n, title, genres, *rest in rows
    ]


def _generate_users() -> list[tuple]:
    valid_rows = [
        (
            GUEST_USER_ID + n,
            f"user{n}" if n else "guest",
            FIRST_USER_POS + n,
            (1.0, 0.5, 2.0)[n % 3],
        )
        for n in range(NUM_USERS)
    ]
    return valid_rows + [
        valid_rows[1],
        (GUEST_USER_ID + 2, "alias", FIRST_USER_POS + 2, 0.25),
        (GUEST_USER_ID + 3, None, FIRST_USER_POS + NUM_USERS, 1.0),
        (GUEST_USER_ID + 40, "user4", FIRST_USER_POS + NUM_USERS - 1, 2.0),
        (700, "User4", FIRST_USER_POS + 4, 1.0),
    ]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    valid_rows = [
        (_random_skewed_user_id(rng), rng.randrange(NUM_MOVIES), rng.randint(1, 10) / 2)
        for _ in range(500)
    ]
    edge_cases = [
        (GUEST_USER_ID + 1, 3, rating)
        for rating in (None, nan, inf, -2.0, 10.0, 3.0, 3.0)
    ]
    edge_cases += [
        (999, 1, 4.0),
        (GUEST_USER_ID + 2, 5555, 4.0),
        (999, 5555, nan),
        (GUEST_USER_ID + 40, 2, 1.0),
    ]
    edge_cases += [(GUEST_USER_ID + n, 1000 + n, 4.0) for n in range(21)]
    return [
        (n - 20, _random_timestamp(rng, 40), *row)
        for n, row in enumerate(valid_rows + edge_cases)
    ]


def _requests(rng: random.Random) -> list[tuple]:
    names = ["guest"] * 15 + [f"user{n}" for n in range(1, NUM_USERS)]
    names += ["alias", "User4", "user4 ", "", None, "ada", "bo", "cy"]
    raw_ratings = [
        "4",
        " 3.5 ",
        "+.5",
        "1e0",
        "-2",
        "4,5",
        "4f",
        "NaN",
        "1e999",
        "",
        "\t4",
        "4\n",
        None,
    ]
    titles = ["Film 1", "film 1", "", "Broken", "Café", "Unheard of", "Missing", None]
    rows = [
        ("new_rating", name, f"Film {rng.randrange(NUM_MOVIES)}", "4.5")
        for name in names * 2
    ]
    rows += [("new_rating", "user1", "Film 2", text) for text in raw_ratings]
    rows += [("new_rating", "dee", title, "2") for title in titles]
    rows += [
        ("new_rating", "never registered", "Missing", "3"),
        ("index", None, None, None),
    ]
    rows += [
        (route, name, None, None)
        for route in ("show", "history")
        for name in names + ["zed"]
    ]
    timestamped_rows = [
        (n, _random_timestamp(rng, 3), *row) for n, row in enumerate(rows)
    ]
    timestamped_rows += [
        (5000 - n, START_TIME, "new_rating", f"tied {n}", "Film 3", "3")
        for n in range(3)
    ]
    return timestamped_rows + rng.sample(timestamped_rows, 40)


def _generate_pending_examples(rng: random.Random) -> list[tuple]:
    def generate_example() -> tuple:
        movie_pos = rng.randrange(NUM_MOVIES)
        user_pos = _random_skewed_user_id(rng) - GUEST_USER_ID + FIRST_USER_POS
        return (
            rng.randint(1, 10) / 2,
            [user_pos, movie_pos, NUM_MOVIES + movie_pos % 4],
            [1.0, 1.0, 0.5],
        )

    edge_cases = [(label, [1], [1.0]) for label in (None, nan, -inf)] + [
        (3.0, pos, val)
        for pos, val in [
            ([], []),
            (None, [1.0]),
            ([1], None),
            ([1, 2], [1.0]),
            ([1, None], [1.0, 1.0]),
            ([1, 2], [1.0, None]),
            ([1, 2], [1.0, nan]),
            ([1, 1], [1.0, 1.0]),
            ([-1], [1.0]),
            ([-5], [1.0]),
            ([2**32 + 1], [1.0]),
            ([FIRST_USER_POS + NUM_USERS, 409], [1.0, 1.0]),
            ([3, 2], [0.0, -0.1 - 0.2]),
            (list(range(10, 70)), [0.1] * 60),
        ]
    ]
    rows = [generate_example() for _ in range(160)] + edge_cases
    timestamped_rows = [
        (17 * n - 1200, _random_timestamp(rng, 2), *row) for n, row in enumerate(rows)
    ]
    hour_boundary_row = (9000, START_TIME + timedelta(hours=12), *generate_example())
    isolated_day_row = (20000, START_TIME - timedelta(days=5), 3.0, [409], [1.0])
    return [*timestamped_rows, hour_boundary_row, isolated_day_row]


def _generate_refresh_queue() -> list[tuple]:
    queued = [
        (GUEST_USER_ID + n, FIRST_USER_POS + n) for n in range(NUM_USERS) if n % 7 != 6
    ]
    return queued + [queued[0]] * 12 + [(GUEST_USER_ID + 1, 3), (999, 1)]


def _generate_seen_lists(rng: random.Random) -> list[tuple]:
    valid_rows = [
        (GUEST_USER_ID + n, rng.sample(range(NUM_MOVIES), 25)) for n in range(4, 20)
    ]
    return valid_rows + [
        (GUEST_USER_ID, [*range(NUM_MOVIES), *range(1000, 1021)]),
        (GUEST_USER_ID + 1, list(range(15, NUM_MOVIES))),
        (GUEST_USER_ID + 2, None),
        (GUEST_USER_ID + 3, []),
        (GUEST_USER_ID + 4, [1, 1, None, 5555]),
        (888, [2]),
        (887, None),
    ]


def _generate_recommendations(rng: random.Random) -> list[tuple]:
    valid_rows = [
        (GUEST_USER_ID + n, rng.sample(range(NUM_MOVIES), 40))
        for n in (0, *range(7, 20))
    ]
    return valid_rows + [
        (GUEST_USER_ID + 1, []),
        (GUEST_USER_ID + 2, [5555, None]),
        (GUEST_USER_ID + 3, [9, None, 9, 5555, 1005, 1007, 4]),
        (GUEST_USER_ID + 6, None),
        (GUEST_USER_ID + 20, [3, 3, None]),
        (888, [1, 2]),
    ]


def _weights(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def generate_row(model: str, pos: int, k: int) -> tuple:
        return model, pos, rng.gauss(0, 0.3), [rng.gauss(0, 0.3) for _ in range(k)]

    base = {("dense", pos): generate_row("dense", pos, 4) for pos in range(16)}
    users = {}
    for model, k in (("rating", 5), ("like", 4)):
        base |= {
            (model, pos): generate_row(model, pos, k)
            for pos in (*range(NUM_MOVIES + 4), FIRST_USER_POS + 8)
        }
        users |= {
            (model, n): generate_row(model, FIRST_USER_POS + n, k)
            for n in range(NUM_MODELLED_USERS)
        }
    base["rating", DAMAGED_MOVIE_POS] = ("rating", DAMAGED_MOVIE_POS, nan, [0.1] * 5)
    base["like", 11] = ("like", 11, 1000.0, [0.1] * 4)
    base["like", 12] = ("like", 12, 0.1, [0.1] * 3)
    users["rating", 5] = ("rating", DAMAGED_USER_POS, 0.1, [0.1, None, 0.1, 0.1, 0.1])
    users["like", 1] = ("like", FIRST_USER_POS + 1, -1000.0, [0.1] * 4)
    extra_base = [
        ("rating", -1, 3.0, []),
        ("dense", -1, nan, []),
        ("rating", -2, 1.0, [0.1] * 5),
        ("rating", FIRST_USER_POS + 9, inf, [0.1] * 5),
        ("Rating", 409, 1.0, [0.1] * 5),
    ]
    extra_users = [("rating", -1, 9.0, []), ("like", -1, 0.25, [])]
    return [*base.values(), *extra_base], [*users.values(), *extra_users]


def _generate_flat_weights(rng: random.Random) -> list[tuple]:
    def generate_block(start_pos: int, size: int) -> tuple:
        values = [rng.gauss(0, 0.3) for _ in range(6 * size + 1)]
        return start_pos, values[: 5 * size], values[5 * size :]

    valid_blocks = [
        generate_block(1, 405),
        generate_block(400, 20),
        generate_block(420, 8),
        generate_block(500, 0),
    ]
    invalid_blocks = [
        generate_block(-3, 2),
        (0, [0.1] * 4, [0.1, 3.0]),
        (430, [nan] * 5, [0.1, 3.0]),
    ]
    return [*valid_blocks, *invalid_blocks, (440, [], [])]


def _generate_dense_examples(rng: random.Random) -> list[tuple]:
    def generate_example() -> tuple:
        features = [
            rng.choice([0.0, rng.gauss(0, 1), rng.gauss(0, 1)]) for _ in range(16)
        ]
        return float(features[0] * features[1] + features[2] > 0), features

    edge_cases = [(label, [0.5] * 16) for label in (None, nan, -1.0, 2.0, -0.0)]
    edge_cases += [
        (1.0, f)
        for f in (None, [], [1.0] * 15, [1.0] * 17, [None] * 16, [nan] + [1.0] * 15)
    ]
    rows = (
        [generate_example() for _ in range(60)]
        + edge_cases
        + [(0.0, [40.0] * 16), (1.0, [40.0] * 16)]
    )
    return [(37 * n - 300, *row) for n, row in enumerate(rows)]
