"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

_WEIGHTS = "model_name string, pos bigint, w double, v array<double>"

SCHEMAS = {
    "movies": (
        "movie_id bigint, title string, genres string, director_name string, actor_1_name string,"
        " actor_2_name string, country string, review_score double, pos string, val string"
    ),
    "users": "user_id bigint, user_name string, pos bigint, val double",
    "ratings": "rating_id bigint, ts timestamp, user_id bigint, movie_id bigint, rating double",
    "web_requests": (
        "request_id bigint, ts timestamp, route string, user_name string, title string,"
        " rating string"
    ),
    "pending_examples": (
        "example_id bigint, ts timestamp, label double, pos array<bigint>, val array<double>"
    ),
    "refresh_queue": "user_id bigint, pos bigint",
    "seen_lists": "user_id bigint, seen array<bigint>",
    "recommendations": "user_id bigint, rec array<bigint>",
    "base_weights": _WEIGHTS,
    "user_weights": _WEIGHTS,
    "flat_weights": "first_pos bigint, w array<double>, b array<double>",
    "dense_examples": "example_id bigint, label double, features array<double>",
}

# These tables are populated by the jobs, so they may not exist in a new installation.
OPTIONAL_INPUTS = frozenset(
    {"pending_examples", "refresh_queue", "seen_lists", "recommendations"}
)

# Unique key column for each queue that has one.
QUEUE_KEYS = {"pending_examples": "example_id"}

# Number of features per row in dense_examples, and of factors per position in flat_weights.
DENSE_WIDTH = 16
ARCHIVE_FACTORS = 5
