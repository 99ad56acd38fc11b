"""Model diagnostics: error breakdowns, feature reach and recommendation exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelfactor.functions import named_columns
from reelfactor.functions.losses import SQUARED, example_loss
from reelfactor.functions.numbers import is_finite
from reelfactor.functions.times import hour_start, utc_month
from reelfactor.operators.catalog import movie_genres, usable_movies
from reelfactor.operators.lookup import Lookup
from reelfactor.operators.model import Model
from reelfactor.operators.ordering import add_running_totals
from reelfactor.operators.scoring import score_sparse
from reelfactor.tasks import run_concurrently

# Limits the quantile sketch's rank error to 1/200 of the row count.
_QUANTILE_ACCURACY = 200
# 2**13 registers give the HyperLogLog sketch a standard error of 1.15%.
_SKETCH_BITS = 13


def genre_errors(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute bias and error metrics for scored ratings, grouped by movie genre."""
    genre_lookup = Lookup.of(movie_genres(movies), "movie_id")
    return (
        genre_lookup.join(scored)
        .selectExpr("user_id", "label", "score", "explode(genres) AS genre")
        .groupBy("genre")
        .agg(
            *named_columns(
                examples="count(*)",
                raters="count(DISTINCT user_id)",
                mean_rating="avg(label)",
                mean_score="avg(score)",
                mse=f"avg({example_loss(SQUARED)})",
            )
        )
    )


def error_quantiles(scored: DataFrame) -> DataFrame:
    """Estimate each movie's median and tail absolute errors using mergeable quantile sketches."""
    error_expr = "abs(score - label)"
    quantiles_expr = f"percentile_approx({error_expr}, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY})"
    return (
        scored.groupBy("movie_id")
        .agg(
            *named_columns(
                examples="count(*)", q=quantiles_expr, max_error=f"max({error_expr})"
            )
        )
        .selectExpr(
            "movie_id", "examples", "q[0] p50", "q[1] p90", "q[2] p99", "max_error"
        )
    )


def monthly_comparison(scored: DataFrame) -> DataFrame:
    """Compute the monthly MSE of ``score`` and ``archived`` and their mean absolute difference.

    Ratings without an archived score are excluded.
    """
    return (
        scored.filter("archived IS NOT NULL")
        .groupBy(*named_columns(month=utc_month("ts")))
        .agg(
            *named_columns(
                examples="count(*)",
                current_mse=f"avg({example_loss(SQUARED)})",
                archived_mse=f"avg({example_loss(SQUARED, 'archived')})",
                mean_shift="avg(abs(score - archived))",
            )
        )
    )


def aggregate_hourly_errors(examples: DataFrame, model: Model) -> DataFrame:
    """Score sparse examples and aggregate counts and error sums by hour ``start``."""
    scored = score_sparse(
        examples.select("example_id", "ts", "label", "pos", "val"), model
    )
    error_expr = f"if({is_finite('label')}, score - label, NULL)"
    return scored.groupBy(*named_columns(start=hour_start("ts"))).agg(
        *named_columns(
            examples=f"count({error_expr})",
            skipped=f"count(*) - count({error_expr})",
            squared_errors=f"sum(pow({error_expr}, 2))",
            errors=f"sum({error_expr})",
        )
    )


def estimate_feature_reach(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return (pos, examples, raters) per movie feature, with approximate distinct rater counts.

    Builds one HyperLogLog sketch per movie, so only sketches, not ratings, are exploded by feature.
    """
    user_lookup, movie_lookup = run_concurrently(
        ratings.sparkSession,
        lambda: Lookup.of(users.select("user_id").distinct(), "user_id"),
        lambda: Lookup.of(usable_movies(movies).drop("val"), "movie_id"),
    )
    movie_stats = (
        user_lookup.join(ratings.filter(is_finite("rating")), "left_semi")
        .groupBy("movie_id")
        .agg(
            *named_columns(
                ratings="count(*)", sketch=f"hll_sketch_agg(user_id, {_SKETCH_BITS})"
            )
        )
    )
    approx_raters_expr = "greatest(hll_sketch_estimate(hll_union_agg(sketch)), 1)"
    return (
        movie_lookup.join(movie_stats)
        .selectExpr("ratings", "sketch", "explode(pos) AS pos")
        .groupBy("pos")
        .agg(
            *named_columns(
                examples="sum(ratings)",
                raters=f"least({approx_raters_expr}, sum(ratings))",
            )
        )
    )


def compute_movie_exposure(
    recommendations: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute each movie's recommendation and rater counts, exposure rank and cumulative share."""
    recommended_movies = recommendations.selectExpr(
        "explode(array_distinct(rec))", "'list'"
    )
    raters = (
        ratings.select("movie_id", "user_id")
        .distinct()
        .selectExpr("movie_id", "'rater'")
    )
    tagged_movies = (
        movies.selectExpr("movie_id", "'catalog' AS kind")
        .union(recommended_movies)
        .union(raters)
    )
    counts = tagged_movies.groupBy("movie_id").agg(
        *named_columns(
            lists="count_if(kind = 'list')",
            raters="count_if(kind = 'rater')",
            known="any(kind = 'catalog')",
        )
    )
    ranked, totals = add_running_totals(
        counts.filter("known"),
        ["-lists", "movie_id"],
        exposure_rank="1",
        lists_so_far="lists",
    )
    share_expr = f"try_divide(lists_so_far, {totals['lists_so_far']}L)"
    return ranked.selectExpr(
        "movie_id",
        "lists",
        "raters",
        "exposure_rank",
        f"{share_expr} AS cumulative_share",
    )
