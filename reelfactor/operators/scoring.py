"""Scores and gradients of a factorization machine, computed in the JVM.

Any set of features reduces to a *profile*: a ``bias`` (its linear and pairwise terms) and a
``vector`` (the sum of ``x_i * v_i``). The combined score of two disjoint sets is the sum of the
intercept, both biases and the dot product of both vectors. Each movie and user is therefore
aggregated once, and scoring a rating takes k multiplications regardless of the feature count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from reelfactor.functions import first_failure, named_columns
from reelfactor.functions.features import dot, vector, well_formed, is_valid_dense
from reelfactor.functions.losses import loss_derivative, rating_target
from reelfactor.functions.numbers import double, is_finite
from reelfactor.operators.catalog import usable_movies
from reelfactor.operators.lookup import Lookup, join_all
from reelfactor.operators.model import INTERCEPT_POS, Model
from reelfactor.operators.users import get_user_features
from reelfactor.tasks import run_concurrently

# A dense model is inlined into the query as literals if it has at most this many parameters, and
# at most this many linear and pairwise coefficients.
MAX_INLINE_PARAMETERS = 256


def score_sparse(examples: DataFrame, model: Model) -> DataFrame:
    """Replace (pos, val) with ``status`` and ``score``. The other columns must form a unique key.

    The score is null unless the status is 'ok', so a partial sum is not mistaken for a prediction.
    """
    key_columns = [name for name in examples.columns if name not in ("pos", "val")]
    validated = examples.selectExpr("*", f"{well_formed()} AS well_formed")
    status = first_failure(
        "ok", bad_features="NOT well_formed", unknown_feature="NOT known"
    )
    return _build_profiles(validated, [*key_columns, "well_formed"], model).selectExpr(
        *key_columns,
        f"{status} AS status",
        f"if(well_formed AND known, {double(model.intercept)} + bias, NULL) AS score",
    )


def score_dense(examples: DataFrame, model: Model, width: int) -> DataFrame:
    """Replace ``features`` with ``score``, which is null unless they are ``width`` finite values."""
    is_valid = is_valid_dense("features", width)
    num_parameters = width * max(model.k + 1, (width + 1) / 2)
    if (
        model.positions == model.width == width
        and num_parameters <= MAX_INLINE_PARAMETERS
    ):
        feature_columns = [f"_x{index}" for index in range(width)]
        unpacked = examples.selectExpr(
            "* EXCEPT (features)",
            f"{is_valid} AS _sound",
            *(
                f"coalesce(get(features, {index}), 0D) AS {x}"
                for index, x in enumerate(feature_columns)
            ),
        )
        return unpacked.selectExpr(
            f"* EXCEPT (_sound, {', '.join(feature_columns)})",
            f"if(_sound, {_inline_score_expr(feature_columns, model)}, NULL) AS score",
        )
    nonzero_positions = (
        f"filter(sequence(0L, {width - 1}L), i -> features[int(i)] != 0)"
    )
    sparse = examples.selectExpr(
        "* EXCEPT (features)",
        f"if({is_valid}, {nonzero_positions}, NULL) AS pos",
        "filter(features, x -> x != 0) AS val",
    )
    return score_sparse(sparse, model).drop("status")


def compute_gradients(examples: DataFrame, model: Model, penalty: float) -> DataFrame:
    """Return (example_id, pos, grad_w, grad_v) for every parameter that a valid example uses.

    Each gradient is the loss gradient plus the L2 term, ``penalty`` times the parameter. The
    intercept has null factor gradients. Examples that the model cannot score produce no rows.
    """
    intercept = double(model.intercept)
    feature_terms = "collect_list(if(pos IS NULL, NULL, struct(pos, val AS x, w, v)))"
    intercept_term = (
        f"struct({INTERCEPT_POS}L AS pos, 1D AS x, {intercept} AS w, NULL AS v)"
    )
    profiles = _build_profiles(
        examples, ["example_id", "label"], model, terms=feature_terms
    ).filter("known")
    exploded_terms = profiles.selectExpr(
        "example_id",
        "vector",
        f"{loss_derivative(model.loss, f'({intercept} + bias)')} AS d",
        f"inline(concat(terms, array({intercept_term})))",
    )
    decay = double(penalty)
    grad_v = vector(
        model.k, lambda f: f"d * x * (vector[{f}] - v[{f}] * x) + {decay} * v[{f}]"
    )
    return exploded_terms.selectExpr(
        "example_id", "pos", f"d * x + {decay} * w AS grad_w", f"{grad_v} AS grad_v"
    )


def movie_profiles(features: DataFrame, model: Model) -> DataFrame:
    """Return (movie_id, bias, vector) for the movies (movie_id, pos, val) the model can score."""
    return _build_profiles(features, ["movie_id"], model).filter("known").drop("known")


def user_profiles(users: DataFrame, model: Model) -> DataFrame:
    """Return (user_id, pos, bias, vector) for the users whose position is in the model."""
    scaled_factors = vector(model.k, lambda index: f"val * v[{index}]")
    return model.lookup.join(get_user_features(users)).selectExpr(
        "user_id", "pos", "val * w AS bias", f"{scaled_factors} AS vector"
    )


def score_pairs(
    pairs: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    how: str = "inner",
    **models: Model,
) -> DataFrame:
    """Score (user_id, movie_id) pairs, adding one column per model, named after its keyword.

    Pairs that the first model cannot score are dropped, or get null if ``how`` is 'left'. The
    profiles of all models are combined first, so the pairs are joined only once with each side.
    """

    def build_profile_lookup(
        entity: str, profile_fn: Callable[[Model], DataFrame]
    ) -> Lookup:
        join_key = f"{entity}_id"
        tables = (
            profile_fn(model).selectExpr(
                join_key, f"bias {name}_{entity}_bias", f"vector {name}_{entity}"
            )
            for name, model in models.items()
        )
        return Lookup.of(
            reduce(lambda left, right: left.join(right, join_key, "left"), tables),
            join_key,
        )

    user_lookup, movie_lookup = run_concurrently(
        pairs.sparkSession,
        lambda: build_profile_lookup("user", partial(user_profiles, users)),
        lambda: build_profile_lookup(
            "movie", partial(movie_profiles, usable_movies(movies))
        ),
    )
    scores = (
        f"{double(model.intercept)} + {name}_user_bias + {name}_movie_bias"
        f" + {dot(f'{name}_user', f'{name}_movie', model.k)} AS {name}"
        for name, model in models.items()
    )
    return join_all(pairs, [user_lookup, movie_lookup], how, split=True).selectExpr(
        *pairs.columns, *scores
    )


def score_ratings(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    model: Model,
    **extra_models: Model,
) -> DataFrame:
    """Return the finite ratings that ``model`` can score, with ``score`` and target ``label``."""
    labelled = ratings.filter(is_finite("rating")).selectExpr(
        "*", f"{rating_target(model.loss, 'rating')} AS label"
    )
    return score_pairs(labelled, users, movies, score=model, **extra_models)


def _build_profiles(
    df: DataFrame, keys: Sequence[str], model: Model, **extra_aggregates: str
) -> DataFrame:
    """Aggregate each row's (pos, val) into a profile. ``known`` is true if no position is missing.

    Unless the model is too large to broadcast, a row's terms are summed before the shuffle.
    """
    products = [f"val * v[{index}]" for index in range(model.k)]
    # Square the same product on both sides so that a single very large term cancels exactly.
    interactions = " + ".join(
        f"(pow(sum({term}), 2) - sum(pow({term}, 2)))" for term in products
    )
    aggregates = named_columns(
        known="count(pos) = count(w)",
        bias=f"coalesce(sum(val * w) + 0.5D * ({interactions}), 0D)",
        vector=vector(model.k, lambda index: f"coalesce(sum({products[index]}), 0D)"),
        **extra_aggregates,
    )
    return _join_feature_weights(df, keys, model).groupBy(*keys).agg(*aggregates)


def _join_feature_weights(
    df: DataFrame, keys: Sequence[str], model: Model
) -> DataFrame:
    """Return ``keys`` and (pos, val, w, v) for each feature. Unknown positions get null weights.

    For a large model, the weights of hot positions are broadcast. Only the remaining features are
    shuffle-joined and then repartitioned by ``keys``. The broadcast join runs after that shuffle.
    """

    def explode_features(sparse_df: DataFrame) -> DataFrame:
        return sparse_df.selectExpr(
            "* EXCEPT (pos, val)", "inline_outer(arrays_zip(pos, val))"
        )

    df = df.select(*keys, "pos", "val")
    hot_lookup, rare_features, num_partitions = model.lookup.split(
        explode_features(df), "left"
    )
    if rare_features is None:
        return hot_lookup.join(explode_features(df), "left")
    rare_weights = rare_features.select(
        *keys,
        *named_columns(
            pos="array(pos)", val="array(val)", _rare="true", _w="w", _v="v"
        ),
    )
    combined = df.unionByName(rare_weights, allowMissingColumns=True).repartition(
        num_partitions, *keys
    )
    hot_weights = hot_lookup.select("pos", "w", "v", "true AS _popular")
    return (
        hot_weights.join(explode_features(combined), "left")
        .filter("_popular OR _rare")
        .select(
            *keys,
            "pos",
            "val",
            *named_columns(w="coalesce(w, _w)", v="coalesce(v, _v)"),
        )
    )


def _inline_score_expr(feature_columns: Sequence[str], model: Model) -> str:
    """Build the SQL score expression with the model inlined as literals.

    Each pair has its own coefficient, which avoids precision loss from squaring very large values.
    """
    features = list(zip(feature_columns, sorted(model.weights.collect()), strict=True))
    terms = [double(model.intercept)]
    for index, (x, x_weights) in enumerate(features):
        interactions = (
            f"{double(sum(a * b for a, b in zip(x_weights.v, y_weights.v, strict=True)))} * {y}"
            for y, y_weights in features[:index]
        )
        terms.append(f"{x} * ({' + '.join([double(x_weights.w), *interactions])})")
    return " + ".join(terms)
