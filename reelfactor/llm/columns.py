"""Helpers for adding columns to arbitrary DataFrames without name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfactor.functions import named_columns


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sanitize_text(column: str) -> str:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return f"make_valid_utf8(coalesce(string({quote_identifier(column)}), ''))"


def let(body: str, /, **bindings: str) -> str:
    """Bind named expressions for use in ``body``. Each binding may reference earlier ones.

    With a regular column, Catalyst would inline it into a lambda and re-evaluate it per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def record(**fields: str) -> str:
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def with_struct_fields(df: DataFrame, struct: str) -> DataFrame:
    """Add a struct's fields as columns. Downstream filters do not re-evaluate the struct."""
    fields = f"inline(array({struct}))"
    new_cols = {name.lower() for name in df.selectExpr(fields).columns}
    other_cols = (
        quote_identifier(name) for name in df.columns if name.lower() not in new_cols
    )
    return df.selectExpr(*other_cols, fields)


def stash_columns(df: DataFrame, **temp_cols: str) -> DataFrame:
    """Add temporary columns and give the input columns positional aliases to avoid collisions."""
    stashed_names = (f"_aside_{index}" for index in range(len(df.columns)))
    return df.select("*", *named_columns(**temp_cols)).toDF(*stashed_names, *temp_cols)


def restore_columns(
    df: DataFrame, original_df: DataFrame, **new_cols: str
) -> DataFrame:
    """Undo :func:`stash_columns`, selecting the columns of ``original_df``, then ``new_cols``."""
    restored_cols = (
        F.col(f"_aside_{index}").alias(name)
        for index, name in enumerate(original_df.columns)
        if name.lower() not in new_cols
    )
    return df.select(*restored_cols, *named_columns(**new_cols))


def restore_with_text(df: DataFrame, original_df: DataFrame, text: str) -> DataFrame:
    """Undo :func:`stash_columns`, replacing ``text`` and recomputing ``n_chars`` if present."""
    dtypes = dict(original_df.dtypes)
    overrides = {
        "text": text,
        "n_chars": f"cast(length({text}) AS {dtypes.get('n_chars')})",
    }
    return df.select(
        *(
            F.expr(overrides.get(name, f"_aside_{index}")).alias(name)
            for index, name in enumerate(original_df.columns)
        )
    )
