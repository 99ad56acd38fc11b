"""Strict numeric parsing and validation."""

from collections.abc import Iterable

_INFINITY = "double('Infinity')"

# Restrict input to these characters so that Spark's cast accepts only plain decimal numbers.
# Otherwise it also accepts "4f", "0x1p3", "NaN" and leading or trailing tabs.
_DECIMALS_PATTERN = r"\A[-+.0-9eE ]*\z"
# Up to 18 digits always fit in a bigint.
_INVALID_POSITIONS_PATTERN = "[^0-9 ]|[0-9]{19}"


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"


def constant_array(values: Iterable[float], element_type: str) -> str:
    """Build an array literal of any length that Spark parses as one token and constant-folds."""
    return _split_and_cast(repr(" ".join(map(repr, values))), element_type)


def is_finite(value: str) -> str:
    """Check that ``value`` is not null, NaN or infinite. Never null."""
    return f"({value} IS NOT NULL AND abs({value}) < {_INFINITY})"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def all_finite(values: str) -> str:
    """Check that an array is non-null and contains only finite numbers. Never null."""
    # array_contains returns null if an element is null and, unlike forall, supports codegen.
    has_non_finite = " OR ".join(
        f"array_contains({values}, double('{value}'))"
        for value in ("NaN", "Infinity", "-Infinity")
    )
    return f"coalesce(NOT ({has_non_finite}), false)"


def parse_number(text: str) -> str:
    """Parse ``text`` as a finite double, ignoring surrounding spaces. Null if invalid."""
    number = finite_or_null(f"try_cast({text} AS double)")
    return f"if({text} RLIKE r'{_DECIMALS_PATTERN}', {number}, NULL)"


def parse_numbers(text: str) -> str:
    """Parse space-separated doubles. Invalid input yields a null array or a null element."""
    return f"if({text} RLIKE r'{_DECIMALS_PATTERN}', {_split_and_cast(text, 'double')}, NULL)"


def parse_positions(text: str) -> str:
    """Parse space-separated feature indices (ASCII digits only). Null if invalid."""
    return f"if({text} RLIKE '{_INVALID_POSITIONS_PATTERN}', NULL, {_split_and_cast(text, 'bigint')})"


def floor_div(value: str, divisor: int) -> str:
    """Apply integer floor division, which stays exact beyond a double's 53-bit precision."""
    return f"({value} div {divisor} - if({value} % {divisor} < 0, 1, 0))"


def _split_and_cast(text: str, element_type: str) -> str:
    return f"try_cast(array_remove(split({text}, ' '), '') AS array<{element_type}>)"
