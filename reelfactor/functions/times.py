"""UTC date and time expressions that are independent of the session time zone."""

from reelfactor.functions.numbers import floor_div

_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: str) -> str:
    return _epoch_hour_to_date(_epoch_hour(ts))


def utc_hour(ts: str) -> str:
    return f"int(pmod({_epoch_hour(ts)}, 24))"


def hour_start(ts: str) -> str:
    return f"timestamp_micros({_epoch_hour(ts)} * {_MICROS_PER_HOUR})"


def utc_month(ts: str) -> str:
    """Truncate ``ts`` to the first day of its UTC month."""
    return f"trunc({utc_day(ts)}, 'month')"


def next_run_day(ts: str, hour: int) -> str:
    """Return the date of the first daily run at ``hour`` UTC that starts strictly after ``ts``."""
    return _epoch_hour_to_date(f"({_epoch_hour(ts)} + {24 - hour})")


def _epoch_hour(ts: str) -> str:
    return floor_div(f"unix_micros({ts})", _MICROS_PER_HOUR)


def _epoch_hour_to_date(epoch_hour: str) -> str:
    return f"date_from_unix_date(int({floor_div(epoch_hour, 24)}))"
