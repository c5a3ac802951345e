"""Time arithmetic. Times are integer ticks, not calendar timestamps, and may be negative."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit

TICKS_PER_DAY = 86_400


def period_index(time: Column | str, period_ticks: int) -> Column:
    """Compute ``floor(time / period_ticks)`` with integer arithmetic to avoid precision loss beyond 53 bits."""
    time = col(time) if isinstance(time, str) else time
    return call_function("div", time, lit(period_ticks)) - (
        time % period_ticks < 0
    ).cast("bigint")


def day_index(time: Column | str) -> Column:
    return period_index(time, TICKS_PER_DAY)
