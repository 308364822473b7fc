"""Message activity over fixed time intervals, including intervals with no messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit

from logflow.errors import require_positive
from logflow.functions.times import HOUR, from_epoch_seconds, period_number
from logflow.sources.timers import DEFAULT_PERIOD_S


def count_messages_per_period(
    messages: DataFrame, seconds: int = DEFAULT_PERIOD_S
) -> DataFrame:
    """Count messages per period from the first message to the last, filling empty periods with zero."""
    require_positive(seconds=seconds)
    bounds = messages.agg(
        period_number(F.min("recvd"), seconds), period_number(F.max("recvd"), seconds)
    )
    first, last = bounds.collect()[0]
    time_spine = (
        messages.sparkSession.range(0)
        if first is None
        else messages.sparkSession.range(first, last + 1)
    )
    return (
        messages.select(
            period_number("recvd", seconds).alias("period"), lit(1).alias("messages")
        )
        .union(time_spine.select("id", lit(0)))
        .groupBy("period")
        .agg(F.sum("messages").alias("messages"))
        .select(
            from_epoch_seconds(col("period") * seconds).alias("period_start"),
            "messages",
        )
    )


def find_activity_gaps(messages: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find gaps of at least ``min_hours`` hours in which a previously active host sent no messages.

    ``is_open`` marks a gap that extends to the last hour of the log. The window runs over one row per
    host and hour, so its size depends on the time range rather than on a host's message volume.
    """
    require_positive(min_hours=min_hours)
    end_hour = messages.agg(period_number(F.max("recvd"), HOUR) + 1).scalar()
    hour = col("hour")
    next_hour = col("next_hour")
    return (
        messages.filter(col("host") != "")
        .select("host", period_number("recvd", HOUR).alias("hour"))
        .distinct()
        .withColumn(
            "next_hour", lead(hour).over(Window.partitionBy("host").orderBy(hour))
        )
        .select(
            "host",
            from_epoch_seconds((hour + 1) * HOUR).alias("silent_from"),
            (coalesce(next_hour, end_hour) - hour - 1).alias("hours"),
            next_hour.isNull().alias("is_open"),
        )
        .filter(col("hours") >= min_hours)
    )
