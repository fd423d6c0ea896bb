"""UTC time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def as_utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


@dataclass(frozen=True)
class TimeWindow:
    """A time interval with inclusive start and end."""

    start: datetime
    end: datetime

    @classmethod
    def between(cls, start: datetime | str, end: datetime | str) -> TimeWindow:
        return cls(as_utc(start), as_utc(end))

    @classmethod
    def ending(cls, as_of: datetime | str | None, duration: timedelta) -> TimeWindow:
        """Return a window of `duration` ending at `as_of`, or if unset, now truncated to the second."""
        end = (
            as_utc(as_of)
            if as_of
            else datetime.now(timezone.utc).replace(microsecond=0)
        )
        return cls(end - duration, end)

    def covers(self, column: str = "ts") -> Column:
        return col(column).between(lit(self.start), lit(self.end))

    def widened(self, width: timedelta) -> TimeWindow:
        """Return the window expanded to fully cover the time buckets of `width` that it overlaps."""
        bucket_starts = self.slots(width)
        return TimeWindow(
            bucket_starts[0], bucket_starts[-1] + width - timedelta.resolution
        )

    def slots(self, width: timedelta) -> list[datetime]:
        """Return the start of each time bucket of `width` (e.g. a day) that the window overlaps."""
        first, last = ((moment - EPOCH) // width for moment in (self.start, self.end))
        return [EPOCH + index * width for index in range(first, last + 1)]


def _bucket_start_micros(ts: Column | str, width: timedelta) -> Column:
    epoch_micros = unix_micros(ts)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(width)))


def time_bucket_start(ts: Column | str, width: timedelta) -> Column:
    """Return the start of the UTC time bucket of `width` that contains `ts`."""
    return timestamp_micros(_bucket_start_micros(ts, width))


def time_bucket_index(ts: Column | str, width: timedelta) -> Column:
    """Return the number of whole buckets of `width` between the Unix epoch and `ts`."""
    return call_function("div", _bucket_start_micros(ts, width), lit(to_micros(width)))


def hour_start(ts: Column | str = "ts") -> Column:
    return time_bucket_start(ts, HOUR).alias("hour_start")


def utc_date(ts: Column | str = "ts") -> Column:
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def utc_hour_of_day(ts: Column | str = "ts") -> Column:
    return pmod(time_bucket_index(ts, HOUR), lit(24))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def parse_utc(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC unless it specifies a zone. Invalid input yields null."""
    return coalesce(
        concat(text, lit("Z")).try_cast("timestamp"), text.try_cast("timestamp")
    )
