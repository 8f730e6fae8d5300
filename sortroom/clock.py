"""The as-of time of a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

DEFAULT_ZONE = "Asia/Kolkata"


@dataclass(frozen=True)
class RunClock:
    """The local as-of date and time of a run.

    Schedules, cursors, arrival dates and dated tables all use this clock instead of the system
    clock, so reruns are reproducible.
    """

    local_time: datetime
    zone: str = DEFAULT_ZONE

    @classmethod
    def at(cls, timestamp: datetime, zone: str = DEFAULT_ZONE) -> RunClock:
        """Create a clock for ``timestamp`` in ``zone``. A naive datetime is treated as local time."""
        local_time = (
            timestamp.astimezone(ZoneInfo(zone)) if timestamp.tzinfo else timestamp
        )
        return cls(local_time.replace(tzinfo=None), zone)

    @classmethod
    def now(cls, zone: str = DEFAULT_ZONE) -> RunClock:
        return cls.at(datetime.now(UTC), zone)

    @property
    def today(self) -> date:
        return self.local_time.date()

    @property
    def hour(self) -> int:
        return self.local_time.hour

    @property
    def instant(self) -> datetime:
        return self.local_time.replace(tzinfo=ZoneInfo(self.zone))

    def start_of(self, day: date) -> datetime:
        """Return the start of a local day as a timezone-aware datetime."""
        return datetime.combine(day, time.min, ZoneInfo(self.zone))


# Fixed default for jobs called without a clock. The CLI defaults to the current time instead.
DEFAULT_CLOCK = RunClock(datetime(2024, 1, 10, 10))
