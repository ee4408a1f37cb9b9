"""Run parameters and the outcome strings written to staging and report rows."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace


class Status:
    """Per-field outcome strings. They are output values and must match exactly."""

    NONE = "no update needed"
    FAILED_ID = "failed, invalid ART ID"
    FAILED_LENGTH = "failed, phone number shorter or longer than the standard"
    FAILED_PREFIX = "failed, phone number must start with 0"
    FAILED_FUTURE = "failed, birthdate cannot be in the future"
    FAILED_PAST = "failed, birthdate too far in the past"
    PENDING = "pending"
    SKIPPED = "skipped, matches current"
    READY = "ready for update"
    DONE = "updated successfully"


# Report labels: the three field types, and the summary's category names in output order.
UPDATE_TYPES = ("Phone", "Address", "Birthdate")
SUMMARY_CATEGORIES = ("Phone Updates", "Address Updates", "Birthdate Updates")

# Loader reject reasons, in the order they are tested.
REJECT_FIELD_COUNT = "field count"
REJECT_MISSING_ID = "missing identifier"
REJECT_TOO_LONG = "too long"
REJECT_INVALID_DATE = "invalid date"

# The text that marks NULL in an upload line, and the prefix of a phone retirement reason.
NULL_MARKER = "\\N"
VOID_REASON_PREFIX = "New value: "


@dataclass(frozen=True)
class RunConfig:
    """Literals of one correction run.

    ``run_ts`` is read once per run as text (``yyyy-MM-dd HH:mm:ss``) and cast to a zone-less
    timestamp, so every stamp of the run is identical and reruns reproduce the same rows.
    """

    run_ts: str = "2025-07-01 00:00:00"
    actor_id: int = 1
    identifier_type: int = 4
    phone_attribute_type: int = 8
    default_location_id: int = 53
    phone_length: int = 11
    phone_prefix: str = "0"
    min_birth_year: int = 1900
    max_art_id_chars: int = 50
    max_phone_chars: int = 50
    max_address_chars: int = 255
    # Sides of a lookup join with at most this many rows are broadcast; larger ones shuffle.
    broadcast_max_rows: int = 2_000_000
    extra: dict = field(default_factory=dict)

    @property
    def run_date(self) -> str:
        return self.run_ts[:10]

    def at(self, run_ts: str | _dt.datetime) -> "RunConfig":
        if isinstance(run_ts, _dt.datetime):
            run_ts = run_ts.strftime("%Y-%m-%d %H:%M:%S")
        return replace(self, run_ts=str(run_ts))
