"""Single point of access to the system clock."""

from __future__ import annotations

from datetime import datetime, timezone


def now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
