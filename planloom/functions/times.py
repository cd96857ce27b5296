"""SQL expressions for ``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and casts to ``timestamp`` all use the session time zone, so they are off by an
hour around daylight saving time transitions. Subtraction is unaffected.
"""

from datetime import datetime


def to_timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


EPOCH = to_timestamp_literal(datetime(1970, 1, 1))


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the number of whole seconds from ``start`` to a later ``end``."""
    return f"(({end} - {start}) div INTERVAL 1 SECOND)"


def time_bucket_index(timestamp: str, minutes: int) -> str:
    """Return SQL for the index of the tumbling window of length ``minutes`` that contains ``timestamp``."""
    return f"(({timestamp} - {to_timestamp_literal(datetime.min)}) div INTERVAL {minutes} MINUTES)"


def to_utc_instant(timestamp: str) -> str:
    """Return SQL that interprets ``timestamp`` as UTC and converts it to the ``TIMESTAMP`` type watermarks require."""
    return f"timestamp_micros(({timestamp} - {EPOCH}) div INTERVAL 1 MICROSECOND)"
