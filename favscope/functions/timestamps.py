"""Timestamp text of the dumps.

Dumps write times as ``yyyy-MM-dd HH:mm:ss`` with an optional ``.`` and one to
six fraction digits, without a zone. Everything here works on
``TIMESTAMP_NTZ`` and calendar fields, so no session time zone or clock change
can shift a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DUMP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The project's epoch: ages are whole hours since this instant.
DEFAULT_EPOCH = dt.datetime(2007, 2, 10, 0, 0, 0)


def parse_dump_time(text: Column) -> Column:
    """Text up to the first ``.`` read as ``yyyy-MM-dd HH:mm:ss``; the fraction is dropped.

    Null text gives null. Text of another form fails the job, also when the
    session is not in ANSI mode.
    """
    head = F.substring_index(text, ".", 1)
    parsed = F.to_timestamp_ntz(head, F.lit(DUMP_TIME_FORMAT))
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable dump timestamp: "), text)).cast("timestamp_ntz"),
    ).otherwise(parsed)


def sortable_dump_time(text: Column) -> Column:
    """A timestamp for ordering rows by their text time; malformed text sorts as null."""
    return text.try_cast("timestamp_ntz")


def hours_since(ts: Column, epoch: dt.datetime = DEFAULT_EPOCH) -> Column:
    """Whole hours from ``epoch`` to ``ts``, truncated toward zero; negative before it.

    Built from the date and the time of day, so it does not depend on the
    session time zone.
    """
    epoch_date = F.lit(epoch.date())
    epoch_secs = epoch.hour * 3600 + epoch.minute * 60 + epoch.second
    secs = (
        F.datediff(F.to_date(ts), epoch_date).cast("long") * F.lit(86400)
        + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
        - F.lit(epoch_secs)
    )
    return _trunc_div(secs, 3600)


def _trunc_div(num: Column, den: int) -> Column:
    quotient = F.floor(F.abs(num) / F.lit(den)).cast("long")
    return F.when(num.isNull(), F.lit(None).cast("long")).when(num < 0, -quotient).otherwise(quotient)
