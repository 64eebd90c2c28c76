"""Automatic recognition of mixed time formats (``TIMEFORMAT 'auto'``).

Accepted text, all matched strictly (no surrounding text):

* ``YYYY-MM-DD HH:MM:SS`` and ``YYYY-MM-DDTHH:MM:SS``, optionally with up to
  six fraction digits and an offset ``+HH:MM`` / ``-HH:MM`` (or ``Z``)
* ``YYYY-MM-DD`` (midnight)
* ``MM/DD/YYYY HH:MM:SS`` (month first)
* ``YYYYMMDD HHMMSS``

Everything is rewritten to ISO text and converted with ``try_cast``, so
impossible dates and times become NULL.  The zone-less reading drops any
offset and keeps the written local time; the instant reading applies the
offset and reads text without one as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)([+-]\d{2}:\d{2}|Z)?)?$"
MONTH_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$"
COMPACT = r"^(\d{4})(\d{2})(\d{2}) (\d{2})(\d{2})(\d{2})$"


def _local_and_offset(text: Column) -> tuple[Column, Column]:
    """ISO local date-time text (or NULL if unrecognised) and the offset text."""
    iso_date = F.regexp_extract(text, ISO, 1)
    iso_time = F.regexp_extract(text, ISO, 2)
    iso_local = F.concat(iso_date, F.lit(" "), F.when(iso_time == "", F.lit("00:00:00")).otherwise(iso_time))
    local = (
        F.when(text.rlike(ISO), iso_local)
        .when(text.rlike(MONTH_FIRST), F.regexp_replace(text, MONTH_FIRST, "$3-$1-$2 $4:$5:$6"))
        .when(text.rlike(COMPACT), F.regexp_replace(text, COMPACT, "$1-$2-$3 $4:$5:$6"))
    )
    offset = F.when(text.rlike(ISO), F.regexp_extract(text, ISO, 3))
    return local, offset


def parse_time_local(text: Column) -> Column:
    """Zone-less timestamp of auto-format text; offsets are dropped; NULL if bad."""
    local, _ = _local_and_offset(text)
    return local.try_cast("timestamp_ntz")


def parse_time_instant(text: Column) -> Column:
    """Instant of auto-format text; the offset applies, none means UTC; NULL if bad."""
    local, offset = _local_and_offset(text)
    zone = F.when((offset.isNull()) | (offset == "") | (offset == "Z"), F.lit("+00:00")).otherwise(offset)
    with_zone = F.concat(F.regexp_replace(local, " ", "T"), zone)
    return with_zone.try_cast("timestamp")


def is_time_text(text: Column) -> Column:
    """True when the text is in an accepted format and names a real time."""
    return parse_time_local(text).isNotNull()
