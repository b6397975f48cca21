"""Column expressions shared by the jobs and reports.

Everything here returns a ``Column`` built from built-in Spark functions, so
it stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode White_Space characters; stripping removes these from both ends.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Ticket times: 'yyyy-MM-dd HH:mm', optionally with ':ss'. '\z' is the very end
# of the text ('$' would also accept a final line break).
TICKET_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Remove Unicode whitespace (spaces, tabs, CR, LF, ...) from both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c: ColumnOrName) -> Column:
    """True when a text value is NULL, empty, or whitespace only."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def parse_bool(c: ColumnOrName) -> Column:
    """'true'/'false' in any case become booleans; any other text is NULL."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_log_timestamp(c: ColumnOrName) -> Column:
    """Log time text 'yyyy-MM-dd HH:mm:ss'; an impossible date gives NULL."""
    return _col(c).try_cast("timestamp_ntz")


def parse_ticket_time(c: ColumnOrName) -> Column:
    """Ticket time text 'yyyy-MM-dd HH:mm[:ss]'; other text or an impossible date gives NULL."""
    c = _col(c)
    return F.when(c.rlike(TICKET_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_int(c: ColumnOrName) -> Column:
    """Integer text (optional minus) as int; anything else, or out of range, is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole minute boundaries crossed from start to end; NULL if either is NULL.

    Computed from calendar fields of the zone-less timestamps, so the session
    time zone cannot shift the result.
    """
    s, e = _col(start), _col(end)
    return (
        F.datediff(F.to_date(e), F.to_date(s)).cast("long") * 1440
        + (F.hour(e) * 60 + F.minute(e))
        - (F.hour(s) * 60 + F.minute(s))
    ).cast("long")


def format_timestamp(c: ColumnOrName) -> Column:
    """24-hour text to the second; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def calendar_day(c: ColumnOrName, offset: int = 0) -> Column:
    """Calendar date of a timestamp, optionally shifted by whole days."""
    d = F.to_date(_col(c))
    return F.date_add(d, offset) if offset else d


def round_half_away(c: ColumnOrName, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    return F.round(_col(c), digits)


def round_half_up_whole(c: ColumnOrName) -> Column:
    """Round to the nearest whole number with halves upward, as bigint."""
    return F.floor(_col(c) + F.lit(0.5)).cast("long")


def label_or(c: ColumnOrName, default: str) -> Column:
    """Display label: NULL or empty text becomes ``default``."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def fill_defaults(df, defaults: dict[str, object]):
    """Replace missing values column by column: numbers by a number, labels by a text.

    Text defaults also replace the empty string, as a display label would.
    """
    cols = []
    for name in df.columns:
        if name not in defaults:
            cols.append(F.col(name))
        elif isinstance(defaults[name], str):
            cols.append(label_or(name, defaults[name]).alias(name))
        else:
            cols.append(F.coalesce(F.col(name), F.lit(defaults[name])).alias(name))
    return df.select(*cols)


def decode_object_key(c: ColumnOrName) -> Column:
    """Decode a percent-encoded object key: '+' is a space, %XX escapes are UTF-8.

    ``url_decode`` already reads '+' as a space; ``try_url_decode`` keeps a key
    with a broken escape as NULL instead of failing the job.
    """
    return F.try_url_decode(_col(c))


def file_name(c: ColumnOrName) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(c), "/", -1)


def file_day(c: ColumnOrName) -> Column:
    """The yyyy-MM-dd date inside the last path segment of a key, NULL if absent or impossible."""
    text = F.regexp_extract(file_name(c), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", text.try_cast("date"))


def processed_log_key(decoded_key: ColumnOrName,
                      raw_prefix: str = "support-logs/raw/",
                      processed_prefix: str = "support-logs/processed/") -> Column:
    """Processed Parquet key a raw '.log' file cleans into, NULL for other keys."""
    k = _col(decoded_key)
    name = file_name(k)
    return F.when(
        k.startswith(raw_prefix) & k.endswith(".log"),
        F.concat(F.lit(processed_prefix),
                 F.regexp_replace(name, r"\.log\z", ".parquet")),
    )


def lookback_cutoff(as_of: dt.date | str, days: int) -> dt.datetime:
    """Midnight of ``as_of`` minus ``days``; ``days`` must lie in 1..90."""
    if not isinstance(days, int) or isinstance(days, bool) or not 1 <= days <= 90:
        raise ValueError(f"days must be an integer between 1 and 90, got {days!r}")
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    start = as_of - dt.timedelta(days=days)
    return dt.datetime(start.year, start.month, start.day)
