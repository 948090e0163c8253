"""Time parsing for payload timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as change feeds write them: with or without a fraction of a
# second, always with an explicit zone such as Z.
ISO_INSTANT_PATTERNS = ("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX")


def iso_instant(text) -> Column:
    """Parse an ISO-8601 instant with a zone into a timestamp; null if unreadable."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in ISO_INSTANT_PATTERNS])


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
