"""Page-size arithmetic on edits, widened to 64 bits so it cannot overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_change(new_length="new_length", old_length="old_length") -> Column:
    """Signed change in page size in bytes; null when either length is null."""
    new = F.col(new_length) if isinstance(new_length, str) else new_length
    old = F.col(old_length) if isinstance(old_length, str) else old_length
    return new.cast("bigint") - old.cast("bigint")


def size_diff(new_length="new_length", old_length="old_length") -> Column:
    """Absolute change in page size: additions and removals weigh the same."""
    return F.abs(size_change(new_length, old_length))
