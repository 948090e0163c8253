"""Unicode normalisation, the one text rule Spark has no built-in for."""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


@functools.cache
def _nfc_udf():
    # Built on first use, since defining a UDF needs an active session.  The
    # function is nested so that it is shipped to the workers by value and they
    # need no copy of this package.
    def to_nfc(values):
        import unicodedata

        return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)

    return pandas_udf(to_nfc, "string")


def nfc(col) -> Column:
    """Canonical composed form (NFC) of a string, so visually equal titles compare equal.

    A vectorised (Arrow-batched) pandas UDF: one short call per value inside
    each task.
    """
    return _nfc_udf()(col)
