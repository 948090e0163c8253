"""Column expressions shared by the operators.

All are built from Spark's own functions and run inside the JVM, except
``nfc`` (Unicode normalisation), a vectorised pandas UDF.
"""

from wikipulse.functions.json import is_json_object, is_json_value, parse_payload, utf8_text
from wikipulse.functions.sizes import size_change, size_diff
from wikipulse.functions.text import nfc
from wikipulse.functions.time import iso_instant

__all__ = [
    "is_json_object", "is_json_value", "iso_instant", "nfc", "parse_payload", "size_change", "size_diff", "utf8_text",
]
