import datetime as dt
import json
import math
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def ts(s):
    return dt.datetime.fromisoformat(s)


def python_json_value(text):
    """Plain-JSON acceptance as Python's parser defines it (NaN and repeated keys allowed)."""
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def python_json_object_prefix(text):
    """True when the text starts with a complete JSON object (later text ignored)."""
    if text is None:
        return False
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return False
    return isinstance(value, dict)
