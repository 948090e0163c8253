"""JSON text tests and parsing, kept inside the JVM (no Python UDF).

Spark's JSON reader (Jackson) parses the first value of a text and ignores what
follows it.  To decide whether a text is *exactly one* JSON value we parse it twice,
wrapped once as an array element and once as an object member: trailing text that
survives one wrapping breaks the other, so a text passes both only when nothing
but white space follows its value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikipulse.schemas import PAYLOAD_SCHEMA

# Names that cannot clash with a payload key we care about.
_PROBE = "__wikipulse_probe__"
_CORRUPT = "__wikipulse_corrupt__"
_PROBE_SCHEMA = f"`{_PROBE}` string, `{_CORRUPT}` string"
# Reader options matching plain JSON: NaN/Infinity literals are accepted (so is a
# repeated key, which Jackson never rejects), single-quoted strings are not.
_STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _CORRUPT}


def utf8_text(col) -> Column:
    """Bytes read as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def _outside_strings(text: Column) -> Column:
    """What is left of a JSON text without its double-quoted strings."""
    return F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")


def parse_payload(text) -> Column:
    """Parse a change payload against the fixed schema, never failing a row.

    A mistyped or overflowing field, or a NaN where a number is expected, is null
    on its own while its siblings survive; a repeated key keeps its last value;
    text after a complete object is ignored.  A broken, empty or non-object text
    gives null in every field (an empty or blank text gives a null struct, whose
    fields read as null too), and so does an object with single-quoted strings, which isn't JSON.
    ``from_json`` has no options, as Catalyst only then prunes the parse to the fields a query
    reads; so quotes are checked beforehand, thoroughly only where one stands outside a string.
    """
    text = F.col(text) if isinstance(text, str) else text
    quoted = text.contains("'") & _outside_strings(text).contains("'")
    return F.from_json(F.when(~quoted | is_json_object(text), text), PAYLOAD_SCHEMA)


def is_json_object(text) -> Column:
    """True when the text starts with one complete JSON object (later text ignored)."""
    text = F.col(text) if isinstance(text, str) else text
    probe = F.from_json(text, _PROBE_SCHEMA, _STRICT)
    return F.coalesce(probe.isNotNull() & probe[_CORRUPT].isNull(), F.lit(False))


def is_json_value(text) -> Column:
    """True when the whole text is one JSON value of any kind, white space around it allowed.

    Of the literals that aren't numbers, NaN, Infinity and -Infinity pass; Spark's reader also takes ``+INF``,
    ``-INF`` and ``+Infinity``, so these are looked for outside the text's strings.
    """
    text = F.col(text) if isinstance(text, str) else text
    outside = _outside_strings(text)
    odd = (text.contains("+I") | text.contains("-INF")) & (outside.contains("+I") | outside.contains("-INF"))
    as_element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    as_member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v string, `{_CORRUPT}` string", _STRICT)
    return F.coalesce(
        (F.size(as_element) == 1) & as_member.isNotNull() & as_member[_CORRUPT].isNull() & ~odd,
        F.lit(False),
    )
