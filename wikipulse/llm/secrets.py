"""Secrets in texts: three fixed patterns, and random-looking strings told from identifiers by Markov models.

Everything is a column expression.  Regular expressions give matches without their places, so places come from
the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of spans in the order in which they are listed where they start together.
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]{24,}"}
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
BLOCK = 128
SPAN = "array<struct<start:long,kind:int,end:long>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running_totals(values: Column) -> Column:
    """Sums of an array's numbers up to each place, by blocks, so that long arrays stay cheap."""

    def total(part):
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    def within(pair):
        return F.transform(
            pair["values"],
            lambda _, i: pair["before"][F.floor(i / BLOCK).cast("int")]
            + total(F.slice(pair["values"], (i - i % BLOCK + 1).cast("int"), (i % BLOCK + 1).cast("int"))),
        )

    def blocks(v):
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda b: total(F.slice(v, b * BLOCK + 1, BLOCK)))

    def before(sums):
        return F.transform(sums, lambda _, b: total(F.slice(sums, 1, b)))

    return let(values, lambda v: let(F.struct(v.alias("values"), let(blocks(v), before).alias("before")), within))


def places(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Spans (start, kind, end) of a pattern's matches in code points; ``keep`` is asked about a group of each."""
    regex = F.lit(pattern)
    none = F.array().cast(SPAN)

    def spans(found):
        gaps = F.split(text, pattern, -1)
        parts = F.transform(found, lambda m, i: F.length(m).cast("long"))

        def located(x):
            steps = F.transform(x["sizes"], lambda _, i: F.length(x["gaps"][i]) + F.when(i > 0, x["sizes"][i - 1]).otherwise(0))
            return F.zip_with(running_totals(steps), x["sizes"], lambda start, size: F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + size).alias("end")))

        every = let(F.struct(parts.alias("sizes"), gaps.alias("gaps")), located)
        if keep:
            kept = F.transform(F.regexp_extract_all(text, regex, F.lit(group)), keep)
            every = let(kept, lambda ok: F.filter(every, lambda _, i: ok[i]))
        return every.cast(SPAN)

    return let(F.regexp_extract_all(text, regex, F.lit(0)), lambda found: F.when(F.size(found) > 0, spans(found)).otherwise(none))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of letter pairs from ``samples(value, random)``: random strings against identifiers.

    Characters outside ALPHABET are left out.  The result has a number for each pair of its characters,
    so it is small whatever the samples are; unseen pairs are smoothed by one count each.
    """
    n = len(ALPHABET)
    clean = F.regexp_replace("value", "[^A-Za-z0-9+/_-]", "")
    pairs = samples.select("random", clean.alias("v")).where("length(v) > 1")
    pairs = pairs.select("random", "v", F.explode(F.sequence(F.lit(1), F.length("v") - 1)).alias("i"))
    pairs = pairs.select("random", F.expr("substring(v, i, 1)").alias("a"), F.expr("substring(v, i + 1, 1)").alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    cells = samples.sparkSession.range(n * n).selectExpr(f"id div {n} i", f"id % {n} j")
    letters = {name: F.substring(F.lit(ALPHABET), F.col(at).cast("int") + 1, F.lit(1)) for name, at in (("a", "i"), ("b", "j"))}
    grid = cells.withColumns(letters).join(counts, ["a", "b"], "left").fillna(0)
    rows = grid.groupBy("i").agg(F.sum("r").alias("rs"), F.sum("o").alias("os"))
    ratio = F.log((F.col("r") + 1) / (F.col("rs") + n)) - F.log((F.col("o") + 1) / (F.col("os") + n))
    return [x[0] for x in grid.join(rows, "i").orderBy("i", "j").select(ratio).collect()]


def randomness(value: Column, ratios: list[float]) -> Column:
    """How much likelier a string is as a random one than as an identifier, as a natural logarithm."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def step(total, i):
        a, b = (F.instr(F.lit(ALPHABET), F.substring(value, i + k, F.lit(1))) for k in (0, 1))
        return total + table[(a - 1) * len(ALPHABET) + b - 1]

    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), step)


def find_secrets(documents: DataFrame, ratios: list[float], least: float = 12.0) -> DataFrame:
    """``documents`` with ``base`` and ``added``, arrays of spans (start, kind, end) in code points, by start.

    ``base`` has each pattern's matches from left to right; an assigned value needs 6 characters, an access key
    20.  ``added`` has runs of 20 characters or more that overlap none of them and are random by ``least`` or
    more; kinds count through PATTERNS, and theirs is the next number.  Null and empty texts have no spans.
    """
    documents = documents.drop("base", "added", "found")
    text = F.coalesce("text", F.lit(""))
    found = [
        places(text, ASSIGN, 0, lambda v: F.length(v) >= 6, 2),
        places(text, PATTERNS["access"], 1, lambda v: F.length(v) >= 20),
        places(text, PATTERNS["hex"], 2),
    ]
    strings = places(text, CANDIDATE, len(PATTERNS), lambda v: randomness(v, ratios) >= least)

    def apart(both):
        return F.filter(both["new"], lambda c: ~F.exists(both["base"], lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))

    located = documents.withColumn("found", let(F.struct(F.array_sort(F.concat(*found)).alias("base"), strings.alias("new")), lambda x: F.struct(x["base"].alias("base"), apart(x).alias("added"))))
    return located.withColumns({"base": F.col("found.base"), "added": F.col("found.added")}).drop("found")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, (*PATTERNS, "random")))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def samples(documents: DataFrame, size: int = 5000) -> DataFrame:
    """Labelled samples (value, random) from about ``size`` documents, chosen by a hash of their ids.

    Identifiers are their words, digits and slashes included, and for each document a few of its words joined to a path and
    to a name, a number, a padded counter and a dated path, so that these are ordinary even where texts hold few.  Random strings are digests of the ids, in
    hexadecimal and base 64.
    """
    total = max(1, documents.count())
    chosen = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < size)
    digest = F.sha2(F.concat_ws(":", F.lit("sample"), "doc_id"), 256)
    random = F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("value")
    code = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62))
    day = F.date_format(F.date_from_unix_date((code % 20_000).cast("int")), "/yyyy/MM/dd/")
    numbers = F.array(code.cast("string"), F.concat(F.lit("_"), F.lpad((code % 100_000).cast("string"), 20, "0")), F.concat(day, code % 100_000))
    words = F.split(F.coalesce("text", F.lit("")), r"[^A-Za-z0-9+/_-]+")
    names = F.array(*(F.array_join(F.slice(words, 1, 20), sign) for sign in "/_-"))
    ordinary = F.explode(F.concat(words, names, numbers)).alias("value")
    return chosen.select(random, F.lit(True).alias("random")).union(chosen.select(ordinary, F.lit(False)))
