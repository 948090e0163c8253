"""Removing lines that repeat an earlier line of the corpus, exactly or within a few edits.

Short lines repeat an earlier one only if they equal it.  Each longer line is cut into one segment more than edits are
allowed, so a line within that distance holds at least one segment of it unchanged, near its old place.  Segments are
looked up by length, number and hash.  Lines that meet, and that have about the same pairs of letters an odd number of
times, are verified with bit-parallel edit distances inside the band that few edits can reach.  Linked lines form groups;
in each, lines are then compared in their order with those that stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wikipulse.llm.linking import shared_keys, similar_groups
from wikipulse.llm.storage import may_hold, row_filter, saved, saved_alone
from wikipulse.llm.words import MULTIPLIER, blocks, mix, powers, utf8

NEWLINE = np.arange(256) == 10
BLANKS = " \t\v\f\r"
FIRST_LINES = 1000
BLOCK_LINES = 4096
BATCH_ROWS = 1000
MARKS = 16


def windows(edits: int) -> list[tuple[int, int, int]]:
    """(extra length, segment, shift) of all substrings to look up; the segments themselves come first.

    A line ``extra`` characters longer can hold segment i only so far from its place that the edits before it
    and behind it both suffice.
    """
    found = []
    for extra in range(edits + 1):
        for i in range(edits + 1):
            low, high = max(-i, extra - (edits - i)), min(i, extra + edits - i)
            found += [(extra, i, shift) for shift in range(low, high + 1)]
    return sorted(found, key=lambda x: (x[0] > 0 or x[2] != 0, x))


def portions(batches) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time: what is made of a text's lines takes more room than the text."""
    for batch in batches:
        for i in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(i, BATCH_ROWS)


def lines(column) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, start, end, sums, codes) of the lines that hold more than white space, block by block of whole lines."""
    data, bounds = utf8(column)
    for a, b in blocks(data, int(bounds[0]), int(bounds[-1]), bounds, NEWLINE):
        block = data[a:b]
        codes = np.frombuffer(block.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        borders = np.unique(bounds[np.searchsorted(bounds, a, "right") : np.searchsorted(bounds, b)]) - a
        point = np.cumsum((block & 0xC0) != 0x80)
        newlines = np.flatnonzero(codes == 10)
        cuts = np.concatenate([point[borders - 1], newlines + 1]) if len(borders) else newlines + 1
        start = np.unique(np.r_[0, cuts])
        start = start[start < len(codes)]
        end = np.r_[start[1:], len(codes)]
        end = end - (codes[end - 1] == 10)
        offsets = np.flatnonzero((block & 0xC0) != 0x80)[start] + a
        row = np.searchsorted(bounds, offsets, "right") - 1
        up, _ = powers(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * MULTIPLIER * up[:-1], out=sums[1:])
        filled = np.r_[0, np.cumsum(~np.isin(codes, [10, *map(ord, BLANKS)]))]
        worded = filled[end] > filled[start]
        yield row[worded], start[worded], end[worded], sums, codes


def span_codes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = powers(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def within(a: str, b: str, limit: int) -> bool:
    """Whether at most ``limit`` insertions, deletions and replacements turn one text into the other.

    Bit i of the band stands for row j - limit + i of column j of the distance table.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return False
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    mask, top = (1 << 2 * limit + 1) - 1, 2 * limit
    up, down, distance = mask & ~((1 << limit) - 1), 0, limit
    for j, char in enumerate(b, 1):
        match = places.get(char, 0)
        match = (match >> j - limit - 1 if j > limit else match << limit + 1 - j) & mask | down
        same = (((match & up) + up) ^ up | match) & mask
        less, more = up & same, (down | ~(up | same)) & mask
        if j + limit <= len(a):
            distance += 1 - (same >> top & 1)
            if distance > 3 * limit:
                return False
        else:
            row = len(a) - j + limit
            distance += (more >> row & 1) - (less >> row & 1)
        same >>= 1
        up, down = (less | ~(same | more)) & mask, same & more
    return distance <= limit


def close_to_any(line: str, others: list[str], edits: int) -> bool:
    """Whether a line is within ``edits`` edits of one of the others; such a one holds a segment of it unchanged."""
    n = edits + 1
    parts = [line[len(line) * i // n : len(line) * (i + 1) // n] for i in range(n)]
    return any(abs(len(x) - len(line)) <= edits and any(p in x for p in parts) and within(line, x, edits) for x in others)


def odd_pairs(texts: list[str]) -> np.ndarray:
    """For each line 64 * MARKS bits, each for some pairs of neighbouring letters: set if these occur an odd number of times.

    An edit removes two pairs at most and adds two, so it changes four bits at most.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    row = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    pair = (codes[:-1] * np.uint64(0x110000) + codes[1:]) * MULTIPLIER >> np.uint64(32)
    inside = row[1:] == row[:-1]
    size = 64 * MARKS
    at = row[:-1][inside] * size + (pair[inside] % np.uint64(size)).astype(np.int64)
    odd = np.bincount(at, minlength=len(texts) * size).reshape(-1, size) & 1
    return np.packbits(odd.astype(bool), axis=1).view(np.int64)


def marks(batches):
    """(id, marks) of lines, for telling most lines that aren't close apart before their texts are compared."""
    for batch in portions(batches):
        bits = odd_pairs(batch.column(1).to_pylist())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * MARKS, pa.int32()), pa.array(bits.reshape(-1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "marks"])


def repeated_keys(signed: DataFrame, looked_up: int, stored: int) -> DataFrame:
    """(key, id, size, stored, at) of the keys that come more than once in all of ``signed(ids, sizes, keys)``, and of few others.

    A line has ``looked_up`` keys, the first ``stored`` of them those of its segments.  Most keys come once.  They are
    counted by themselves and left out before wider rows are shuffled and sorted.
    """
    times = signed.select(F.explode("keys").alias("key")).groupBy("key").count()
    bitmap = signed.sparkSession.sparkContext.broadcast(row_filter(times.where("count > 1").select("key")))

    def pick(batches):
        for batch in portions(batches):
            ids, sizes, keys = (batch.column(k).flatten().to_numpy() for k in range(3))
            at = np.flatnonzero(may_hold(bitmap.value, keys))
            line = at // looked_up
            columns = [keys[at], ids[line], sizes[line], at % looked_up < stored, np.zeros(len(at), np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "id", "size", "stored", "at"])

    return signed.select("ids", "sizes", "keys").mapInArrow(pick, "key long, id long, size int, stored boolean, at int")


def near_earlier(members: DataFrame, edits: int) -> DataFrame:
    """Ids of the lines within ``edits`` edits of an earlier line of their group that stays itself.

    ``members(component, id, at, line)`` are distinct lines with their first places.  In each round the first
    FIRST_LINES undecided lines of every group are decided in their order; then the group's other lines, in blocks,
    are compared with those of them that stay.
    """

    def decide(batches):
        for batch in batches:
            rows = []
            for component, first in zip(*(c.to_pylist() for c in batch.columns)):
                kept: list[str] = []
                for x in first:
                    stays = not close_to_any(x["line"], kept, edits)
                    if stays:
                        kept.append(x["line"])
                    rows.append((component, x["id"], x["line"], stays))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.bool_()))], ["component", "id", "line", "stays"])

    def compare(left, right):
        kept = right["line"].to_pylist()
        return left.select(["id"]).filter(pa.array([close_to_any(x, kept, edits) for x in left["line"].to_pylist()], pa.bool_()))

    gone = []
    while True:
        turn = F.row_number().over(Window.partitionBy("component").orderBy("at"))
        first = members.withColumn("turn", turn).where(F.col("turn") <= FIRST_LINES).groupBy("component")
        first = first.agg(F.array_sort(F.collect_list(F.struct("turn", "id", "line"))).alias("first"))
        decided = saved(first.mapInArrow(decide, "component long, id long, line string, stays boolean"), "decided-lines")
        gone.append(decided.where("not stays").select("id"))
        rest = saved(members.join(decided.select("id"), "id", "left_anti").select(members.columns), "undecided-lines")
        if rest.isEmpty():
            return reduce(DataFrame.union, gone)
        sizes = rest.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks"))
        left = rest.join(sizes, "component").select("component", F.pmod("id", "blocks").cast("int").alias("block"), "id", "line")
        right = decided.where("stays").join(sizes, "component").select("component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "line")
        keys = ["component", "block"]
        gone.append(saved(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "id long"), "near-lines"))
        members = saved(rest.join(gone[-1], "id", "left_anti").select(members.columns), "undecided-lines")


def repeated_lines(documents: DataFrame, edits: int = 2, least: int = 40) -> DataFrame:
    """(row_id, removed, own) of every document: how the lines that repeat earlier ones are to be found again.

    A line goes if it equals an earlier one or, from ``least`` code points on, if it is within ``edits`` edits of an
    earlier one that stays.  Lines are ordered by doc_id, nulls first, and their place in the text; those of nothing
    but white space take no part.  ``removed`` has the numbers of the lines that go among a text's other lines; ``own``
    counts those that stay.  Repeated rows (equal doc_id and text) count as one document.
    """
    looked_up = windows(edits)
    stored = edits + 1

    def keys(batches):
        for batch in portions(batches):
            every, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            rows, ids, sizes = ([np.zeros(0, np.int64)] for _ in range(3))
            found = [np.zeros((0, len(looked_up)), np.int64)]
            for row, start, end, sums, _ in lines(batch.column(1)):
                every.append(row)
                codes.append(span_codes(sums, start, end).view(np.int64))
                long = end - start >= least
                row, start, end = row[long], start[long], end[long]
                size = end - start
                columns = []
                for extra, i, shift in looked_up:
                    short = size - extra
                    a, b = start + short * i // stored + shift, start + short * (i + 1) // stored + shift
                    columns.append(mix(span_codes(sums, a, b) ^ mix((short * 64 + i).astype(np.uint64))).view(np.int64))
                rows.append(row)
                ids.append(codes[-1][long])
                sizes.append(size)
                found.append(np.stack(columns, 1))
            every, codes, row, code, size, found = map(np.concatenate, (every, codes, rows, ids, sizes, found))
            borders, edges = (np.searchsorted(x, np.arange(batch.num_rows + 1)) for x in (every, row))
            lists = [pa.ListArray.from_arrays(pa.array(e.astype(np.int32)), pa.array(v)) for e, v in ((borders, codes), (edges, code), (edges, size.astype(np.int32)), (edges * len(looked_up), found.reshape(-1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists, batch.column(2)], ["row_id", "lines", "ids", "sizes", "keys", "doc_id"])

    def texts(ids: DataFrame) -> DataFrame:
        """(id, line) of the lines with these ids, each once a task, and of few others."""
        bitmap = documents.sparkSession.sparkContext.broadcast(row_filter(ids))

        def pick(batches):
            seen: set[int] = set()
            for batch in batches:
                ids, found = [], []
                for _, start, end, sums, codes in lines(batch.column(0)):
                    long = end - start >= least
                    start, end = start[long], end[long]
                    own = span_codes(sums, start, end).view(np.int64)
                    for k in np.flatnonzero(may_hold(bitmap.value, own)):
                        if own[k] not in seen:
                            seen.add(own[k])
                            ids.append(own[k])
                            found.append(codes[start[k] : end[k]].tobytes().decode("utf-32-le"))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["id", "line"])

        return documents.select("text").mapInArrow(pick, "id long, line string")

    def close(batches):
        for batch in batches:
            x, y = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            yield batch.select(["a", "b"]).filter(pa.array([within(p, q, edits) for p, q in zip(x, y)], pa.bool_()))

    def linked(pairs: DataFrame) -> DataFrame:
        full = pairs.join(found.selectExpr("id b", "line y"), "b").join(found.selectExpr("id a", "line x"), "a")
        return full.select("a", "b", "x", "y").mapInArrow(close, "a long, b long").distinct()

    rows = documents.select(F.xxhash64("doc_id", "text").alias("row_id"), "text", "doc_id")
    kind = dict(rows.dtypes)["doc_id"]
    signed = saved(rows.mapInArrow(keys, f"row_id long, lines array<long>, ids array<long>, sizes array<int>, keys array<long>, doc_id {kind}"), "line-keys")
    buckets = saved(repeated_keys(signed, len(looked_up), stored), "repeated-keys")
    shared = saved(shared_keys(buckets), "shared-keys")
    found = saved(texts(shared.select("id")).dropDuplicates(["id"]), "lines")
    changed = " + ".join(f"bit_count(x[{k}] ^ y[{k}])" for k in range(MARKS))
    marked = found.mapInArrow(marks, "id long, marks array<long>")
    groups = saved(similar_groups(shared, linked, f"t - s <= {edits} and {changed} <= {4 * edits}", marked), "line-groups")

    every = signed.select("row_id", "doc_id", F.posexplode("lines").alias("line", "id")).select("id", F.struct("doc_id", "row_id", "line").alias("at"))
    ends = saved(every.groupBy("id").agg(F.min("at").alias("first"), F.max("at").alias("last")).join(groups, "id", "left").where("first <> last or component is not null"), "line-ends")
    members = ends.where("component is not null").join(found, "id")
    near = near_earlier(saved(members.select("component", "id", F.col("first").alias("at"), "line"), "group-lines"), edits)
    ends = ends.join(near.withColumn("near", F.lit(True)), "id", "left").select("id", "first", F.coalesce("near", F.lit(False)).alias("near"))
    removed = every.join(ends, "id").where("near or at <> first").groupBy("at.row_id").agg(F.collect_set("at.line").alias("removed"))
    count = signed.select("row_id", F.size("lines").alias("n")).distinct()
    return count.join(removed, "row_id", "left").select("row_id", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"), F.expr("n - greatest(size(removed), 0)").alias("own"))


def without_repeats(text: str | None, removed: list[int]) -> str | None:
    """A text without the lines of the given numbers, which count those that hold more than white space."""
    if not removed:
        return text
    gone, kept, number = set(removed), [], 0
    for line in text.split("\n"):
        worded = bool(line.strip(BLANKS))
        if not worded or number not in gone:
            kept.append(line)
        number += worded
    return "\n".join(kept)


def deduplicate_lines(documents: DataFrame, edits: int = 2, least: int = 40) -> DataFrame:
    """``documents`` without lines that repeat earlier ones, and n_removed, the number of lines taken out of each.

    See :func:`repeated_lines` for which lines go.  A document that loses lines and is left with nothing but white
    space goes as a whole; one that never held more stays as it is, also if it is empty or null.
    """
    documents = documents.drop("n_removed")
    found = saved_alone(lambda: repeated_lines(documents, edits, least), documents.sparkSession, "repeated-lines")
    found = found.select(F.col("row_id").alias("_row"), F.col("removed").alias("_removed"), F.col("own").alias("_own"))
    joined = documents.join(found, F.xxhash64("doc_id", "text") == F.col("_row")).where("_own > 0 or size(_removed) = 0")
    names, at = documents.columns, documents.columns.index("text")

    def clean(batches):
        for batch in batches:
            columns, removed = list(batch.columns), batch.column(len(names)).to_pylist()
            columns[at] = pa.array([without_repeats(x, r) for x, r in zip(columns[at].to_pylist(), removed)], pa.string())
            yield pa.RecordBatch.from_arrays([*columns[:-1], pa.array(list(map(len, removed)), pa.int32())], [*names, "n_removed"])

    schema = StructType([*documents.schema, StructField("n_removed", IntegerType())])
    return joined.select(*(documents[c] for c in names), "_removed").mapInArrow(clean, schema)
