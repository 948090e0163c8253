"""Exact near-duplicate groups: Jaccard similarity of word shingles, filtered by prefixes and parities.

If two sets overlap enough, their prefixes share a token under any order of all tokens.  The
order is rarest first, so that passages which many documents quote stay out of the prefixes;
documents whose prefixes share a token are candidates.  Parities of the hashes, with more bits for
larger sets, then bound how much a pair differs, and only what they let pass is compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.linking import shared_keys, similar_groups
from wikipulse.llm.storage import may_hold, row_filter, saved, saved_alone
from wikipulse.llm.words import grams, mix, words

COMMON_TOKENS = 1 << 19
COMMON_AMONG = 1 << 21
COMMON_IN_PORTION = 4
MARKS = 8


def shingle_sets(column, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles as sorted 64-bit hashes; shorter texts count as one shingle."""
    for part in words(column, lower=True):
        edges = part.edges
        for a, b in zip(edges[:-1], edges[1:]):
            found = np.sort(grams(part.hash[a:b], min(size, max(b - a, 1))))
            yield found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found


def set_id(found: np.ndarray) -> int:
    """One 64-bit number for a set of hashes, the same in whatever order they come."""
    folded = np.bitwise_xor.reduce(mix(found), keepdims=True) + found.sum(keepdims=True)
    return int(mix(folded).view(np.int64)[0])


def parities(found: np.ndarray, bits: int = 64 * MARKS) -> np.ndarray:
    """``bits`` bits as bytes: each tells whether an odd number of the hashes falls on it.

    Bits that differ between two sets are at most as many as the hashes that only one of them has.
    """
    odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool))


def long_parities(found: np.ndarray) -> bytes:
    """Parities with at least two bits a hash; empty for a set so small that its marks have as many."""
    bits = 64 * MARKS
    while bits < 2 * len(found):
        bits *= 2
    return parities(found, bits).tobytes() if bits > 64 * MARKS else b""


def parities_allow(a: bytes, b: bytes, total: int, percent: int) -> bool:
    """Whether two sets of ``total`` hashes together can be similar, by their :func:`long_parities`.

    The longer parities are folded to the length of the shorter ones.
    """
    length = min(len(a), len(b))
    if not length:
        return True
    x, y = (np.bitwise_xor.reduce(np.frombuffer(v, np.uint8).reshape(-1, length)) for v in (a, b))
    return (100 + percent) * int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * total


def common_shingles(documents: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and document counts of widespread shingles, counted over all documents.

    Documents are counted in portions of about COMMON_AMONG shingles.  Shingles found in fewer than
    COMMON_IN_PORTION documents of a portion don't count there, and at most COMMON_TOKENS are kept,
    which bounds the broadcast.  They only order tokens: any order gives the same result, and a
    better one fewer candidates.
    """

    def often(sets):
        every = np.concatenate([np.zeros(0, np.uint64), *sets])
        sets.clear()
        every.sort()
        later = every[COMMON_IN_PORTION - 1 :]
        tokens = np.unique(later[later == every[: len(later)]])
        times = np.searchsorted(every, tokens, "right") - np.searchsorted(every, tokens)
        return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(times)], ["token", "n"])

    def count(batches):
        portion, held = [], 0
        for batch in batches:
            for found in shingle_sets(batch.column(0), size):
                portion.append(found)
                held += len(found)
                if held >= COMMON_AMONG:
                    yield often(portion)
                    held = 0
        yield often(portion)

    counts = documents.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).toArrow()
    tokens = top["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], top["n"].to_numpy()[order]


def signatures(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``documents`` without its text, plus row_id, n_shingles, set_id, and the rarest-first prefix.

    ``set_id`` is equal for equal shingle sets and null for an empty one.  ``stored`` tells how many
    tokens of ``prefix`` are enough for the smaller document of a pair.  A task gives the prefix of a set
    once; it is null in the set's other rows.  ``marks`` are the set's :func:`parities` as MARKS integers,
    ``parity`` its :func:`long_parities`.
    """
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, size))

    def sign(batches):
        tokens, counts = common.value
        seen: set[int] = set()
        for batch in batches:
            n, ids, stored, prefixes, marks, parity = [], [], [], [], [], []
            for found in shingle_sets(batch.column(batch.num_columns - 1), size):
                k = len(found)
                n.append(k)
                marks.append(parities(found).view(np.int64))
                ids.append(set_id(found) if k else None)
                stored.append(k - -(-2 * percent * k // (100 + percent)) + 1 if k else 0)
                if not k or ids[-1] in seen:
                    prefixes.append(None)
                    parity.append(None)
                    continue
                seen.add(ids[-1])
                rank = np.zeros(k, np.int64)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, found), len(tokens) - 1)
                    rank = np.where(tokens[at] == found, counts[at], 0)
                order = np.argsort(rank, kind="stable")[: k - -(-percent * k // 100) + 1]
                prefixes.append(found[order].view(np.int64))
                parity.append(long_parities(found))
            given = [x for x in prefixes if x is not None]
            ends = np.cumsum([0, *(0 if x is None else len(x) for x in prefixes)]).astype(np.int32)
            missing = pa.array([x is None for x in prefixes], pa.bool_())
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *given])), mask=missing)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(stored, pa.int32()), lists, pa.array(marks, pa.list_(pa.int64())), pa.array(parity, pa.binary())],
                [*batch.schema.names[:-1], "n_shingles", "set_id", "stored", "prefix", "marks", "parity"],
            )

    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), "text")
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(sign, f"doc_id {kind}, row_id long, n_shingles long, set_id long, stored int, prefix array<long>, marks array<long>, parity binary")


def repeated_tokens(sets: DataFrame) -> DataFrame:
    """(key, id, size, stored, at) of the prefix tokens that come more than once in all of ``sets``, and of few others.

    Most tokens come once.  They are counted by themselves and left out before wider rows are shuffled.
    """
    times = sets.select(F.explode("prefix").alias("key")).groupBy("key").count()
    bitmap = sets.sparkSession.sparkContext.broadcast(row_filter(times.where("count > 1").select("key")))

    def pick(batches):
        for batch in batches:
            ids, sizes, stored = (batch.column(k).to_numpy() for k in range(3))
            keys, lengths = batch.column(3).flatten().to_numpy(), batch.column(3).value_lengths().to_numpy()
            row = np.repeat(np.arange(len(ids)), lengths)
            at = np.arange(len(keys)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            keep = may_hold(bitmap.value, keys)
            keys, row, at = keys[keep], row[keep], at[keep]
            columns = [keys, ids[row], sizes[row], at < stored[row], at.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "id", "size", "stored", "at"])

    rows = sets.where("prefix is not null").select("set_id", "n_shingles", "stored", "prefix")
    return rows.mapInArrow(pick, "key long, id long, size long, stored boolean, at int")


def meet(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted arrays of distinct values share."""
    both = np.sort(np.concatenate([a, b]))
    return int(np.count_nonzero(both[1:] == both[:-1]))


def sets_enough(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets have at least ``percent`` % of their union in common.

    Prefixes under descending order, and under the order that starts at the middle of the hash
    range, are slices of the sorted sets; both must meet before the sets are compared.
    """
    p, q = (len(x) - -(-percent * len(x) // 100) + 1 for x in (a, b))
    if not meet(a[-p:], b[-q:]):
        return False
    half = np.uint64(1 << 63)
    turned = [np.sort(np.roll(x, -int(np.searchsorted(x, half)))[:k]) for x, k in ((a, p), (b, q))]
    if not meet(*turned):
        return False
    shared = meet(a, b)
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of ``pairs(a, b, r, q)`` whose rows r and q of ``sets(row_id, tokens)`` are similar."""

    def keep(batches):
        for batch in batches:
            x, y = batch.column(2), batch.column(3)
            passed = [sets_enough(*(np.frombuffer(v[k].as_buffer(), np.uint64) for v in (x, y)), percent) for k in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    full = pairs.join(sets.selectExpr("row_id q", "tokens y"), "q").join(sets.selectExpr("row_id r", "tokens x"), "r")
    return full.select("a", "b", "x", "y").mapInArrow(keep, "a long, b long").distinct()


def wanted_sets(texts: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """(row_id, tokens) of the rows of ``texts(row_id, text)`` that ``pairs`` name, each once a task, and of few others."""
    bitmap = texts.sparkSession.sparkContext.broadcast(row_filter(pairs.select("r").union(pairs.select("q"))))

    def pick(batches):
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            keep = may_hold(bitmap.value, ids)
            for k in np.flatnonzero(keep):
                keep[k] = ids[k] not in seen
                seen.add(ids[k])
            batch = batch.filter(pa.array(keep))
            tokens = pa.array([x.tobytes() for x in shingle_sets(batch.column(1), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["row_id", "tokens"])

    return texts.mapInArrow(pick, "row_id long, tokens binary")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id it reaches by links.

    Words are runs of anything but ASCII white space, compared with A-Z in lower case.  Two documents
    link when ``percent`` % of their distinct ``size``-word shingles are shared; a text with fewer
    words is one shingle, and one without words (or null) links with nothing.  The result is exact.
    Documents with equal sets are compared once.  Repeated rows return as often as they came, rows
    with equal doc_id are separate documents, and a null doc_id links like any other but never
    names a group: component_id is null only where no linked document has an id.
    """
    return saved_alone(lambda: grouped(documents, size, percent), documents.sparkSession, "near-duplicates")


def grouped(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of :func:`near_duplicates`, read from tables saved on the way."""
    signed = saved(signatures(documents, size, percent), "signatures")
    sets = signed.where("set_id is not null")
    buckets = saved(repeated_tokens(sets), "repeated-tokens")
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row_id"), "text")

    whole_rows = sets.where("prefix is not null")
    first = F.min_by(F.struct("row_id", "n_shingles", "marks", "parity"), "row_id").alias("first")
    first_rows = saved(whole_rows.groupBy("set_id").agg(first).select("set_id", "first.*"), "sets")
    apart = " + ".join(f"bit_count(x[{k}] ^ y[{k}])" for k in range(MARKS))
    alike = f"{100 + percent} * ({apart}) <= {100 - percent} * (s + t)"

    def allow(batches):
        for batch in batches:
            totals, x, y = (batch.column(k).to_pylist() for k in (4, 5, 6))
            passed = [parities_allow(u, v, total, percent) for total, u, v in zip(totals, x, y)]
            yield batch.select(["a", "b", "r", "q"]).filter(pa.array(passed, pa.bool_()))

    def linked(pairs: DataFrame) -> DataFrame:
        named = pairs.join(first_rows.selectExpr("set_id a", "row_id r", "n_shingles s", "marks x", "parity u"), "a")
        named = named.join(first_rows.selectExpr("set_id b", "row_id q", "n_shingles t", "marks y", "parity v"), "b").where(alike)
        near = named.selectExpr("a", "b", "r", "q", "s + t total", "u", "v").mapInArrow(allow, "a long, b long, r long, q long")
        near = saved(near, "near-pairs")
        return compared(near, wanted_sets(texts, near, size), percent)

    close = f"100 * s >= {percent} * t and {100 + percent} * least(s - i, t - j) >= {percent} * (s + t)"
    marks = first_rows.selectExpr("set_id id", "marks")
    groups = similar_groups(saved(shared_keys(buckets), "shared-keys"), linked, f"{close} and {alike}", marks, rounds=1)
    placed = sets.select("doc_id", "set_id").join(groups, F.col("set_id") == F.col("id"), "left")
    placed = placed.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    named = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = placed.select("set_id", "component").distinct().join(named, "component").select("set_id", "component_id")
    return signed.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
