"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of its own, of five letters in a row, fitted on the executors.  A gram is one integer of
12 bits a letter, so its context and its shorter ends are shifts and masks.  A model is a few sorted arrays of
grams with their log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

ORDER = 5
BITS = 12
SPACE = 32
FLUSH_GRAMS = 1 << 21
BATCH_GRAMS = 1 << 17
CHANCE = 2.0
UNKNOWN = "und"
ADDED = ("lang_pred", "score", "cross_entropy", "accepted")

_letters: list[np.ndarray] = []


def letter_codes(text: str) -> np.ndarray:
    """Letters of a text in lower case as 12-bit codes, each run of anything else as one space.

    Letters up to U+0FFF keep their code points; later ones are folded into the same range.
    Starts and ends with a space; empty if the text has no letter.
    """
    if not _letters:
        table = np.array([chr(i).isalpha() for i in range(0x110000)])
        points = np.arange(0x110000, dtype=np.int64)
        _letters.append(np.where(table, np.where(points < 1 << BITS, points, 128 + points * 2654435761 % 3967), SPACE).astype(np.uint16))
    codes = _letters[0][np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    gap = codes == SPACE
    codes = codes[np.r_[True, ~(gap[1:] & gap[:-1])]]
    return codes if len(codes) > 1 else codes[:0]


def text_grams(text: str) -> np.ndarray:
    """All runs of five codes; the start is padded with spaces, so each letter ends one run."""
    codes = letter_codes(text).astype(np.int64)
    if not len(codes):
        return codes
    codes = np.concatenate([np.full(ORDER - 2, SPACE), codes])
    n = len(codes) - ORDER + 1
    out = np.zeros(n, np.int64)
    for k in range(ORDER):
        out = out << BITS | codes[k : k + n]
    return out


def tally(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams with the sums of their counts."""
    every, times = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(every)
    every = every[order]
    starts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    return every[starts], np.add.reduceat(times[order], starts)


def count_grams(batches):
    """(lang, gram, n) over a task's texts, summed up before they leave it."""
    found: dict[str, list] = {}

    def table(lang):
        grams, counts = tally(*zip(*found.pop(lang)))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    for batch in batches:
        new: dict[str, list] = {}
        size: dict[str, int] = {}
        for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
            new.setdefault(lang, []).append(text_grams(text))
            size[lang] = size.get(lang, 0) + len(new[lang][-1])
            if size[lang] > FLUSH_GRAMS:
                merge(found, lang, new.pop(lang))
                size[lang] = 0
        for lang, texts in new.items():
            merge(found, lang, texts)
        for lang in [x for x in found if len(found[x][0][0]) > FLUSH_GRAMS]:
            yield table(lang)
    for lang in list(found):
        yield table(lang)


def merge(found: dict, lang: str, texts: list[np.ndarray]) -> None:
    every = np.sort(np.concatenate(texts))
    if not len(every):
        return
    starts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    grams, counts = every[starts], np.diff(np.r_[starts, len(every)])
    if lang in found:
        (old,) = found[lang]
        grams, counts = tally([old[0], grams], [old[1], counts])
    found[lang] = [(grams, counts)]


@dataclass
class LanguageModel:
    """``grams[k]`` and ``scores[k]`` for runs of k + 1 letters; ``contexts[k]`` and ``backoff[k]`` to go shorter."""

    grams: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log-probability of each gram's last letter after the others."""
        if order == 0:
            return np.full(len(grams), -BITS * np.log(2), np.float32)
        keys = self.grams[order - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = self.scores[order - 1][at]
        missing = np.flatnonzero(keys[at] != grams)
        if len(missing):
            rest = grams[missing]
            contexts = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(contexts, rest >> BITS), len(contexts) - 1)
            known = np.where(contexts[at] == rest >> BITS, self.backoff[order - 1][at], np.float32(0))
            out[missing] = self.log_probabilities(rest & ((1 << BITS * (order - 1)) - 1), order - 1) + known
        return out


def kneser_ney(grams: np.ndarray, n: np.ndarray) -> LanguageModel:
    """A model from a language's sorted five-letter grams and their counts.

    Shorter grams count how many different letters they follow.
    """
    levels = [(grams, n)]
    for order in range(ORDER - 1, 0, -1):
        shorter = levels[0][0] & ((1 << BITS * order) - 1)
        levels.insert(0, tally([shorter], [np.ones(len(shorter), np.int64)]))
    model = LanguageModel([], [], [], [])
    for order, (own, n) in enumerate(levels, 1):
        once, twice = np.count_nonzero(n == 1), np.count_nonzero(n == 2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, place = np.unique(own >> BITS, return_inverse=True)
        total = np.bincount(place, n)
        backoff = np.log(discount * np.bincount(place) / total)
        lower = model.log_probabilities(own & ((1 << BITS * (order - 1)) - 1), order - 1)
        model.scores.append(np.log((n - discount) / total[place] + np.exp(lower + backoff[place])).astype(np.float32))
        model.grams.append(own)
        model.contexts.append(contexts)
        model.backoff.append(backoff.astype(np.float32))
    return model


def fit(table: pa.Table) -> pa.Table:
    """The model of one language's rows (lang, gram, n), a row for each order."""
    ordered = table.sort_by("gram")
    model = kneser_ney(ordered["gram"].to_numpy(), ordered["n"].to_numpy())
    return pa.table({
        "lang": [table["lang"][0].as_py()] * ORDER, "level": pa.array(range(ORDER), pa.int32()),
        "grams": pa.array(model.grams, pa.list_(pa.int64())), "scores": pa.array(model.scores, pa.list_(pa.float32())),
        "contexts": pa.array(model.contexts, pa.list_(pa.int64())), "backoff": pa.array(model.backoff, pa.list_(pa.float32())),
    })


@dataclass
class LanguageModels:
    """Every language's model, and the cross-entropy up to which a text counts as written in it."""

    languages: list[str]
    models: list[LanguageModel]
    limits: dict[str, float]
    chance: float = CHANCE

    def classify(self, texts: list[str | None]) -> Iterator[tuple[str, float, float | None, bool]]:
        """Language, confidence, cross-entropy and whether it is within the limit, for each text."""
        waiting: list = []
        size = 0
        for text in texts:
            every = np.sort(text_grams(text or ""))
            starts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]][: len(every)])
            waiting.append((every[starts], np.diff(np.r_[starts, len(every)]), len(every)))
            size += len(starts)
            if size > BATCH_GRAMS:
                yield from self._best(waiting)
                waiting, size = [], 0
        yield from self._best(waiting)

    def _best(self, texts: list[tuple[np.ndarray, np.ndarray, int]]) -> Iterator[tuple[str, float, float | None, bool]]:
        given = [x for x in texts if x[2]] if self.models else []
        if given:
            grams, times = (np.concatenate([x[k] for x in given]) for k in (0, 1))
            starts = np.cumsum([0, *(len(x[0]) for x in given[:-1])])
            totals = iter(np.stack([np.add.reduceat(m.log_probabilities(grams) * times, starts) for m in self.models], 1))
        for _, _, letters in texts:
            if not letters or not given:
                yield UNKNOWN, 0.0, None, False
                continue
            total = next(totals)
            best = int(np.argmax(total))
            bits = -total[best] / letters / np.log(2) - self.chance / np.sqrt(letters)
            accepted = bits <= self.limits.get(self.languages[best], np.inf)
            yield self.languages[best], float(1 / np.exp(total - total[best]).sum()), float(bits), bool(accepted)


def train(texts: DataFrame, least_accepted: float = 0.99, allowance: float = 1.1) -> LanguageModels:
    """Models and limits from all rows of ``texts(text, lang)``; rows with a null in either are left out.

    A tenth of the texts, by a hash of the text, is kept out of the models and sets the limits: ``allowance`` times the
    cross-entropy that ``least_accepted`` of a language's kept-out texts stay within, with nothing taken off for chance:
    else short ones would set limits that longer texts don't meet.  A language without such texts gets
    the highest limit of the others, and without any the limit is infinite.  Every gram of the other texts is kept.  Models
    are fitted on executors, a language at a time, and the driver passes on each language's own grams, nothing more.
    """
    rows = texts.select("text", F.col("lang").cast("string").alias("lang")).dropna()
    kept_out = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    counts = rows.where(~kept_out).mapInArrow(count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    kinds = "lang string, level int, grams array<long>, scores array<float>, contexts array<long>, backoff array<float>"
    table = counts.groupBy("lang").applyInArrow(fit, kinds).toArrow().sort_by([("lang", "ascending"), ("level", "ascending")])
    arrays = [[x.values.to_numpy() for x in table[name]] for name in ("grams", "scores", "contexts", "backoff")]
    models = [LanguageModel(*(x[i : i + ORDER] for x in arrays)) for i in range(0, len(table), ORDER)]
    found = LanguageModels(table["lang"].to_pylist()[::ORDER], models, {}, chance=0.0)
    if models:
        known = identify(rows.where(kept_out), found).where("lang_pred = lang").groupBy("lang")
        limits = {r[0]: allowance * r[1] for r in known.agg(F.percentile_approx("cross_entropy", least_accepted, 10_000)).collect()}
        highest = max(limits.values(), default=float("inf"))
        found.limits = {x: limits.get(x, highest) for x in found.languages}
    found.chance = CHANCE
    return found


def identify(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``documents`` with lang_pred, score (0 to 1), cross_entropy and accepted for every whole text.

    lang_pred is the language whose model needs the fewest bits a letter.  It is ``und``, with score 0 and
    not accepted, for a null text or one without a letter.  ``accepted`` is false as well where even the best
    model needs more bits than its calibrated limit; ``cross_entropy`` is in bits a letter, less what chance may add to a
    short text.  Other columns, nulls and repeated rows stay as they are; columns that already have one of the new names
    are replaced.
    """
    documents = documents.drop(*ADDED)
    shared = documents.sparkSession.sparkContext.broadcast(models)
    at = documents.columns.index("text")

    def classify(batches):
        for batch in batches:
            columns = list(zip(*shared.value.classify(batch.column(at).to_pylist()))) or [[]] * 4
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns, kinds)], [*batch.schema.names, *ADDED])

    added = [StructField(name, kind) for name, kind in zip(ADDED, (StringType(), DoubleType(), DoubleType(), BooleanType()))]
    return documents.mapInArrow(classify, StructType([*documents.schema, *added]))

def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third of all documents that training never reads."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
