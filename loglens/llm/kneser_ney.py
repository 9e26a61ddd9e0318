"""An interpolated modified Kneser-Ney model of word pairs, triples or longer runs of words.

Counting runs in Spark: every task counts its own texts, and only sums of equal
keys meet in a shard. The model is a table of words and one for each length of
run, all sorted arrays in shared storage (see ``sorted_tables``), which the
scoring tasks map into memory; it never passes through one process as a whole.
A run is named by the place of all but its last word in the table of shorter
runs, and by its last word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import sorted_tables as tables
from loglens.llm.words import find_words, slices
from loglens.session import brief_shuffles, work_path

# Every text ends in END; START is the context of its first word.
END, START = np.uint64(1), np.uint64(2)
# A task hands on its counts whenever it holds this many distinct keys.
HELD_KEYS = 2_000_000

_META = "shard int, size bigint, names array<string>, counts array<bigint>"


class Model(NamedTuple):
    """``grams``: tables of words, pairs and so on, with counts; ``discounts``: those of the longest runs first.

    All but the last table also have the share that a context leaves to shorter
    ones, the number of different words before the run (its count, if it begins
    a text), and, but for the last contexts, the sum of these over the runs that
    continue it.
    """

    grams: tuple[tables.Table, ...]
    discounts: np.ndarray
    n_tokens: int
    n_words: int
    unseen: float

    @property
    def words(self) -> tables.Table:
        return self.grams[0]

    @property
    def pairs(self) -> tables.Table:
        return self.grams[1]


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of each slice: the first text's index, where each text's tokens begin, and all token hashes.

    Each text reads START, its words, END.
    """
    for first, offsets, data in slices(texts):
        words = find_words(offsets, data)
        n = len(offsets) - 1
        begin = np.searchsorted(words.text, np.arange(n + 1)) + 2 * np.arange(n + 1)
        tokens = np.empty(begin[-1], np.uint64)
        tokens[np.arange(len(words.hash)) + 2 * words.text + 1] = words.hash
        tokens[begin[:-1]], tokens[begin[1:] - 1] = START, END
        yield first, begin, tokens


def _found(table: tables.Table, keys: np.ndarray, *columns: int) -> list[np.ndarray]:
    """Each key's place in the table, or -1, and its values."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    return [x[inverse] for x in tables.find(table, distinct, columns)]


class _Keys:
    """Keys of runs from (place of the context, last word), and back.

    They take only as many of the highest bits as there are combinations, and
    spread evenly, so that sorted keys lie close together and no shard is large.
    """

    _FACTOR = 0x9E3779B97F4A7C15

    def __init__(self, contexts: tables.Table, words: tables.Table):
        bits = max(2, (contexts.size * words.size).bit_length())
        if bits > 64:
            raise OverflowError("too many different runs of words for 64-bit keys")
        self.n_words, self.free, self.half = np.uint64(words.size), np.uint64(64 - bits), np.uint64((bits + 1) // 2)
        self.mask = np.uint64((1 << bits) - 1)

    def of(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        x = context.astype(np.uint64) * self.n_words + word.astype(np.uint64)
        for _ in range(2):
            x = (x * np.uint64(self._FACTOR)) & self.mask
            x ^= x >> self.half
        return ((x * np.uint64(self._FACTOR)) & self.mask) << self.free

    def parts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        back = np.uint64(pow(self._FACTOR, -1, 1 << 64))
        x = ((keys >> self.free) * back) & self.mask
        for _ in range(2):
            x ^= x >> self.half
            x = (x * back) & self.mask
        return x // self.n_words, x % self.n_words


def _continued(grams: Sequence[tables.Table], context: np.ndarray, ids: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a token continues a known context of the last of ``grams``, which ends before it; the keys of these runs."""
    at = np.flatnonzero((context[:-1] >= 0) & (ids[1:] >= 0) & (tokens[1:] != START)) + 1
    return at, _Keys(grams[-1], grams[0]).of(context[at - 1], ids[at])


def _run_keys(grams: Sequence[tables.Table]) -> Callable[[np.ndarray], np.ndarray]:
    """Keys of all runs that are one word longer than those of the last of ``grams``."""

    def keys_of(tokens: np.ndarray) -> np.ndarray:
        ids = place = _found(grams[0], tokens)[0]
        for n in range(1, len(grams)):
            at, keys = _continued(grams[:n], place, ids, tokens)
            place = np.full(len(tokens), -1)
            place[at] = _found(grams[n], keys)[0]
        return _continued(grams, place, ids, tokens)[1]

    return keys_of


def _without_first(grams: Sequence[tables.Table], keys: np.ndarray) -> np.ndarray:
    """Places of runs without their first word, given keys of runs one word longer than those of the last of ``grams``."""
    context, word = _Keys(grams[-1], grams[0]).parts(keys)
    if len(grams) == 1:
        return word.astype(np.int64)
    distinct, inverse = np.unique(context.astype(np.int64), return_inverse=True)
    shorter = _without_first(grams[:-1], tables.keys_at(grams[-1], distinct))[inverse]
    return _found(grams[-1], _Keys(grams[-2], grams[0]).of(shorter, word))[0]


def _counted(keys_of: Callable[[np.ndarray], np.ndarray], n_shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, tokens in _tokens(batch.column(0)):
                held.append(np.unique(keys_of(tokens), return_counts=True))
                size += len(held[-1][0])
                if size > 2 * HELD_KEYS:
                    held = [_summed(held)]
                    size = len(held[0][0])
                    if size > HELD_KEYS:
                        yield tables.partials(held[0][0], held[0][1].astype(np.uint64), n_shards)
                        held, size = [], 0
        if held:
            keys, counts = _summed(held)
            yield tables.partials(keys, counts.astype(np.uint64), n_shards)

    return count


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return tables.summed(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))


def _described(shard: int, arrays: list[np.ndarray], folder: str, counts: np.ndarray) -> pa.Table:
    names = [tables.write(folder, a) for a in arrays]
    return pa.table(
        {"shard": pa.array([shard], pa.int32()), "size": pa.array([len(arrays[0])]), "names": pa.array([names], pa.list_(pa.string())), "counts": pa.array([counts.tolist()], pa.list_(pa.int64()))}
    )


def _count_table(texts: DataFrame, keys_of, n_shards: int, folder: str) -> tuple[tables.Table, np.ndarray]:
    """Count keys over all texts; also how many keys occur 1, 2, 3 and 4 times, and the sum of all counts."""

    def store(rows: pa.Table) -> pa.Table:
        keys, counts = tables.merged(rows, "uint64", "uint64")
        often = np.bincount(np.minimum(counts, 5).astype(int), minlength=5)[1:5]
        return _described(rows["shard"][0].as_py(), [keys, tables.narrowed(counts)], folder, np.append(often, counts.sum(dtype=np.int64)))

    with brief_shuffles(texts.sparkSession):
        partial = texts.mapInArrow(_counted(keys_of, n_shards), tables.PARTIAL_SCHEMA)
        rows = partial.groupBy("shard").applyInArrow(store, _META).collect()
    shards = tables.numbered([(r["shard"], r["size"], tuple(r["names"])) for r in rows])
    return tables.Table(folder, ("uint64",), shards), np.sum([r["counts"] for r in rows] or np.zeros((1, 5), int), 0)


def _discounts(often: np.ndarray) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more, given how many keys occur 1 to 4 times."""
    n = often[:4].astype(float)
    y = n[0] / max(n[0] + 2 * n[1], 1)
    best = [k - (k + 1) * y * n[k] / max(n[k - 1], 1) for k in (1, 2, 3)]
    # Tiny corpora leave some of these undefined or out of range.
    return np.array([0, *(b if n[k - 1] and 0 < b < k else k / 2 for k, b in zip((1, 2, 3), best))])


def _statistics(grams: Sequence[tables.Table], runs: tables.Table, column: int, discounts: np.ndarray, totals: bool):
    """For each run of the last of ``grams``: what the longer ``runs`` leave over of it as a context, and how many words come before it.

    The counts of ``runs`` are in ``column``. With ``totals``, also their sum for each context.
    """
    shorter = grams[-1]
    first = np.array([s.first for s in shorter.shards])

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                names = runs.shards[i].names
                keys, counts = np.asarray(tables.read(runs.folder, names[0])), np.asarray(tables.read(runs.folder, names[column + 1]))
                context = _Keys(shorter, grams[0]).parts(keys)[0].astype(np.int64)
                for kind in range(3 if totals else 2):
                    if kind == 1:
                        ids, sums = tables.summed(_without_first(grams, keys), np.ones(len(keys)))
                    else:
                        ids, sums = tables.summed(context, counts.astype(float) if kind else discounts[np.minimum(counts, 3).astype(int)])
                    bounds = np.append(np.searchsorted(ids, first), len(ids))
                    cut = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(range(len(cut)), pa.int32()),
                            pa.array([kind] * len(cut), pa.int32()),
                            pa.array([tables.packed((ids[c] - f).astype(np.uint32)) for c, f in zip(cut, first)], pa.binary()),
                            pa.array([sums[c].astype(np.float32).tobytes() for c in cut], pa.binary()),
                        ],
                        ["shard", "kind", "keys", "values"],
                    )

    return statistics


def _with_statistics(spark: SparkSession, grams: Sequence[tables.Table], runs: tables.Table, column: int, discounts: np.ndarray, totals: bool):
    """The last of ``grams`` with the columns that ``runs`` give it; how many of its runs follow 1, 2, 3, 4 and more words."""
    table = grams[-1]

    def store(rows: pa.Table) -> pa.Table:
        """Values of a shard's runs, in their order."""
        shard = table.shards[rows["shard"][0].as_py()]
        out = []
        for kind in range(3 if totals else 2):
            ids, sums = tables.merged(rows.filter(pc.equal(rows["kind"], kind)), "uint32", "float32")
            out.append(np.zeros(shard.size, np.float32))
            out[-1][ids] = sums
        counts = tables.read(table.folder, shard.names[1])
        # The end of a text continues in nothing.
        out[0] /= np.maximum(out[2] if totals else counts, 1)
        if len(grams) > 1:
            # Only the beginning of a text has no word before it.
            out[1] = np.where(out[1] > 0, out[1], counts).astype(np.float32)
        out[1:] = [tables.narrowed(x.astype(np.int64)) for x in out[1:]]
        followed = np.bincount(np.minimum(out[1], 5), minlength=6)[1:]
        return _described(rows["shard"][0].as_py(), out, table.folder, followed)

    numbers = spark.range(len(runs.shards), numPartitions=len(runs.shards))
    with brief_shuffles(spark):
        partial = numbers.mapInArrow(_statistics(grams, runs, column, discounts, totals), "shard int, kind int, keys binary, values binary")
        rows = {r["shard"]: r for r in partial.groupBy("shard").applyInArrow(store, _META).collect()}
    shards = tuple(s._replace(names=(*s.names, *rows[i]["names"])) for i, s in enumerate(table.shards))
    return tables.Table(table.folder, ("uint64", *["float32"] * (3 if totals else 2)), shards), np.sum([r["counts"] for r in rows.values()], 0)


def train(texts: DataFrame, text: str, order: int = 2) -> Model:
    """Count all runs of up to ``order`` words (2 or more) in ``texts``.

    Null texts count as empty, and an empty table gives a model that knows no word.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = texts.sparkSession
    folder = work_path(spark, "word-runs")
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.select(text)
    words, counts = _count_table(texts, lambda tokens: tokens, n_shards, folder)
    if not words.size:
        return Model((words,) * order, np.zeros((order, 4)), 0, 0, 1.0)
    grams = [words]
    while len(grams) < order:
        runs, often = _count_table(texts, _run_keys(tuple(grams)), n_shards, folder)
        if not runs.size:
            # No text is long enough for longer runs.
            break
        grams.append(runs)
        longest = often
    discounts = [_discounts(longest)]
    for n in range(len(grams) - 1, 0, -1):
        top = n == len(grams) - 1
        grams[n - 1], followed = _with_statistics(spark, tuple(grams[:n]), grams[n], 0 if top else 2, discounts[-1], not top)
        discounts.append(_discounts(followed))
    # START is no word of a text: it has no probability, and its count is the number of texts.
    n_texts = int(list(tables.find(words, np.array([START]), [0]))[1][0])
    n_words = words.size - 1
    left = float(discounts[-1][1:] @ [followed[0], followed[1], followed[2:].sum()]) / grams[1].size
    return Model(tuple(grams), np.stack(discounts), int(counts[4]) - n_texts, n_words, left / (n_words + 1))


def log_probabilities(model: Model, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token after the first: its count in training, and its log10 probability after those before it.

    It is 0 for the START of a next text.
    """
    grams, longest = model.grams, len(model.grams) - 1
    ids, counts, left, followed, *total = _found(grams[0], tokens, *range(len(grams[0].types)))
    taken = model.discounts[-1][np.minimum(followed, 3).astype(int)]
    chance = np.maximum(followed - taken, 0) / model.pairs.size + model.unseen
    place, total = ids, (total or [counts])[0]
    for n in range(1, longest + 1):
        at, keys = _continued(grams[:n], place, ids, tokens)
        columns = [np.zeros(len(tokens)) for _ in grams[n].types]
        place = np.full(len(tokens), -1)
        place[at], *values = _found(grams[n], keys, *range(len(columns)))
        for column, value in zip(columns, values):
            column[at] = value
        together = columns[0 if n == longest else 2]
        seen = np.maximum(together - model.discounts[longest - n][np.minimum(together, 3).astype(int)], 0)
        before = total[:-1].astype(float)
        chance[1:] = seen[1:] / np.maximum(before, 1) + np.where(before > 0, left[:-1], 1) * chance[1:]
        if n < longest:
            left, total = columns[1], columns[3 if len(columns) > 3 else 0]
    # START is never drawn, so it adds nothing.
    return counts[1:], np.log10(np.where(tokens[1:] == START, 1, chance[1:]))


def scorer(model: Model) -> Callable[[Column], Column]:
    """A column function: text to ``struct<n_tokens, n_known, base_score, score>``.

    The words of a text and its end are its tokens; ``n_known`` of them occur in
    training. ``score`` is the model's log10 probability of the whole text and
    ``base_score`` that of single tokens with one added to each count. A null
    text counts as empty and has its end only. A model of no texts gives all
    tokens a probability of one.
    """
    base = np.log10(model.n_tokens + model.n_words + 1) if model.n_words else 0.0

    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros((4, len(texts)))
        for first, begin, tokens in _tokens(texts):
            n = len(begin) - 1
            out[0, first : first + n] = np.diff(begin) - 1
            if not model.n_words:
                continue
            counts, logs = log_probabilities(model, tokens)
            inside = tokens[1:] != START
            each = np.stack((counts > 0, np.log10(counts + 1.0) - base, logs)) * inside
            total = np.concatenate((np.zeros((3, 1)), np.cumsum(each, 1)), 1)
            out[1:, first : first + n] = total[:, begin[1:] - 1] - total[:, begin[:-1]]
        whole = [pa.array(x.round().astype(np.int64)) for x in out[:2]]
        return pa.StructArray.from_arrays([*whole, *map(pa.array, out[2:])], ["n_tokens", "n_known", "base_score", "score"])

    return F.arrow_udf(score, "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>")


def perplexity(score: Column, n_tokens: Column) -> Column:
    """Perplexity per token from a text's log10 probability."""
    return F.pow(F.lit(10.0), -score / n_tokens)
