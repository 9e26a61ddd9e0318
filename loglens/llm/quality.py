"""Text quality by a factorisation machine.

Inputs of a text are its words, hashed into buckets, and statistics of its
structure and size. Beside a weight, each input has a short vector, and every
pair of inputs adds the product of their vectors, so that a word can count
differently in capitals-only or repetitive text. The sum over all pairs is half
the square of the summed vectors less the sum of their squares, which takes
linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import Words, find_words, slices

BUCKETS = 1 << 13
FACTORS = 4
# At most about this many labelled texts are gathered for training.
LABELLED = 6000
EPOCHS = 12
SEED = 7

_KINDS = {"upper": range(65, 91), "digit": range(48, 58), "mark": [c for c in range(33, 127) if not chr(c).isalnum()], "newline": [10]}
_OF_KIND = np.stack([np.isin(np.arange(256), list(codes)) for codes in _KINDS.values()])
STATISTICS = (*_KINDS, "characters", "words", "word length", "distinct words", "repeated neighbours", "commonest word", "short words")


class Inputs(NamedTuple):
    """Sparse rows: ``bucket`` and ``value`` of row i lie at ``begin[i]:begin[i + 1]``; ``dense`` has its statistics."""

    begin: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    dense: np.ndarray


class Machine(NamedTuple):
    bias: float
    weight: np.ndarray
    factor: np.ndarray
    mean: np.ndarray
    scale: np.ndarray


def _sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs, empty runs included."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=np.float64)))
    return total[begin[1:]] - total[begin[:-1]]


def _of_slice(offsets: np.ndarray, words: Words) -> Inputs:
    n = len(offsets) - 1
    size = np.diff(offsets).astype(float)
    key = (words.text.astype(np.int64) << 13) | (words.hash >> np.uint64(51)).astype(np.int64)
    key, count = np.unique(key, return_counts=True)
    text = key >> 13
    begin = np.searchsorted(text, np.arange(n + 1))
    value = np.sqrt(count)
    value /= np.sqrt(np.maximum(_sums(count.astype(float), begin), 1))[text]
    word_begin = np.searchsorted(words.text, np.arange(n + 1))
    n_words = np.diff(word_begin).astype(float)
    length = (words.end - words.start).astype(float)
    again = np.concatenate(([False], (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])))[: len(words.hash)]
    most = np.zeros(n)
    np.maximum.at(most, text, count)
    kinds = [_sums(kind[words.data].astype(np.int64), offsets) for kind in _OF_KIND]
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(n_words, 1)
    dense = np.stack(
        [
            *(k * per_byte for k in kinds),
            np.log1p(size),
            np.log1p(n_words),
            _sums(length, word_begin) * per_word,
            np.diff(begin) * per_word,
            _sums(again.astype(float), word_begin) * per_word,
            most * per_word,
            _sums((length <= 2).astype(float), word_begin) * per_word,
        ],
        1,
    )
    return Inputs(begin, key & (BUCKETS - 1), value, dense)


def logits(machine: Machine, inputs: Inputs) -> np.ndarray:
    """The machine's output for each row, in time linear in the inputs."""
    x = np.clip((inputs.dense - machine.mean) / machine.scale, -4, 4)
    v = machine.factor[inputs.bucket] * inputs.value[:, None]
    v_dense = machine.factor[BUCKETS:]
    summed = _sums(v, inputs.begin) + x @ v_dense
    squares = _sums((v**2).sum(1), inputs.begin) + x**2 @ (v_dense**2).sum(1)
    linear = _sums(machine.weight[inputs.bucket] * inputs.value, inputs.begin) + x @ machine.weight[BUCKETS:]
    return machine.bias + linear + ((summed**2).sum(1) - squares) / 2


def fit(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray) -> Machine:
    """Fit by Adam on the logistic loss. Without rows of both classes, every score is their share of ones."""
    n_dense = len(STATISTICS)
    rng = np.random.default_rng(SEED)
    weight, factor = np.zeros(BUCKETS + n_dense), rng.normal(0, 0.01, (BUCKETS + n_dense, FACTORS))
    share = labels.mean() if len(labels) else 0.5
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if share in (0, 1) or not len(labels):
        return Machine(bias, weight, factor * 0, np.zeros(n_dense), np.ones(n_dense))
    dense = np.stack([r[2] for r in rows])
    mean, scale = dense.mean(0), dense.std(0) + 1e-6
    x_dense = np.clip((dense - mean) / scale, -4, 4)
    parameters = np.concatenate((weight[:, None], factor), 1)
    first, second, step = np.zeros_like(parameters), np.zeros_like(parameters), 0
    places = np.arange(BUCKETS, BUCKETS + n_dense)
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            index = np.concatenate([np.concatenate((rows[i][0], places)) for i in batch])
            x = np.concatenate([np.concatenate((rows[i][1], x_dense[i])) for i in batch])[:, None]
            begin = np.cumsum([0, *(len(rows[i][0]) + n_dense for i in batch)])
            row = np.repeat(np.arange(len(batch)), np.diff(begin))
            p = parameters[index]
            summed = _sums(p[:, 1:] * x, begin)
            out = bias + _sums(p[:, 0] * x[:, 0], begin) + ((summed**2).sum(1) - _sums((p[:, 1:] ** 2 * x**2).sum(1), begin)) / 2
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels[batch]) / len(batch)
            slope = error[row][:, None] * np.concatenate((x, x * (summed[row] - p[:, 1:] * x)), 1)
            gradient = np.stack([np.bincount(index, slope[:, j], len(parameters)) for j in range(FACTORS + 1)], 1) + 1e-5 * parameters
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            parameters -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            bias -= 0.1 * float(error.sum())
    return Machine(bias, parameters[:, 0], parameters[:, 1:], mean, scale)


def _inputs(texts: pa.Array) -> pa.Array:
    rows = []
    for _, offsets, data in slices(texts):
        part = _of_slice(offsets, find_words(offsets, data))
        for i, (a, b) in enumerate(zip(part.begin, part.begin[1:])):
            rows.append({"bucket": part.bucket[a:b], "value": part.value[a:b], "dense": part.dense[i]})
    return pa.array(rows, pa.struct({"bucket": pa.list_(pa.int32()), "value": pa.list_(pa.float64()), "dense": pa.list_(pa.float64())}))


def bounded(labels: DataFrame, label: str, most: int = LABELLED) -> DataFrame:
    """Rows with a non-null ``label``; of more than ``most``, a fixed random share of about that many."""
    labels = labels.where(F.col(label).isNotNull())
    n = labels.count()
    return labels.sample(fraction=most / n, seed=SEED) if n > most else labels


def train(labelled: DataFrame, text: str, label: str) -> Machine:
    """Fit on texts with a 0/1 ``label``, few enough for one process (see ``bounded``). A null text counts as empty."""
    inputs = F.arrow_udf(_inputs, "struct<bucket: array<int>, value: array<double>, dense: array<double>>")
    table = labelled.select(F.col(label).cast("double").alias("label"), inputs(F.col(text)).alias("x")).toArrow()
    rows = [(np.array(x["bucket"], int), np.array(x["value"]), np.array(x["dense"])) for x in table["x"].to_pylist()]
    return fit(rows, table["label"].to_numpy())


def scorer(machine: Machine) -> Callable[[Column], Column]:
    """A column function: text to the probability of label 1. Null and empty texts have one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, offsets, data in slices(texts):
            out.append(logits(machine, _of_slice(offsets, find_words(offsets, data))))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30))))

    return score
