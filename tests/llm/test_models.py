import collections
import math
import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import kneser_ney, language, quality, sorted_tables


def test_sum_of_squares_equals_all_pairs():
    rng = np.random.default_rng(3)
    n = quality.BUCKETS + len(quality.STATISTICS)
    machine = quality.Machine(0.5, rng.normal(size=n), rng.normal(size=(n, 3)), np.zeros(len(quality.STATISTICS)), np.ones(len(quality.STATISTICS)))
    inputs = quality.Inputs(np.array([0, 3]), np.array([5, 9, 70]), np.array([0.2, 0.5, 1.0]), rng.normal(size=(1, len(quality.STATISTICS))) / 9)
    x = np.zeros(n)
    x[inputs.bucket], x[quality.BUCKETS :] = inputs.value, inputs.dense[0]
    pairs = sum(machine.factor[i] @ machine.factor[j] * x[i] * x[j] for i in np.flatnonzero(x) for j in np.flatnonzero(x) if i < j)
    assert quality.logits(machine, inputs)[0] == pytest.approx(0.5 + machine.weight @ x + pairs)


def test_quality_of_held_out_rows(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        words = [f"w{x}" for x in rng.integers(0, 300, 60)]
        rows.append((" ".join(words) if i % 2 else "!! ".join(words).upper(), i % 2))
    df = spark.createDataFrame(rows, "text string, good int")
    machine = quality.train(df.limit(300), "text", "good")
    score = quality.scorer(machine)
    right = df.withColumn("score", score("text")).where((F.col("score") >= 0.5) == (F.col("good") == 1)).count()
    assert right >= 390
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string").select(score("text")).collect()
    assert all(0 <= r[0] <= 1 for r in odd)
    one_class = quality.train(df.where("good = 1"), "text", "good")
    assert df.select(F.min(quality.scorer(one_class)("text"))).first()[0] > 0.99


@pytest.fixture(scope="module")
def pieces():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return language.read_pieces(os.path.join(folder, "piece_bpe_32k.model"))


def test_forward_sums_all_segmentations(pieces):
    model = language.fit({"x": {"there": 3, "other": 1}}, pieces)
    word = "▁there"

    def chance(text):
        h = language.piece_hash(text)
        at = np.searchsorted(pieces.hashes, h)
        known = at < len(pieces.hashes) and pieces.hashes[at] == h
        return (model.chance[at, 0] if known else 0) + (1e-9 if len(text) == 1 else 0)

    total = sum(
        math.prod(chance(word[a:b]) for a, b in zip(cut, cut[1:]))
        for bits in range(1 << 5)
        for cut in [[0, *(i + 1 for i in range(5) if bits >> i & 1), 6]]
    )
    assert language.word_scores(["There"], model)[0][0, 0] == pytest.approx(math.log(total))


@pytest.mark.parametrize("word", ["donaudampfschifffahrtsgesellschaftskapitän", "properties", "ab" * 2000, "कि" * 20])
def test_long_words_are_scored_whole(pieces, word):
    model = language.fit({"en": {"properties": 3, "property": 1}, "de": {"gesellschaft": 2, "schifffahrt": 1}}, pieces)
    sums = [np.zeros(2)]
    text = "▁" + word
    for j in range(1, len(text) + 1):
        parts = []
        for i in range(max(0, j - pieces.longest), j):
            h = language.piece_hash(text[i:j])
            at = np.searchsorted(pieces.hashes, h)
            chance = model.chance[at] if at < len(pieces.hashes) and pieces.hashes[at] == h else np.zeros(2)
            with np.errstate(divide="ignore"):
                parts.append(sums[i] + np.log(chance + (1e-9 if j == i + 1 else 0)))
        sums.append(np.logaddexp.reduce(parts))
    assert language.word_scores([word], model)[0][0] == pytest.approx(sums[-1])


def test_languages_of_odd_texts(spark, pieces):
    model = language.fit({"en": collections.Counter("the house and the garden with them".split()), "de": collections.Counter("das haus und der garten mit ihnen".split())}, pieces)
    texts = ["The garden!", "UND das Haus", None, "", "12 + 3", "½ ² ① Ⅷ", "_ \u0301", "q" * 100_000]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(language.identifier(model)("text").alias("x")).select("x.*").collect()
    assert [r.language for r in got[:7]] == ["en", "de", *["und"] * 5] and got[7].language in ("en", "de")
    assert all(0 <= r.score <= 1 for r in got)


def test_rare_languages_are_learned(spark, pieces):
    rows = [("the house and the garden", "en")] * 20_000 + [("das haus und der garten", "de")] * 2
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", pieces, most=1000)
    assert model.languages == ["de", "en"]


def test_kneser_ney_equals_plain_counts(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.5, 40) % 50) for _ in range(60)] + [None, ""]
    train = [[*(t or "").split(), "</s>"] for t in texts]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    model = kneser_ney.train(df, "text")
    words = collections.Counter(w for t in train for w in t)
    pairs = collections.Counter(p for t in train for p in zip(["<s>", *t], t))
    assert (model.n_tokens, model.n_words, model.pairs.size) == (sum(words.values()), len(words), len(pairs))

    def discounts(counts):
        n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        best = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else 0 for k in (1, 2, 3)]
        return [0, *(b if 0 < b < k else k / 2 for k, b in zip((1, 2, 3), best))]

    follows = collections.Counter(w for _, w in pairs)
    high, low = discounts(pairs), discounts(follows)
    unseen = sum(low[min(n, 3)] for n in follows.values()) / len(pairs) / (len(words) + 1)

    def chance(u, w):
        alone = max(follows[w] - low[min(follows[w], 3)], 0) / len(pairs) + unseen
        context = {b: n for (a, b), n in pairs.items() if a == u}
        if not context:
            return alone
        total = sum(context.values())
        left = sum(high[min(n, 3)] for n in context.values())
        return (max(context.get(w, 0) - high[min(context.get(w, 0), 3)], 0) + left * alone) / total

    for text in (texts[0], "w1 never w2", None):
        tokens = [*(text or "").split(), "</s>"]
        got = spark.createDataFrame([(text,)], "text string").select(kneser_ney.scorer(model)("text").alias("x")).select("x.*").first()
        assert (got.n_tokens, got.n_known) == (len(tokens), sum(words[w] > 0 for w in tokens))
        assert got.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["<s>", *tokens], tokens)), rel=1e-5)


@pytest.mark.parametrize("order", [3, 4])
def test_longer_runs_equal_plain_counts(spark, order):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.5, 40) % 20) for _ in range(60)] + [None, "", "w1"]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts], "text string"), "text", order)
    train = [["<s>", *(t or "").split(), "</s>"] for t in texts]
    counts = {n: collections.Counter(tuple(t[i : i + n]) for t in train for i in range(len(t) - n + 1)) for n in range(1, order + 1)}
    for n in range(1, order):
        follows = collections.Counter(g[1:] for g in counts[n + 1])
        counts[n] = {g: follows[g] or (c if n > 1 else 0) for g, c in counts[n].items()}
    discounts = {}
    for n, runs in counts.items():
        k = [sum(c == i for c in runs.values()) for i in (1, 2, 3, 4)]
        y = k[0] / max(k[0] + 2 * k[1], 1)
        best = [i - (i + 1) * y * k[i] / k[i - 1] if k[i - 1] else 0 for i in (1, 2, 3)]
        discounts[n] = [0, *(b if 0 < b < i else i / 2 for i, b in zip((1, 2, 3), best))]

    def chance(run):
        n = len(run)
        runs = {g: c for g, c in counts[n].items() if g[:-1] == run[:-1]}
        total, left = sum(runs.values()), sum(discounts[n][min(c, 3)] for c in runs.values())
        shorter = chance(run[1:]) if n > 1 else 1 / len(counts[1])
        if not total:
            return shorter
        c = runs.get(run, 0)
        return (max(c - discounts[n][min(c, 3)], 0) + left * shorter) / total

    for text in (texts[0], "w1 w2 never w1 w2 w3", "w3", None):
        tokens = ["<s>", *(text or "").split(), "</s>"]
        got = spark.createDataFrame([(text,)], "text string").select(kneser_ney.scorer(model)("text").alias("x")).first()[0].score
        assert got == pytest.approx(sum(math.log10(chance(tuple(tokens[max(0, i - order + 1) : i + 1]))) for i in range(1, len(tokens))), rel=1e-5)


def test_training_leaves_no_shuffled_counts_on_disk(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    texts = spark.createDataFrame([("a b c",), ("b c d",)], "text string")
    before = shuffled()
    kneser_ney.train(texts, "text", order=3)
    # Executors remove the files shortly after a query has ended.
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before


def test_kneser_ney_without_texts(spark):
    model = kneser_ney.train(spark.createDataFrame([], "text string"), "text")
    got = spark.createDataFrame([("a b",)], "text string").select(kneser_ney.scorer(model)("text").alias("x")).select("x.*").first()
    assert tuple(got) == (3, 0, 0.0, 0.0)


def test_counts_beyond_32_bits_are_summed_and_stored_whole(tmp_path):
    keys = np.array([7, 9], np.uint64)
    parts = pa.Table.from_batches([sorted_tables.partials(keys, np.array([3_000_000_000, 1], np.uint64), 1)] * 2)
    keys, counts = sorted_tables.merged(parts, "uint64", "uint64")
    names = tuple(sorted_tables.write(str(tmp_path), x) for x in (keys, sorted_tables.narrowed(counts)))
    table = sorted_tables.Table(str(tmp_path), ("uint64",), sorted_tables.numbered([(0, 2, names)]))
    place, found = sorted_tables.find(table, np.array([7, 8, 9], np.uint64), [0])
    assert place.tolist() == [0, -1, 1] and found.tolist() == [6_000_000_000, 0, 2]
    assert sorted_tables.narrowed(np.array([255], np.uint64)).itemsize == 1
