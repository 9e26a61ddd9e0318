import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from loglens.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def plain_resample(rows, target, percent=25, min_words=20):
    s, t = (Counter(plain_bucket(f) for text in texts for f in plain_features(text)[1]) for texts in ([r[1] for r in rows], target))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000)))) for b in range(10_000)]
    out, able = {}, []
    for key, text in rows:
        words, features = plain_features(text)
        weight = sum(gain[plain_bucket(f)] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [len(features), weight, score, None]
        if len(words) >= min_words:
            able.append((-score, key))
    for rank, (_, key) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        out[key][3] = rank
    return out


def test_equals_a_plain_version(spark):
    # Texts made up for the test, with odd ones among them.
    rng = np.random.default_rng(5)
    vocabulary = ["Alpha", "BETA", "été", "x1", "naïve", "数学", "a", "w" * 40, "É", "don't", "1,5"]
    rows = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "@[`{\x00\x7f"), (303, "word " * 30_000), (304, "x" * 200_000), (305, rows[0][1]), (306, rows[0][1])]
    target = ["alpha beta alpha beta", None, "数学 été", "w" * 40]
    schema = "id long, text string, rank string, _part int"
    df = spark.createDataFrame([(*r, "other", 1) for r in rows], schema).repartition(5)
    got = resampling.resample(df, "id", "text", spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r[0]: list(r[1:]) for r in got} == plain_resample(rows, target)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert resampling.resample(none, "id", "text", none).count() == 0
    some = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "id long, text string")
    got = resampling.resample(some, "id", "text", none, percent=100, min_words=1).collect()
    assert sorted((r.id or 0, r.n_features, r.rank or 0) for r in got) == [(0, 3, 1), (0, 3, 2), (1, 0, 0)]


@pytest.mark.parametrize("counts", [np.zeros((2, 10_000), np.int64), np.random.default_rng(1).integers(0, 1 << 20, (3, 10_000))])
def test_sliced_sums_are_exact(counts):
    gains = np.random.default_rng(2).integers(-12_000, 12_000, 10_000)
    assert (resampling.sliced_sums(counts, gains) == counts @ gains).all()
