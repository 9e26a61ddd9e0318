import re
from collections import Counter

import numpy as np
import pytest

from loglens.llm import spelling

LOWER = {i: i + 32 for i in range(65, 91)}


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain_variants(texts, letters=6, least=5, times=5):
    runs = [run.translate(LOWER) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    n = {w: k for w, k in Counter(runs).items() if len(w) >= letters and k >= least}
    out = {}
    for w in n:
        close = sorted((-n[x], x) for x in n if near(w, x))
        form = close[0][1] if close and -close[0][0] >= times * n[w] else None
        out[w] = [form, n[w], len(close), n[form] if form else None]
    for w in n:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w].append(root)
    return out


def made_up_texts():
    """Chains of ever commoner variants, runs of one letter, accents, ties and near words without a common form."""
    rng = np.random.default_rng(3)
    times = {"xeroxes": 5, "zeroxes": 25, "zeroxed": 130, "zeromed": 700, "zeromer": 3600, "aaaaaa": 5, "aaaaaaa": 30, "aaaaaaaa": 31}
    times |= {"Éclairs": 6, "éclairs": 40, "garçons": 5, "garcons": 29, "garzons": 29, "short": 99, "shorts": 8, "abcdefg": 4, "l" * 300: 5, "l" * 301: 50}
    stems = ["".join(rng.choice(list("abc"), 6)) for _ in range(120)]
    words = [w for w, k in times.items() for _ in range(k)] + [w for w in stems for _ in range(int(rng.integers(1, 60)))]
    rng.shuffle(words)
    words = [w.upper() if i % 5 == 0 and w.isascii() else w for i, w in enumerate(words)]
    return [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)] + [None, "", "12 ,."]


@pytest.mark.parametrize("bits", [spelling.MOST_BITS, 64])
def test_equals_a_plain_version(spark, monkeypatch, bits):
    monkeypatch.setattr(spelling, "MOST_BITS", bits)
    texts = made_up_texts()
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = {r.word: [r.form, r.n, r.n_near, r.form_n, r.root] for r in spelling.variants(df, "text").collect()}
    assert got == plain_variants(texts)
    assert got["xeroxes"][4] == "zeromer"


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("a b",)], "text string"), "text").count() == 0
    assert spelling.variants(spark.createDataFrame([], "text string"), "text").count() == 0
