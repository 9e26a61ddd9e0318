import itertools

import numpy as np
import pytest

from corpus_pipeline import one_of_each
from loglens.llm.components import connect
from loglens.llm.jaccard import Lists, similar_texts


def shingle_set(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if both and 100 * both >= percent * either:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, size, percent):
    rng = np.random.default_rng(1)
    texts = []
    for length in (1, 3, 8, 9, 30, 60, 200):
        base = [f"w{x}" for x in rng.integers(0, 500, length)]
        for edits in (0, 0, 1, 2, length // 50, length // 25, length // 12):
            words = list(base)
            for at in rng.integers(0, length, edits):
                words[at] = f"e{rng.integers(0, 10**6)}"
            texts.append(" ".join(words))
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)] + [(500, None), (501, " \n "), (502, "")]
    rows.append((503, texts[-1].upper()))
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r[0]: (r[1], r[2]) for r in similar_texts(df, "id", "text", size, percent).collect()}
    assert got == expected(rows, size, percent)


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "id long, text string, doc string")
    assert similar_texts(empty, "id", "text").count() == 0
    df = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f")], "id long, text string")
    assert sorted(similar_texts(df, "id", "text").collect(), key=str) == [(2, 2, 2), (2, 2, 2), (None, 2, 2)]


def test_search_equals_set_overlap():
    rng = np.random.default_rng(2)
    base = np.unique(rng.integers(0, 10**9, 100).astype(np.uint64))
    sets = [np.unique(np.concatenate((base[: 100 - k], rng.integers(0, 10**9, k).astype(np.uint64)))) for k in range(0, 40, 2)]
    found = Lists(sets).holding(base, 85)
    share = [len(np.intersect1d(base, s)) / len(np.union1d(base, s)) for s in sets]
    assert found.tolist() == [i for i, x in enumerate(share) if x >= 0.85]


def test_chain_and_star_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199), (200, 199)]
    got = dict(connect(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}
    assert connect(spark.createDataFrame([], "a long, b long")).count() == 0


def test_null_and_repeated_ids_among_documents(spark):
    a, b = "a b c d e f g", "h i j k l m n"
    rows = [(1, a), (1, a), (1, b), (2, a), (None, "o p q r s t"), (None, "o p q r s t"), (None, "u v"), (3, None), (3, None)]
    got = one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a), (1, b), (None, "o p q r s t"), (None, "u v"), (3, None)], key=str)
