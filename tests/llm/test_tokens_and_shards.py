import os

import pytest

from loglens.llm import bpe
from loglens.llm.sharding import shard_by_bytes


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("gap", [" ", "\n", "  ", " \t\n"])
def test_cut_texts_have_the_same_ids(ranks, gap):
    encoding = bpe.codec(ranks)
    text = ("Été 12,5% isn't\r\n" * 9000) + gap * 5000 + "end" + gap * 5000
    assert bpe.encode_text(encoding, text) == encoding.encode_ordinary(text)


def test_very_long_runs_survive(ranks):
    encoding = bpe.codec(ranks)
    for text in ("a" * 300_000, " " * 1_500_000 + "x", "\n " * 700_000):
        assert encoding.decode(bpe.encode_text(encoding, text)) == text


def test_round_trip_of_odd_texts(spark, ranks):
    texts = [None, "", " ", "<|endoftext|>", "\x00 😀", "tie", "tie"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ids = df.select("text", bpe.encoder(ranks)("text").alias("ids"))
    for text, ids_, back in ids.select("*", bpe.decoder(ranks)("ids").alias("back")).collect():
        assert bytes(back) == (text or "").encode()
        assert ids_ == bpe.codec(ranks).encode_ordinary(text or "")


def test_shards_are_contiguous_and_even(spark):
    rows = [(None if i == 0 else i % 997, 1 + i * i % 50) for i in range(1000)]
    got = shard_by_bytes(spark.createDataFrame(rows, "id long, size long"), "id", "size", 8).collect()
    assert sorted((r.id or -1, r.size) for r in got) == sorted((i or -1, s) for i, s in rows)
    by_shard = [[r for r in got if r.shard == k] for k in range(8)]
    sizes = [sum(r.size for r in rows) for rows in by_shard]
    assert max(sizes) - min(sizes) <= 2 * 50
    for a, b in zip(by_shard, by_shard[1:]):
        assert max(r.id or -1 for r in a) <= min(r.id or -1 for r in b)
    for rows in by_shard:
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert shard_by_bytes(spark.createDataFrame([], "id long, size long"), "id", "size", 8).count() == 0


def test_encoding_and_decoding_in_one_step(spark, ranks):
    texts = [None, "", "<|endoftext|>", "\x00 😀", "tie", "tie", " " * 10_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(bpe.encoder(ranks)("text").alias("ids"), bpe.round_trip(ranks)("text").alias("both"))
    assert all(r.ids == r.both.ids and r.both.exact for r in df.collect())
