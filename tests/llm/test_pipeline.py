import os

import pytest

import corpus_pipeline
from tests.conftest import data_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Columns that other data may have beside those of the documents.
OTHERS = {name: "x" for name in ("_score", "_found", "_row", "row", "name", "score", "hash", "item_id", "key")}


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    """The given documents, some without an id or text, some twice."""
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").select(*COLUMNS).collect()]
    odd = [{**rows[i], "doc_id": None} for i in range(50)] + rows[:3] + [{**rows[0], "doc_id": i, "text": t} for i, t in ((90_001, None), (90_002, ""), (90_003, "½ 12"))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in OTHERS)
    return spark.createDataFrame([[*(r[c] for c in COLUMNS), *OTHERS.values()] for r in rows + odd], schema)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_whole_rows(spark, folder, docs, stage):
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    given, left = ({tuple(r) for r in df.collect()} for df in (docs, kept))
    assert left <= given and len(left) > len(given) / 2


def test_no_text_without_letters_has_a_language(spark, folder, docs):
    kept = corpus_pipeline.known_language(spark, docs, folder)
    assert kept.where("doc_id > 90000").count() == 0


def test_leaks_go_with_or_without_an_id(spark, folder, docs):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 50").first().text
    leaky = spark.createDataFrame([(i, f"Before it. {item} After it.") for i in (None, 7)] + [(None, "a clean text of its own"), (None, None)], "doc_id long, text string")
    assert [r.text for r in corpus_pipeline.without_benchmark(spark, leaky, folder).orderBy("text").collect()] == [None, "a clean text of its own"]


def test_tokens_of_every_row(spark, folder, docs):
    got = corpus_pipeline.tokens(spark, docs, folder)
    assert got.count() == docs.count() and got.where("exact").count() == got.count()
    assert got.where("doc_id = 90001 and n_tokens = 0").count() == 1
