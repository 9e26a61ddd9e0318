"""From raw documents to token ids for training.

Each stage takes (spark, docs, folder) and returns the documents that go on:
``docs`` is what the stage before kept, ``folder`` holds the tables ``labels``
and ``benchmark``. Stages read ``doc_id``, ``text`` and, for the language model,
``lang``; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe, decontamination, jaccard, jobs, language, quality
from loglens.session import materialize
from loglens.sources.tables import read_table

# Tables of repeated rows up to this size (8 bytes each) are broadcast.
BROADCAST_ROWS = 1_000_000
# Texts whose likeliest language has less than this chance are of no clear language.
CLEAR_LANGUAGE = 0.5
# What Python workers get at once. Spark's own default of 64 MB is held several times
# over, by the executor and by each worker.
BATCH_BYTES_KEY, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Let the session hand texts to Python in small batches, unless it has a setting of its own.

    The setting stays, as a stage's result is computed when it is read.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_KEY, None) is None:
            spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)
        return stage(spark, docs, folder)

    return run_stage


@in_small_batches
def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects.

    Null and empty texts are scored like any other, and repeated rows alike.
    """
    score = quality.scorer(jobs.quality_machine(spark, docs, folder))
    return docs.where(score("text") >= jobs.GOOD_ENOUGH)


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text, without a letter, or of no clear language; repeated rows go or stay together."""
    found = language.identifier(jobs.language_model(docs))("text")
    # Texts of unknown language have score 0.
    return docs.where(found["score"] >= CLEAR_LANGUAGE)


@in_small_batches
def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id.

    Documents without an id can't be named by a group, so they all stay. Of rows
    with equal id and text, one stays; other texts under the same id stay too.
    """
    columns = docs.columns
    groups = jaccard.similar_texts(docs, "doc_id", "text")
    first = docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(*columns)
    return _without_copies(first.unionByName(docs.where("doc_id is null")), docs)


def _without_copies(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """Reduce rows of equal id and text to one; only texts that may repeat in ``docs`` are shuffled for it."""
    row = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")
    repeated = docs.groupBy(row.alias("row")).agg(F.count("*").alias("n")).where("n > 1").select("row").checkpoint()
    n = repeated.count()
    if not n:
        return kept
    repeated = F.broadcast(repeated) if n <= BROADCAST_ROWS else repeated
    copies = kept.join(repeated, row == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, row == repeated["row"], "left_anti").unionByName(copies)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    Documents without an id are told apart by their texts. Those without text stay.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256)))
    leaks = decontamination.contained_items(docs.select(name.alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("name")).distinct()
    return docs.join(leaks, name == leaks["name"], "left_anti")


@in_small_batches
def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, one row for each; ``exact`` says that they decode to its text.

    A null text counts as empty and has no ids.
    """
    coded = docs.select("doc_id", bpe.round_trip(bpe.read_ranks(jobs.rank_file()))("text").alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").alias("n_tokens"), F.col("coded.ids").alias("token_ids"), "coded.exact")


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each result written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
