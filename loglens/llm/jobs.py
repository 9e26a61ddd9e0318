"""The corpus operators applied to the tables of a data folder.

Each job is a function of (spark, folder) that reads whole tables and returns
one row for each of their rows, or for each result found.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe, chat, decontamination, fingerprints, html_text, jaccard, kneser_ney, language, quality, resampling, sharding, warc
from loglens.session import work_path
from loglens.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
SHARDS = 8
# Documents with at least this chance of good quality pass.
GOOD_ENOUGH = 0.3


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids again, and give digests of both."""
    ranks = bpe.read_ranks(rank_file())
    encode, decode = bpe.encoder(ranks), bpe.decoder(ranks)
    ids = read_table(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.withColumn("decoded", decode("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents, in order of their ids, into eight shards of near-equal size."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_by_bytes(sizes, "doc_id", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare the two.

    The edited text ends in the beginning of the next document (in descending
    order of ids) instead of its own last third, so the likeness to it, and to
    that next document, shows what the fingerprints can tell. Documents without
    an id have no place in the order and are left out.
    """
    text = F.coalesce("text", F.lit(""))
    third = F.floor(F.char_length("text") / 3).cast("int")
    documents = read_table(spark, folder, "documents").where("doc_id is not null").select("doc_id", text.alias("text"))
    wanted = documents.select("doc_id", third.alias("take"))
    # Both joins read these same columns, so Spark shuffles the texts once.
    documents = documents.withColumn("sketch", fingerprints.fingerprint(F.col("text")))
    links = fingerprints.next_in_order(wanted, "doc_id").join(wanted, "doc_id")
    beginnings = documents.join(links.withColumnsRenamed({"doc_id": "to_id", "next_doc_id": "doc_id"}), "doc_id").select(
        F.col("to_id").alias("doc_id"), F.substring("text", F.lit(1), F.col("take")).alias("beginning"), F.col("sketch").alias("next_sketch")
    )
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - third), "beginning")
    return (
        documents.join(beginnings, "doc_id")
        .withColumn("edited", edited)
        .withColumn("edited_sketch", fingerprints.fingerprint(F.col("edited")))
        .select(
            "doc_id",
            F.char_length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
            fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
            fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        )
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all logged conversations that no longer one repeats."""
    return chat.training_conversations(read_table(spark, folder, "conversations"))


def _held_out(modulus: int, rest: int):
    return F.crc32(F.col("doc_id").cast("string")) % modulus == rest


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by what four fifths of the labelled ones teach."""
    documents = read_table(spark, folder, "documents")
    machine = quality_machine(spark, documents, folder)
    return documents.select("doc_id", _held_out(5, 0).alias("held_out"), quality.scorer(machine)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_ENOUGH).cast("int")
    )


def quality_machine(spark: SparkSession, documents: DataFrame, folder: str) -> quality.Machine:
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~_held_out(5, 0))
    # The labels are bounded before the join, so they can be broadcast and no text is shuffled.
    labels = F.broadcast(quality.bounded(labels, "quality"))
    return quality.train(documents.select("doc_id", "text").join(labels, "doc_id"), "text", "quality")


def language_model(documents: DataFrame) -> language.Model:
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    return language.train(documents.where(~_held_out(4, 2)), "text", "lang", pieces)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name every document's language by what three quarters of the documents teach."""
    documents = read_table(spark, folder, "documents")
    identify = language.identifier(language_model(documents))
    return documents.select("doc_id", _held_out(4, 2).alias("held_out"), identify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share 85 % or more of their four-word shingles."""
    return jaccard.similar_texts(read_table(spark, folder, "documents"), "doc_id", "text", words=4, percent=85)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of word triples learned from six sevenths of them."""
    documents = read_table(spark, folder, "documents")
    model = kneser_ney.train(documents.where(~_held_out(7, 2)), "text", order=3)
    return (
        documents.select("doc_id", _held_out(7, 2).alias("held_out"), kneser_ney.scorer(model)("text").alias("x"))
        .withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))
        .select("doc_id", "held_out", "x.n_tokens", "x.n_known", "train_tokens", "x.base_score", "x.score")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those that read like the benchmark."""
    return resampling.resample(read_table(spark, folder, "documents"), "doc_id", "text", read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Put every page into web archives, each text once, and list the records read back from them.

    The archives stay under ``spark.checkpoint.dir``, as the result is read from them.
    """
    archives = work_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), "page_id", "url", "html", archives)
    return warc.read_archives(spark, archives, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url",
        "problem",
    )
