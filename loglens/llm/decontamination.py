"""Find test items inside training documents.

A test item is short and a document may be very long, so the similarity of the
two says little; what counts is the share of the item's shingles that the
document holds. Items are partitioned by size, and each is searched by a few
MinHash values: the smallest shingle hash under each of several orders. An item
held to the wanted share has each of these shingles in the document with at
least that probability. Documents found this way are then compared with the
item's whole shingle set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.native_shingles import NOT_ALPHANUMERIC, shingle_hashes
from loglens.session import checkpoint_root

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Items with at most this many shingles are searched by all of them, which misses none.
SMALL_ITEM = 16
# MinHash values of a larger item: at a share of 0.8, all miss with probability 0.2 ** 16.
ORDERS = 16
# Tables of item shingles up to this many rows (16 bytes each) are broadcast.
BROADCAST_ROWS = 2_000_000


def _min_hashes(hashes: Column) -> Column:
    """The item's own hash that comes first under each order."""

    def first(order: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(h, F.lit(order)), h.alias("h"))))["h"]

    return F.array_distinct(F.array(*map(first, range(ORDERS))))


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table whose counted size allows it; Spark shuffles a larger one."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _item_sets(items: DataFrame, item_id: str, text: str) -> DataFrame:
    words = F.filter(F.split(F.lower(F.col(text)), NOT_ALPHANUMERIC), lambda w: w != "")
    # An item with fewer words is one shingle of its own length.
    hashes = F.array_distinct(shingle_hashes(F.col(text), SHINGLE_WORDS, NOT_ALPHANUMERIC))
    return (
        items.where(F.col(item_id).isNotNull() & (F.size(words) > 0))
        .select(F.col(item_id).alias("item_id"), F.sort_array(hashes).alias("item_hashes"), F.least(F.size(words), F.lit(SHINGLE_WORDS)).alias("length"))
        .distinct()
    )


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Pairs of a document and a test item of whose five-word shingles it holds ``threshold`` or more.

    Returns ``doc_id, item_id, item_shingles, shared, containment``, one row for
    each pair. Words are runs of letters and digits in lower case. An item with
    fewer than five words is one shingle, found wherever these words follow each
    other, so an item of one common word is found in many documents. Null and
    empty texts and rows with a null id match nothing. Of rows that repeat an
    id, the one with the largest containment counts.
    """
    checkpoint_root(documents.sparkSession)
    sets = _item_sets(items, item_id, text).checkpoint()
    searched = F.when(F.size("item_hashes") <= SMALL_ITEM, F.col("item_hashes")).otherwise(_min_hashes(F.col("item_hashes")))
    probes = sets.select("item_id", F.explode(searched).alias("hash"))
    size = sets.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("item_hashes")), F.lit(0)), F.collect_set("length")).first()
    sets = sets.drop("length")

    hashes = [shingle_hashes(F.col(text), n, NOT_ALPHANUMERIC) for n in sorted({SHINGLE_WORDS, *size[2]})]
    shingled = documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), (F.concat(*hashes) if len(hashes) > 1 else hashes[0]).alias("hashes")
    )
    found = (
        shingled.select("doc_id", F.explode("hashes").alias("hash"))
        .join(_small(probes, size[1]), "hash")
        .select("doc_id", "item_id")
        .distinct()
        .checkpoint()
    )
    candidates = found.select("doc_id").distinct()
    n_found = found.count()
    shared = F.size(F.array_intersect("item_hashes", "hashes"))
    return (
        shingled.join(_small(candidates, n_found), "doc_id", "left_semi")
        .join(_small(found, n_found), "doc_id")
        .join(_small(sets, size[1]), "item_id")
        .select("doc_id", "item_id", F.size("item_hashes").alias("item_shingles"), shared.alias("shared"))
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
        .where(F.col("containment") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("item_shingles", "shared", "containment"), "containment").alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
