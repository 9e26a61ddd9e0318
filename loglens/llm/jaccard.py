"""Near-duplicate texts: exact Jaccard links between shingle sets, as components.

Texts with equal sets are one from the start. The rest meet by signatures: a
signature hashes together the few shingles of a text that fall in one small
part of the hash range, so that texts over the threshold almost surely share
some, and others hardly ever do. The smallest text that a text shares a
signature with is a query, and a T-occurrence search finds the texts that hold
enough of its shingles. Texts that this leaves apart, although they share a
signature, are then queries themselves. Texts meet in blocks of bounded size, so
no group is gathered in one task, and a block gives at most one link for each
of its texts, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connect
from loglens.llm.words import find_words, mix, shingles, slices
from loglens.session import checkpoint_root

# At the threshold, a pair shares no signature with a probability under 1e-7.
SIGNATURES = 64
# At most about this many queries meet as many texts in one task.
BLOCK = 1000
# Up to this many ids (8 bytes each) are broadcast to pick texts; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _ratio(percent: int) -> float:
    """Expected shingles of a part, of which a pair at the threshold differs in one."""
    return (100 + percent) / (2 * (100 - percent))


def _sizes(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of the size classes; a linked pair lies in one class or in two neighbours."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set of shingle hashes, in its size class and, if it may have larger partners there, in the next."""
    n = len(hashes)
    bounds = _sizes(percent, n * 2)
    own = int(np.searchsorted(bounds, n, "right")) - 1
    found = []
    for c in (own, own + 1):
        if c > own and bounds[c] * percent > n * 100:
            break
        parts = max(2, int(bounds[c] / _ratio(percent)))
        rounds = -(-SIGNATURES // parts)
        seeds = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(c << 32))
        x = mix(hashes[None, :] ^ seeds[:, None])
        part = ((x >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        place = (part + np.arange(rounds, dtype=np.uint64)[:, None] * np.uint64(parts)).ravel().astype(np.int64)
        some = place < SIGNATURES
        total = np.zeros(SIGNATURES, np.uint64)
        np.add.at(total, place[some], mix(x.ravel()[some]))
        enough = np.flatnonzero(np.bincount(place[some], minlength=SIGNATURES) >= min(3, max(1, bounds[c] // 2)))
        found.append(mix(total[enough] ^ mix(enough.astype(np.uint64) + np.uint64(c << 32))))
    return np.concatenate(found)


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, offsets, data in slices(texts):
        text, hashes = shingles(find_words(offsets, data), words)
        begin = np.searchsorted(text, np.arange(len(offsets)))
        for a, b in zip(begin, begin[1:]):
            yield np.unique(hashes[a:b])


def _described(words: int, percent: int):
    def describe(texts: pa.Array) -> pa.Array:
        size, one, two, signs = [], [], [], []
        for s in _sets(texts, words):
            size.append(len(s))
            one.append(np.add.reduce(mix(s)) if len(s) else np.uint64(0))
            two.append(np.add.reduce(mix(~s)) if len(s) else np.uint64(0))
            signs.append(signatures(s, percent).view(np.int64) if len(s) else np.zeros(0, np.int64))
        ends = pa.array(np.cumsum([0, *map(len, signs)]), pa.int32())
        keys = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (one, two)]
        return pa.StructArray.from_arrays(
            [pa.array(size, pa.int32()), *keys, pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *signs]))],
            ["size", "one", "two", "signs"],
        )

    return F.arrow_udf(describe, "struct<size: int, one: bigint, two: bigint, signs: array<bigint>>")


def _as_binary(words: int):
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in _sets(texts, words)], pa.binary())

    return F.arrow_udf(sets, "binary")


class Lists:
    """Inverted lists of some sets: for each shingle, which sets hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        entries = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        order = np.argsort(entries, kind="stable")
        self.entries, self.owner = entries[order], owner[order]

    def holding(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Which sets hold enough of the query's shingles, by DivideSkip.

        The longest of the query's lists are set aside; the others are merged by
        counting. Only sets that the short lists bring within reach of the
        required overlap are looked up in the long ones, by binary search.
        """
        # 100 * both >= percent * (all - both), in whole numbers.
        needed = -(-percent * (len(query) + self.sizes) // (100 + percent))
        least = int(needed.min())
        begin, end = np.searchsorted(self.entries, query, "left"), np.searchsorted(self.entries, query, "right")
        by_length = np.argsort(begin - end, kind="stable")
        n_long = min(int(least / (0.01 * np.log2((end - begin).max(initial=1) + 1) + 1)), least - 1)
        long, short = by_length[:n_long], by_length[n_long:]
        length = (end - begin)[short]
        at = np.repeat(begin[short] - np.cumsum(length) + length, length) + np.arange(length.sum())
        count = np.bincount(self.owner[at], minlength=len(self.sizes))
        reached = np.flatnonzero(count >= needed - n_long)
        for a, b in zip(begin[long], end[long]) if len(reached) else ():
            members = self.owner[a:b]
            if len(members):
                place = np.minimum(np.searchsorted(members, reached), len(members) - 1)
                count[reached] += members[place] == reached
        return reached[count[reached] >= needed[reached]]


def _search(percent: int):
    """Run the queries of each block against its sets; rows are ordered by block, queries (nth 0) first."""

    def answer(asked: list, held: list) -> tuple[np.ndarray, np.ndarray]:
        """Links as stars: each linked text to the smallest id of its component in this block."""
        if not asked or not held:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lists, ids = Lists([s for _, s in held]), np.array([i for i, _ in held])
        group, queries, found_in = np.arange(len(held)), [], []
        for i, s in asked:
            groups = np.unique(group[lists.holding(s, percent)])
            if len(groups):
                queries.append(i)
                found_in.append(groups[0])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
        nodes = np.concatenate((ids, np.array(queries, np.int64)))
        group = np.concatenate((group, group[np.array(found_in, np.int64)]))
        smallest = np.full(len(held), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, nodes)
        linked = nodes != smallest[group]
        return nodes[linked], smallest[group[linked]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, asked, held, links = None, [], [], []
        for batch in batches:
            for *block, nth, doc, content in zip(*(batch.column(c).to_pylist() for c in ("cell", "i", "j", "nth", "doc", "content"))):
                if block != key:
                    links.append(answer(asked, held))
                    key, asked, held = block, [], []
                (held if nth else asked).append((doc, np.frombuffer(content, np.uint64)))
        links.append(answer(asked, held))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([link[k] for link in links]), pa.int64()) for k in (0, 1)], ["a", "b"])

    return search


def _links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the queries and the texts of each cell.

    ``members`` has ``cell, doc, asks``: queries where ``asks``, else texts to
    find. A cell's queries and texts are dealt into blocks, and every block of
    queries meets every block of texts in one task.
    """
    blocks = [F.ceil(F.count_if(x) / BLOCK).cast("int").alias(n) for x, n in ((F.col("asks"), "n_i"), (~F.col("asks"), "n_j"))]
    many = members.groupBy("cell").agg(*blocks, F.min("doc").alias("low"), F.max("doc").alias("high")).where("n_i > 0 and n_j > 0 and low < high")
    members = members.join(many.select("cell", "n_i", "n_j"), "cell")
    wanted = members.select("doc").distinct()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    sets = texts.join(wanted, "doc", "left_semi").select("doc", _as_binary(words)("text").alias("content"))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    asked = members.where("asks").select("cell", F.pmod(F.hash("doc"), "n_i").alias("i"), every("n_j").alias("j"), F.lit(0).alias("nth"), "doc")
    held = members.where("not asks").select("cell", every("n_i").alias("i"), F.pmod(F.hash("doc"), "n_j").alias("j"), F.lit(1).alias("nth"), "doc")
    rows = asked.union(held).join(sets, "doc").repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j", "nth")
    return rows.mapInArrow(_search(percent), "a bigint, b bigint")


def similar_texts(df: DataFrame, doc_id: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``df``.

    Two texts link when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; a component is named by its smallest
    id. A text with fewer words is one shingle. Null texts and texts without
    words have no shingles and link with nothing, so each is its own component.
    Ids are whole numbers; rows with a null id have a null component, and rows
    that repeat an id share its component.
    """
    checkpoint_root(df.sparkSession)
    texts = df.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    described = texts.select("doc", _described(words, percent)("text").alias("x")).select("doc", "x.*").checkpoint()
    # Copies collapse before the shuffle; one text stands for each set.
    firsts = (
        described.where("size > 0 and doc is not null")
        .groupBy("one", "two")
        .agg(F.min(F.struct("doc", "signs")).alias("first"))
        .select("one", "two", F.col("first.doc").alias("first"), "first.signs")
        .checkpoint()
    )
    signed = firsts.select(F.explode("signs").alias("sign"), F.col("first").alias("doc"))
    shared = signed.groupBy("sign").agg(F.min("doc").alias("cell"), F.max("doc").alias("last")).where("cell < last")
    signed = signed.join(shared.select("sign", "cell"), "sign").checkpoint()
    # Each text goes to one cell, that of the smallest text it shares a signature with, which is the query there.
    cells = signed.groupBy("doc").agg(F.min("cell").alias("cell"))
    queries = cells.select("cell", F.col("cell").alias("doc"), F.lit(True).alias("asks")).distinct()
    members = cells.select("cell", "doc", F.lit(False).alias("asks")).union(queries).checkpoint()
    links = _links(texts, members, words, percent).checkpoint()
    group = connect(links)

    # Components still apart that share a signature form a cell, in which the texts of all but the commonest are queries.
    named = signed.join(group.withColumnRenamed("node", "doc"), "doc", "left").select("sign", "doc", F.coalesce("component", "doc").alias("group"))
    apart = named.groupBy("sign").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    near = named.join(apart.select("sign", "low"), "sign").select("doc", "group", "low").distinct().checkpoint()
    cells = connect(near.select(F.col("group").alias("a"), F.col("low").alias("b")))
    members = near.select("doc", "group").distinct().join(cells.withColumnsRenamed({"node": "group", "component": "cell"}), "group")
    main = members.groupBy("cell").agg(F.mode("group").alias("main"))
    asks = F.explode(F.when(F.col("group") == F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
    members = members.join(main, "cell").select("cell", "doc", asks.alias("asks")).checkpoint()
    group = connect(links.union(_links(texts, members, words, percent)))

    named = firsts.join(group, firsts["first"] == group["node"], "left").select("one", "two", F.coalesce("component", "first").alias("component"))
    return described.join(named, ["one", "two"], "left").select(
        F.col("doc").alias(doc_id),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc")).alias("component_id"),
    )
