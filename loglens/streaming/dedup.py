"""Drop repeated messages from a stream with bounded state.

A producer retry sends the same key and value again. Per (key, value) the
earliest copy (by broker time, then partition, then offset) is kept and
copies seen while its state lives are dropped. State expires ``horizon``
after the kept copy's broker time, driven by a watermark, so it stays
bounded however long the stream runs. Messages without a key are passed
through untouched.

Messages are grouped by a hash bucket of (key, value) rather than by the
message itself, so each call of the grouped function handles many messages
at once with vectorised pandas code. A bucket's state lists the 128-bit
digests of its kept messages and their broker times; entries older than the
watermark allows are pruned whenever the bucket is touched. An event-time
timeout would prune idle buckets too, but with it Spark drops late messages,
which may be the only copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DEDUP_COLUMNS = ["partition", "offset", "key", "value", "timestamp"]
DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
_STATE_SCHEMA = T.StructType(
    [
        T.StructField("digests", T.ArrayType(T.BinaryType())),
        T.StructField("kept_ms", T.ArrayType(T.LongType())),
    ]
)
_ORDER = ["timestamp", "partition", "offset"]
# Messages are spread over this many state groups.
DEDUP_BUCKETS = 1024


def _horizon_ms(horizon: str) -> int:
    amount, unit = horizon.split()
    factor = {"second": 1_000, "minute": 60_000, "hour": 3_600_000}[unit.rstrip("s")]
    return int(float(amount) * factor)


def _keep_first(horizon_ms: int):
    """The grouped function; its helpers live inside it so it ships to Python workers whole."""

    def message_digest(key: bytes, value: bytes) -> bytes:
        # 128-bit digest of the exact key and value bytes (length-prefixed key).
        h = hashlib.blake2b(digest_size=16)
        h.update(len(key).to_bytes(8, "big"))
        h.update(key)
        h.update(value)
        return h.digest()

    def live_entries(state: GroupState) -> dict:
        # The bucket's kept digests whose horizon has not yet passed the watermark.
        if not state.exists:
            return {}
        digests, kept = state.get
        watermark = state.getCurrentWatermarkMs()
        return {d: k for d, k in zip(digests, kept) if k + horizon_ms > watermark}

    def save(state: GroupState, live: dict) -> None:
        if not live:
            state.remove()
            return
        state.update((list(live.keys()), list(live.values())))

    def keep(bucket: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        live = live_entries(state)
        # The earliest copy of every message in this batch, chunk by chunk, so
        # only one row per distinct message is ever held.
        best = None
        for chunk in chunks:
            if chunk.empty:
                continue
            chunk = chunk.assign(
                _digest=[message_digest(k, v) for k, v in zip(chunk["key"], chunk["value"])]
            )
            merged = chunk if best is None else pd.concat([best, chunk], ignore_index=True)
            best = merged.sort_values(order, kind="mergesort").drop_duplicates("_digest")
        if best is None:
            save(state, live)
            return
        fresh = best[~best["_digest"].isin(live.keys())]
        for digest, ts in zip(fresh["_digest"], fresh["timestamp"]):
            live[digest] = pd.Timestamp(ts).value // 1_000_000
        save(state, live)
        if not fresh.empty:
            yield fresh[columns]

    order = list(_ORDER)
    columns = list(DEDUP_COLUMNS)
    return keep


def dedup_messages(messages: DataFrame, horizon: str = "10 minutes", buckets: int = DEDUP_BUCKETS) -> DataFrame:
    """Keyed messages deduplicated within ``horizon`` of broker time; unkeyed ones all kept.

    Runs on a stream (append mode) or, as a one-batch stream, on a table.
    Within a batch the earliest copy wins; across batches a copy is dropped
    while the kept copy's state lives, that is, until the watermark passes
    its broker time plus ``horizon``.

    ``buckets`` bounds how many tasks share the work of a micro-batch; make
    it a few times the cluster's cores for large topics. State is kept per
    bucket, so a query restarted from its checkpoint must use the same value.
    """
    cols = messages.select(*DEDUP_COLUMNS)
    keyed = (
        cols.where(F.col("key").isNotNull())
        .withColumn("_bucket", F.pmod(F.xxhash64("key", "value"), F.lit(buckets)))
        .withWatermark("timestamp", horizon)
    )
    kept = keyed.groupBy("_bucket").applyInPandasWithState(
        _keep_first(_horizon_ms(horizon)),
        outputStructType=DEDUP_SCHEMA,
        stateStructType=_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    unkeyed = cols.where(F.col("key").isNull())
    return kept.unionByName(unkeyed)
