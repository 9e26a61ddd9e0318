"""The topic codec: decoding never raises, encoding round-trips, quarantine reasons."""

import datetime as dt

from pyspark.sql import functions as F

from loglens.operators.messages import (
    as_binary_messages,
    decode_messages,
    encode_messages,
    good_messages,
    quarantine_messages,
)
from loglens.operators.parse import number_lines, parse_logs


def messages_df(spark, values, keys=None):
    keys = keys or [str(i).encode() for i in range(len(values))]
    rows = [(k, v.encode("utf-8"), 0, i) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(rows, "key binary, value binary, partition int, offset bigint")


GOOD = '{"LineId": "7", "DateTime": "2026-03-02T00:00:07", "Level": "INFO", "Component": "exec.Runner", "Content": "Running task 3.0 in stage 8.0 (TID 3)\\n "}'


def test_good_message_keeps_content_unchanged(spark):
    r = decode_messages(messages_df(spark, [GOOD])).first()
    assert r.content == "Running task 3.0 in stage 8.0 (TID 3)\n "
    assert r.ts == dt.datetime(2026, 3, 2, 0, 0, 7)


def test_broken_and_incomplete_json_give_nulls(spark):
    values = [GOOD[:60], "", "[1, 2]", '"text"', '{"LineId": "1"}', "not json at all"]
    rows = decode_messages(messages_df(spark, values)).orderBy("offset").collect()
    for r in rows[:4] + rows[5:]:
        assert (r.line_id, r.date_time, r.level, r.component, r.content, r.ts) == (None,) * 6
    assert rows[4].line_id == "1" and rows[4].level is None


def test_time_forms(spark):
    times = [
        "2026-03-02T10:00:00",
        "2026-03-02 10:00:00",
        "2026-03-02 10:00:00 UTC",
        "2026-03-02T10:00:00Z",
        "2026-03-02T10:00:00+02:00",
        "2026-02-30T10:00:00",
        "not a time",
        "",
        "2026-3-2T10:00:00",
    ]
    values = [f'{{"LineId": "1", "DateTime": "{t}", "Level": "I", "Component": "c", "Content": "x"}}' for t in times]
    got = [r.ts for r in decode_messages(messages_df(spark, values)).orderBy("offset").collect()]
    ten = dt.datetime(2026, 3, 2, 10, 0, 0)
    assert got == [ten, ten, ten, ten, dt.datetime(2026, 3, 2, 8, 0, 0), None, None, None, None]


def test_quarantine_reasons_and_law(spark):
    values = [
        GOOD,
        GOOD[:40],
        '{"LineId": "1", "DateTime": "2026-03-02T00:00:00", "Component": "c", "Content": "x"}',
        '{"LineId": "1", "DateTime": "bad", "Level": "I", "Component": "c", "Content": "x"}',
    ]
    msgs = messages_df(spark, values)
    bad = {r.offset: r.reason for r in quarantine_messages(msgs).collect()}
    assert bad == {1: "bad_json", 2: "missing_field", 3: "bad_time"}
    assert good_messages(msgs).count() + len(bad) == len(values)


def test_encode_then_decode_gives_records_back(spark):
    rows = [
        ("/logs/a/x.log", 1, '26/03/02 00:00:01 INFO a.B: quote " and backslash \\ and tab\t'),
        ("/logs/a/x.log", 2, "26/03/02 00:00:02 WARN c.D: ünïcödé 日志  two spaces "),
        ("/logs/b/y.log", 1, "70/01/01 00:00:00 INFO reset: clock"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, value string")
    numbered = number_lines(parse_logs(lines))
    payload = as_binary_messages(encode_messages(numbered)).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()
    )
    decoded = decode_messages(payload, keep=())
    back = sorted((int(r.line_id), r.ts, r.level, r.component, r.content) for r in decoded.collect())
    expected = sorted((r.line_id, r.ts, r.level, r.component, r.content) for r in numbered.collect())
    assert back == expected
