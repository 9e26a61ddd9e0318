"""Structuring raw lines: edge cases of tokens, times and components."""

import datetime as dt

import pytest

from loglens.operators.parse import BadLogLine, classify_lines, number_lines, parse_logs, parse_strict, rejected_lines


def lines_df(spark, values, source="/logs/app_1/c_1.log"):
    rows = [(source, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


def one(spark, value):
    rows = parse_logs(lines_df(spark, [value])).collect()
    return rows[0] if rows else None


def test_crlf_and_colons_in_content(spark):
    r = one(spark, "24/01/01 00:00:01 INFO a.B: x: y\r")
    assert (r.level, r.component, r.content) == ("INFO", "a.B", "x: y")
    assert r.ts == dt.datetime(2024, 1, 1, 0, 0, 1)


def test_inner_and_trailing_spaces_survive(spark):
    assert one(spark, "24/01/01 00:00:01 INFO a.B: x  y ").content == "x  y "


def test_component_loses_last_character_whatever_it_is(spark):
    assert one(spark, "24/01/01 00:00:01 INFO Main started").component == "Mai"


def test_four_tokens_give_empty_content(spark):
    r = one(spark, "24/01/01 00:00:01 INFO a.B:")
    assert (r.component, r.content) == ("a.B", "")


def test_unpadded_fields(spark):
    assert one(spark, "24/1/2 3:4:5 INFO a: x").ts == dt.datetime(2024, 1, 2, 3, 4, 5)


@pytest.mark.parametrize(
    "yy, year", [("69", 1969), ("70", 1970), ("99", 1999), ("00", 2000), ("68", 2068), ("5", 2005)]
)
def test_two_digit_year_pivot(spark, yy, year):
    assert one(spark, f"{yy}/03/01 00:00:00 INFO a: x").ts.year == year


def test_leap_day_in_shifted_century(spark):
    assert one(spark, "72/02/29 12:00:00 INFO a: x").ts == dt.datetime(1972, 2, 29, 12, 0, 0)


@pytest.mark.parametrize(
    "value, reason",
    [
        ("26/02/30 00:00:00 INFO a: x", "bad_time"),
        ("26/01/01 24:00:00 INFO a: x", "bad_time"),
        ("26/01/01 00:00:60 INFO a: x", "bad_time"),
        ("26/01/01 00:60:00 INFO a: x", "bad_time"),
        ("26/13/01 00:00:00 INFO a: x", "bad_time"),
        ("2026/01/01 00:00:00 INFO a: x", "bad_time"),
        ("\tat io.example.Foo.bar(Foo.java:10)", "short"),
        ("java.io.IOException: fetch failed", "short"),
        ("", "short"),
        ("\r", "short"),
        ("26/01/01 00:00:00 INFO", "short"),
        ("26/01/01  00:00:00 INFO a: x", "bad_time"),
    ],
)
def test_rejects_with_reason(spark, value, reason):
    rows = rejected_lines(lines_df(spark, [value])).collect()
    assert [r.reason for r in rows] == [reason]
    assert parse_logs(lines_df(spark, [value])).count() == 0


def test_accepted_plus_rejected_is_everything(spark):
    values = ["26/03/02 00:00:01 INFO a: x", "junk", "", "26/02/30 00:00:00 INFO a: x", "26/3/2 1:2:3 WARN b: y"]
    lines = lines_df(spark, values)
    assert parse_logs(lines).count() + rejected_lines(lines).count() == len(values)
    assert classify_lines(lines).count() == len(values)


def test_non_ascii_kept(spark):
    assert one(spark, "26/03/02 00:00:01 INFO a: pfad /tmp/grüße/日志").content == "pfad /tmp/grüße/日志"


def test_numbering_continues_across_files_in_path_order(spark):
    rows = [
        ("/logs/a/x.log", 1, "26/03/02 00:00:01 INFO a: one"),
        ("/logs/a/x.log", 2, "not dated"),
        ("/logs/a/x.log", 3, "26/03/02 00:00:02 INFO a: three"),
        ("/logs/b/y.log", 1, "26/03/02 00:00:03 INFO a: four"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, value string")
    got = sorted((r.source_file, r.line_no, r.line_id) for r in number_lines(parse_logs(lines)).collect())
    assert got == [("/logs/a/x.log", 1, 1), ("/logs/a/x.log", 3, 2), ("/logs/b/y.log", 1, 3)]


def test_dense_numbering_with_one_huge_file_and_repeats(spark):
    rows = [("/logs/big/f.log", i, f"26/03/02 00:00:01 INFO a: {i}") for i in range(1, 3001)]
    rows += [("/logs/big/f.log", 7, "26/03/02 00:00:01 INFO a: 7")]
    rows += [(f"/logs/s{k}/g.log", 1, "26/03/02 00:00:01 INFO a: s") for k in range(20)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, value string").repartition(5)
    got = number_lines(parse_logs(lines)).collect()
    ids = sorted(r.line_id for r in got)
    assert ids == list(range(1, len(rows) + 1))
    expected = sorted((r[0], r[1]) for r in rows)
    by_id = [(r.source_file, r.line_no) for r in sorted(got, key=lambda r: r.line_id)]
    assert by_id == expected


def test_strict_parse_fails_on_first_bad_line(spark):
    lines = lines_df(spark, ["26/03/02 00:00:01 INFO a: x", "  at frame", "also bad"])
    with pytest.raises(BadLogLine, match="line 2"):
        parse_strict(lines)


def test_strict_parse_numbers_every_line(spark):
    lines = lines_df(spark, ["26/03/02 00:00:01 INFO a: x", "26/03/02 00:00:02 INFO a: y"])
    assert [r.line_id for r in parse_strict(lines).orderBy("line_id").collect()] == [1, 2]


def test_a_time_is_read_with_one_search_for_a_pattern(spark):
    plan = parse_logs(lines_df(spark, ["24/01/01 00:00:01 INFO a.B: x"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and "regexp_replace" not in plan
