"""Jobs that look for patterns in log files, against SQL restatements and plain computations."""

import datetime as dt
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from loglens.operators import kinds, reports, traces
from loglens.operators.isolation import isolation_scores
from loglens.operators.kinds import failure_precursors, unusual_sequences
from loglens.operators.shifts import rate_shifts, shift_points
from loglens.operators.slow_stages import daily_summaries, quantile_history
from loglens.plans import files
from loglens.plans.pattern_sql import EXECUTOR_PERIODS, PATTERN_QUERIES
from loglens.session import materialize
from tests.frames import diff, duck, spark_rows, sql_rows


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(PATTERN_QUERIES))
def test_pattern_job_matches_restatement(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    columns, actual = spark_rows(getattr(files, name)(spark, data_dir))
    expected = sql_rows(duck(data_dir), PATTERN_QUERIES[name], columns)
    assert actual == expected, f"{sum(actual.values())} rows vs {sum(expected.values())}\n" + diff(expected, actual)
    assert actual or folder == "odd_dir"


def cut_plainly(x):
    """Shifts by the rule itself, in exact fractions: (number of leading counts) after which the rate changes."""
    n, total = len(x), sum(x)
    if n < 2:
        return []
    away = [abs(n * sum(x[:k]) - k * total) for k in range(1, n)]
    k = away.index(max(away)) + 1
    if Fraction(max(away)) ** 2 <= Fraction("1.85") * n * (n * sum(v * v for v in x) - total**2):
        return []
    return cut_plainly(x[:k]) + [k] + [k + c for c in cut_plainly(x[k:])]


@pytest.mark.parametrize("scale", [1, 10**9])
def test_shift_points_follow_the_rule_at_any_size(scale):
    random = np.random.default_rng(3)
    for _ in range(30):
        rates = np.repeat(random.integers(0, 30, 4), random.integers(1, 40, 4))
        x = random.poisson(rates) * scale
        assert shift_points(x) == cut_plainly([int(v) for v in x])


def test_lasting_shifts_are_found_and_single_spikes_are_not(spark):
    start = dt.datetime(2026, 3, 2)
    counts = {"steady": [5] * 40, "spike": [5] * 20 + [60] + [5] * 19, "rises": [2] * 20 + [9] * 20, "late": [0] * 30 + [4] * 10, None: [1] * 40}
    rows = [(name, start + dt.timedelta(minutes=10 * i, seconds=j)) for name, x in counts.items() for i, n in enumerate(x) for j in range(n)]
    got = {tuple(r) for r in rate_shifts(spark.createDataFrame(rows, "component string, ts timestamp")).collect()}
    assert got == {("rises", start + dt.timedelta(minutes=200), 2.0, 9.0), ("late", start + dt.timedelta(minutes=300), 0.0, 4.0)}
    assert rate_shifts(spark.createDataFrame([], "component string, ts timestamp")).collect() == []


def test_component_rate_shifts_equal_the_rule_on_log_lines(spark, medium_dir):
    lines = files.records_once(spark, medium_dir, "ts", "component").where("ts >= '2000-01-01'").toPandas()
    slots = lines["ts"].astype("datetime64[s]").astype("int64") // 600
    expected = set()
    for component, own in slots.groupby(lines["component"]):
        x = np.bincount(own - slots.min(), minlength=slots.max() - slots.min() + 1)
        expected |= {(component, int(k + slots.min()) * 600) for k in cut_plainly(x.tolist())}
    found = files.component_rate_shifts(spark, medium_dir).selectExpr("component", "unix_seconds(shift_time)")
    assert {tuple(r) for r in found.collect()} == expected


def test_quantiles_of_every_period_stay_within_one_percent_of_the_ranks(spark):
    random = np.random.default_rng(4)
    day = dt.datetime(2026, 3, 1)
    rows = [(day + dt.timedelta(days=int(d)), float(s)) for d in (0, 1, 2, 9, 40) for s in random.exponential(50 * (d + 1), 5000).round()]
    summaries = daily_summaries(spark.createDataFrame(rows, "end_time timestamp, duration double"))
    got = quantile_history(summaries).collect()
    assert len(got) == 5 * 3
    for r in got:
        own = np.sort([s for t, s in rows if 0 <= (r.last_day - t.date()).days < r.days])
        assert r.runs == len(own)
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low, high = np.searchsorted(own, value, "left") + 1, np.searchsorted(own, value, "right")
            assert low <= high and low - 0.01 * len(own) <= np.ceil(q * len(own)) <= high + 0.01 * len(own)


def test_an_extreme_row_is_among_the_most_unusual(spark):
    random = np.random.default_rng(5)
    rows = [(i, *map(int, random.poisson((40, 6, 2)))) for i in range(30_000)]
    top = [10 * max(r[i] for r in rows) for i in (1, 2, 3)]
    table = spark.createDataFrame([*rows, (-1, *top)], "id long, a long, b long, c long")
    got = isolation_scores(table, ["id"], ["a", "b", "c"]).toPandas()
    assert got["score"].between(0, 1).all()
    assert (got["score"] >= got.set_index("id")["score"][-1]).mean() <= 0.01
    assert got.groupby(["a", "b", "c"])["score"].nunique().max() == 1
    again = isolation_scores(table.repartition(5), ["id"], ["a", "b", "c"]).toPandas()
    assert got.set_index("id")["score"].equals(again.set_index("id")["score"].reindex(got["id"]))
    assert isolation_scores(table.limit(0), ["id"], ["a", "b", "c"]).collect() == []


def test_a_file_cut_into_parts_keeps_its_sequence(spark):
    rows = [(f, n, "net", p) for f, text in (("a", "xyxyxzxyxy" * 9), ("b", "x"), ("c", "yx")) for n, p in zip(range(1, 999, 3), text)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, component string, pattern string")
    whole = {tuple(r) for r in unusual_sequences(lines, length=7).collect()}
    cut = {tuple(r) for r in unusual_sequences(lines, length=7, span=4).collect()}
    assert {r[:5] + r[6:] for r in whole} == {r[:5] + r[6:] for r in cut}
    assert {r[0] for r in whole} == {"a", "c"} and sum(r[4] for r in whole) == 90


def test_executor_periods_count_what_was_logged(spark, medium_dir):
    columns, actual = spark_rows(files.unusual_executor_periods(spark, medium_dir).drop("score"))
    expected = sql_rows(duck(medium_dir), EXECUTOR_PERIODS, columns)
    assert actual == expected, diff(expected, actual)


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_errors_ahead_are_found_across_stretches_without_a_table_of_seconds(spark):
    start = dt.datetime(2026, 3, 2)
    at = {"close": 3599, "same second": 3600, "minute": 3540, "too early": 3539, "after": 3601}
    rows = [("f", start + dt.timedelta(seconds=s), "INFO", "c", p) for p, s in at.items()]
    rows += [("f", start + dt.timedelta(seconds=3600), "ERROR", "c", "error"), ("other", start + dt.timedelta(seconds=3590), "INFO", "c", "elsewhere")]
    got = failure_precursors(spark.createDataFrame(rows, "source_file string, ts timestamp, level string, component string, pattern string"))
    assert {(r.pattern, r.lines, r.forerunners) for r in got.collect()} == {("close", 1, 1), ("minute", 1, 1)}
    assert "sequence(" not in plan_of(got)


def test_common_transitions_are_not_gathered_by_kind(spark):
    lines = spark.range(2000).selectExpr("'f' source_file", "id line_no", "'c' component", "if(id % 100 = 7, 'rare', 'common') pattern")
    got = unusual_sequences(lines)
    assert "LeftAnti" in plan_of(got) and sum(r.transitions for r in got.collect()) == 1999


def test_errors_ahead_are_looked_up_in_one_pass_over_the_lines(spark, medium_dir, monkeypatch):
    written = []
    monkeypatch.setattr(kinds, "materialize", lambda df, name: written.append(plan_of(df)) or materialize(df, name))
    assert files.failure_precursors(spark, medium_dir).count() > 0
    assert [plan.count("FileScan parquet") for plan in written] == [1]
    # Texts are sorted once to find repeats, then only counts by second are.
    assert written[0].count("+- Sort [") == 2


def test_repeated_lines_count_once_wherever_they_are_counted(spark, tmp_path, monkeypatch):
    # Log lines made up for the test: three idle ones before an error, one after it, shipped twice.
    text = ["59:58 INFO Runner: Idle"] * 3 + ["59:59 ERROR Runner: Lost", "59:59 INFO Runner: Idle"]
    rows = [("/logs/a/b.log", n, f"26/03/02 10:{t}") for n, t in enumerate(text, 1)] + [("/logs/a/b.log", 6, "")]
    spark.createDataFrame(rows * 2, "source_file string, line_no long, value string").write.parquet(f"{tmp_path}/log_lines.parquet")
    monkeypatch.setattr(reports, "NEIGHBOURS", 2)
    assert [tuple(r) for r in files.failure_precursors(spark, str(tmp_path)).collect()] == [("Runner", "Idle", 4, 3, 1.25)]


def test_lines_without_time_level_or_component_still_count(spark):
    at = dt.datetime(2026, 3, 2, 1)
    rows = [("f", at, None, None, "p"), ("f", None, "INFO", None, "p"), (None, at, "INFO", None, "p"), ("f", at + dt.timedelta(seconds=1), "ERROR", "c", "p")]
    lines = spark.createDataFrame(rows, "source_file string, ts timestamp, level string, component string, pattern string")
    assert [tuple(r)[:4] for r in failure_precursors(lines).collect()] == [(None, "p", 3, 1)]
    assert failure_precursors(lines.limit(0)).collect() == []


def test_text_of_records_is_shuffled_once_to_find_stack_traces(spark, medium_dir, monkeypatch):
    written = []
    monkeypatch.setattr(traces, "materialize", lambda df, name: written.append(df) or materialize(df, name))
    found = files.stack_trace_assembly(spark, medium_dir).count()
    (kept,) = written
    assert plan_of(kept).count("Exchange hashpartitioning") == 1
    assert found <= kept.where("_accepted").count() < files.records(spark, medium_dir).count() / 5


@pytest.mark.parametrize("neighbours", [1, 2, 3, 1000])
def test_stack_traces_go_on_in_the_next_part_of_a_file(spark, monkeypatch, neighbours):
    # Log lines made up for the test; each comes twice.
    at = "26/03/02 10:00:00 INFO Runner:"
    text = ["banner", f"{at} one", "", f"{at} two", "", "java.io.IOException: x\r", "\r", "\tat y", f"{at} three", f"{at} four", "\tat z", None]
    rows = [(f, n, t) for f in ("a", None) for n, t in enumerate(text, 1)] + [("b", 1, "banner"), ("c", 1, f"{at} alone")]
    lines = spark.createDataFrame(rows * 2, "source_file string, line_no long, value string")
    monkeypatch.setattr(reports, "NEIGHBOURS", neighbours)
    got = traces.assemble_stack_traces(lines, 3).select("source_file", "line_no", "content", "trace", "trace_lines")
    expected = [(4, "two", "java.io.IOException: x\n\tat y", 2), (10, "four", "\tat z", 1)]
    assert Counter(tuple(r) for r in got.collect()) == Counter((f, *r) for f in ("a", None) for r in expected)
    assert traces.assemble_stack_traces(lines.limit(0)).collect() == []
