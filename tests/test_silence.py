"""Silence alarms across micro-batches and restarts."""

from loglens.plans.files import run_silence_alarms
from loglens.session import work_path

LINES = "source_file string, line_no long, value string"


def line(name, minute, second, content="Idle"):
    return (f"/logs/app/{name}.log", minute * 60 + second, f"26/03/02 10:{minute:02}:{second:02} INFO Runner: {content}")


def test_one_alarm_for_each_silence(spark):
    # Log lines made up for the test: "a" hangs with a task, comes back and goes on; "b" keeps the time moving.
    watched, base = work_path(spark, "t_lines"), work_path(spark, "t_silence")
    run, end = "Running task 1.0 in stage 2.0 (TID 1)", "Finished task 1.0 in stage 2.0 (TID 1)"
    arrivals = [
        [line("a", 0, 1, run), line("a", 0, 1, run), line("a", 0, 5, run.replace("1.0", "3.0")), line("a", 0, 6, end), line("b", 10, 6)],
        [line("b", 10, 7), ("/logs/app/c.log", 1, "70/01/01 00:00:00 INFO Runner: clock reset"), ("/logs/app/c.log", 2, "no date")],
        [line("a", 20, 0), line("a", 31, 0), line("a", 41, 0), line("b", 41, 1)],
        [line("b", 50, 0)],
    ]
    expected = [0, 1, 3, 3]
    for rows, n in zip(arrivals, expected):
        spark.createDataFrame(rows, LINES).write.mode("append").parquet(watched)
        alarms = run_silence_alarms(spark.readStream.schema(LINES).parquet(watched), base)
        assert alarms.count() >= n
    got = sorted((r.source_file[-5], r.last_seen.strftime("%M:%S"), r.alarm_time.strftime("%M:%S"), r.unfinished_tasks) for r in alarms.collect())
    assert got == [("a", "00:06", "10:06", 1), ("a", "20:00", "30:00", 1), ("b", "10:07", "20:07", 0)]
