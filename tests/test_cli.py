"""The command line lists the jobs and runs one over a data folder."""

from loglens.__main__ import jobs


def test_watch_ingest_file_and_train_from_the_command_line(spark, small_dir):
    import os

    import pytest

    from loglens.__main__ import main
    from loglens.plans.capture import csv_roundtrip
    from loglens.plans.common import labelled_dataset
    from loglens.session import work_path
    from loglens.streaming.runner import read_latest

    base = work_path(spark, "t_cli")
    messages = os.path.join(base, "topic")
    spark.read.parquet(f"{small_dir}/log_messages.parquet").write.parquet(messages)
    for job in ("durations", "outliers", "skew"):
        assert main(["watch", "--job", job, "--messages", messages, "--out", f"{base}/{job}",
                     "--checkpoint", f"{base}/ck_{job}", "--drain"]) == 0
    assert main(["watch", "--job", "skew", "--watermark", "10 minutes", "--messages", messages, "--out", f"{base}/closed",
                 "--checkpoint", f"{base}/ck_closed", "--drain"]) == 0
    closed = spark.read.parquet(f"{base}/closed")
    assert 0 < closed.count() <= read_latest(spark, f"{base}/skew", schema=None).count()
    latest = {job: read_latest(spark, f"{base}/{job}", schema=None) for job in ("durations", "outliers")}
    assert latest["durations"].count() > latest["outliers"].count() > 0

    csv_roundtrip(labelled_dataset(spark, small_dir), f"{base}/dataset")
    assert main(["train", "--dataset", f"{base}/dataset", "--model", f"{base}/model", "--preview", "0"]) == 0
    assert main(["watch", "--job", "scores", "--messages", messages, "--out", f"{base}/scores",
                 "--checkpoint", f"{base}/ck_scores", "--model", f"{base}/model", "--drain"]) == 0
    assert "predicted_outlier" in read_latest(spark, f"{base}/scores", schema=None).columns

    good = os.path.join(base, "good.log")
    with open(good, "w", encoding="utf-8") as fh:
        fh.write("26/03/02 00:00:01 INFO a: one\n26/03/02 00:00:02 INFO a: two\n")
    assert main(["ingest-file", "--file", good, "--out", f"{base}/published"]) == 0
    assert spark.read.parquet(f"{base}/published").count() == 2
    bad = os.path.join(base, "bad.log")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("26/03/02 00:00:01 INFO a: one\n\tat frame\n")
    with pytest.raises(ValueError, match="line 2"):
        main(["ingest-file", "--file", bad, "--out", f"{base}/never"])
    assert not os.path.exists(f"{base}/never")
