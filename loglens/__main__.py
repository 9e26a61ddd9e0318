"""Command line: ``python -m loglens <command>``.

``ingest``       reads every ``*.log`` file directly inside each application
                 folder under ``--logs``, writes rejected lines to
                 ``--rejects`` and publishes numbered records to ``--topic``
                 on ``--servers`` (or to the Parquet folder ``--out``).
``ingest-file``  the same for one file, strictly: any undated line fails the
                 run before anything is published.
``inspect``      prints the topic's keys and values as text, from the
                 earliest offset, for ``--seconds``.
``watch``        runs a detector over the topic (or a folder of message
                 files): ``skew``, ``durations``, ``outliers``, ``capture``
                 or ``scores`` (with ``--model``); results go to ``--out``,
                 offsets and state to ``--checkpoint``.
``train``        trains the duration classifier on an exported dataset
                 (CSV with a header), prints the hold-out error and saves
                 the model to ``--model``.
``run``          runs one job over a folder of tables and writes its result
                 as Parquet to ``--out``.
``list``         prints the names of the jobs ``run`` knows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import model as classifier
from loglens.operators.messages import message_text
from loglens.plans import capture, detect, files, ingest, learning, topic
from loglens.session import build_session
from loglens.sinks import show_stream
from loglens.sources.messages import read_kafka_stream, stream_message_files
from loglens.sources.staged import read_dataset_csv
from loglens.streaming.runner import run_for, start_append_to_table, start_complete_to_table

_MODULES = (ingest, topic, detect, files, capture, learning)
WATCH_JOBS = ("skew", "durations", "outliers", "capture", "scores")


def jobs() -> dict:
    """Every public job function ``(spark, data_dir)`` of the plans modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _message_source(spark: SparkSession, args) -> DataFrame:
    if args.messages:
        return stream_message_files(spark, args.messages, max_files_per_trigger=args.max_files)
    return read_kafka_stream(spark, args.servers, args.topic, max_offsets_per_trigger=args.max_offsets)


def _watch(spark: SparkSession, args) -> None:
    messages = _message_source(spark, args)
    trigger = {"available_now": args.drain, "processing_time": None if args.drain else args.trigger}
    if args.job == "capture":
        capture.capture_dataset(
            messages, args.out, args.seconds, watermark=args.watermark, processing_time=trigger["processing_time"]
        )
        return
    if args.job == "skew":
        result = detect.skew_stream(messages, args.watermark)
    else:
        result = detect.duration_stream(messages, args.watermark)
        if args.job == "outliers":
            result = result.where("outlier")
        elif args.job == "scores":
            result = classifier.score_durations(classifier.load_model(args.model), result)
    if args.watermark:
        query = start_append_to_table(result, args.out, args.checkpoint, **trigger)
    else:
        query = start_complete_to_table(result, args.out, args.checkpoint, **trigger)
    run_for(query, args.seconds)


def _train(spark: SparkSession, args) -> None:
    dataset = read_dataset_csv(spark, args.dataset)
    rows = classifier.with_split(classifier.training_rows(dataset))
    if rows.where("part = 'train'").isEmpty():
        raise SystemExit("The dataset has no rows to train on.")
    trained = learning.train_and_save(rows, args.model, preview=args.preview)
    print(f"train rows {trained.train_rows}, test rows {trained.test_rows}, test error {trained.test_error}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="loglens")
    sub = p.add_subparsers(dest="command", required=True)

    p_ingest = sub.add_parser("ingest", help="publish a log folder as keyed JSON messages")
    p_ingest.add_argument("--logs", required=True)
    p_ingest.add_argument("--rejects", required=True)
    p_file = sub.add_parser("ingest-file", help="publish one log file, failing on any undated line")
    p_file.add_argument("--file", required=True)
    for q in (p_ingest, p_file):
        q.add_argument("--topic")
        q.add_argument("--servers")
        q.add_argument("--out")

    p_inspect = sub.add_parser("inspect", help="print the topic's messages as text")
    p_watch = sub.add_parser("watch", help="run a detector over the topic")
    p_watch.add_argument("--job", choices=WATCH_JOBS, required=True)
    p_watch.add_argument("--out", required=True)
    p_watch.add_argument("--checkpoint")
    p_watch.add_argument("--model")
    p_watch.add_argument("--watermark")
    p_watch.add_argument("--trigger", default="5 seconds")
    p_watch.add_argument("--drain", action="store_true", help="process what is there, then stop")
    for q in (p_inspect, p_watch):
        q.add_argument("--servers")
        q.add_argument("--topic")
        q.add_argument("--messages", help="a folder of message Parquet files instead of Kafka")
        q.add_argument("--max-files", type=int, default=None)
        q.add_argument("--max-offsets", type=int, default=None)
        q.add_argument("--seconds", type=float, default=None)
    p_inspect.add_argument("--untruncated", action="store_true")

    p_train = sub.add_parser("train", help="train the duration classifier on an exported dataset")
    p_train.add_argument("--dataset", required=True)
    p_train.add_argument("--model", required=True)
    p_train.add_argument("--preview", type=int, default=20)

    p_run = sub.add_parser("run", help="run one job over a folder of tables")
    p_run.add_argument("job")
    p_run.add_argument("--data", required=True)
    p_run.add_argument("--out", required=True)
    sub.add_parser("list", help="list the jobs")
    return p


def main(argv: list[str] | None = None) -> int:
    p = parser()
    args = p.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    if args.command in ("inspect", "watch") and not args.messages and not (args.servers and args.topic):
        p.error("give --messages, or --servers and --topic")
    if args.command == "watch" and args.job != "capture" and not args.checkpoint:
        p.error("--checkpoint is required")
    if args.command == "watch" and args.job == "scores" and not args.model:
        p.error("--model is required for scores")
    existing = SparkSession.getActiveSession()
    spark = existing or build_session("loglens")
    if args.command == "ingest":
        ingest.ingest_log_folder(spark, args.logs, args.topic, args.servers, args.rejects, folder=args.out)
    elif args.command == "ingest-file":
        ingest.publish_log_file(spark, args.file, servers=args.servers, topic=args.topic, folder=args.out)
    elif args.command == "inspect":
        query = show_stream(message_text(_message_source(spark, args)), truncate=not args.untruncated)
        run_for(query, args.seconds)
    elif args.command == "watch":
        _watch(spark, args)
    elif args.command == "train":
        _train(spark, args)
    else:
        known = jobs()
        if args.job not in known:
            p.error(f"unknown job {args.job!r}; see 'python -m loglens list'")
        known[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

