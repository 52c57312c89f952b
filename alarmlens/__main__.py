"""Run a job from the command line.

Batch jobs and one-shot queries, by module path:

    python -m alarmlens run plans.counts.all_alarm_counts --data /data/alarms --out /out/counts
    python -m alarmlens run plans.replay.late_data_replay --data /data/alarms --show 20

The job is any function ``(spark, data_dir) -> DataFrame`` in ``plans`` or
``streaming``. With ``--out`` the result is written as Parquet to that new
folder (an existing one is an error); otherwise ``--show`` rows are printed.

The counting streams, over JSON alarm messages landing in a folder:

    python -m alarmlens stream --route equipment --messages /landing --bindings /data/alarms --out /out/eq

Event time with the count-based watermark and late output by default;
``--processing-time`` counts in windows of the wall clock instead. Messages are
Parquet files of the message table, or with ``--text`` plain JSON lines. The job
runs until stopped, or with ``--available-now`` until it has read what has landed.
"""

from __future__ import annotations

import argparse
import importlib

from alarmlens.session import build_session


def _job(path: str):
    module_name, _, func_name = path.rpartition(".")
    if not module_name.startswith(("plans.", "streaming.")):
        raise SystemExit("job must be a function in alarmlens.plans or alarmlens.streaming")
    module = importlib.import_module(f"alarmlens.{module_name}")
    return getattr(module, func_name)


def _session(args):
    return build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)


def _run(args) -> None:
    spark = _session(args)
    result = _job(args.job)(spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def _stream(args) -> None:
    from alarmlens.operators.routing import default_bindings
    from alarmlens.sources import tables
    from alarmlens.sources.messages import read_alarm_stream
    from alarmlens.sources.text import read_text_stream
    from alarmlens.streaming import clock, counts

    spark = _session(args)
    options = {"maxFilesPerTrigger": str(args.max_files)} if args.max_files else {}
    messages = read_text_stream(spark, args.messages, **options) if args.text else read_alarm_stream(spark, args.messages, **options)
    routes = None if args.route == "all" else (args.route,)
    bindings = tables.bindings(spark, args.bindings) if args.bindings else default_bindings(spark)
    run, start = counts.run_exact_count_stream, counts.start_exact_count_stream
    if args.processing_time:
        run, start = clock.run_counts, clock.start_counts
    if args.available_now:
        run(messages, bindings, args.out, routes=routes)
    else:
        start(messages, bindings, args.out, routes=routes, every=args.every).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m alarmlens", description="Alarm analytics jobs on Spark")
    parser.add_argument("--master", help="Spark master, such as local[8]; default from spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate tables, if the cluster sets none")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one batch job or one-shot query")
    run.add_argument("job", help="module path of the job, such as plans.counts.all_alarm_counts")
    run.add_argument("--data", required=True, help="folder holding the alarm tables")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.set_defaults(handler=_run)

    stream = sub.add_parser("stream", help="run a counting stream over landing JSON messages")
    stream.add_argument("--route", choices=("equipment", "power_grid", "battery", "all"), default="all")
    stream.add_argument("--messages", required=True, help="folder where message files land")
    stream.add_argument("--text", action="store_true", help="the files hold plain JSON text, one message per line")
    stream.add_argument("--bindings", help="folder holding the bindings table, if not the built-in ones")
    stream.add_argument("--out", required=True, help="folder for results, late output, quarantine and state")
    stream.add_argument("--every", default="10 seconds", help="trigger interval")
    stream.add_argument("--max-files", type=int, help="files per micro-batch")
    stream.add_argument("--processing-time", action="store_true", help="windows of the wall clock")
    stream.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    stream.set_defaults(handler=_stream)

    args = parser.parse_args(argv)
    args.handler(args)


if __name__ == "__main__":
    main()
