"""Command line: run one named batch job over a data folder, or a live job over folders that fill up.

    python -m flowlens list
    python -m flowlens run service_flag_matrix /data/tables --show 20
    python -m flowlens run flow_batch_scoring /data/tables --output /data/verdicts
    python -m flowlens assemble /data/packets /data/sensor /data/checkpoints/flows
    python -m flowlens score /data/sensor /data/live /data/checkpoints/scoring --model /data/models/forest_pipeline

The live jobs run until they are stopped; started again with the same checkpoint, they go on where they were.
"""

from __future__ import annotations

import argparse
import logging
import sys

from flowlens.jobs import BATCH_JOBS
from flowlens.session import build_session
from flowlens.streaming.flows import DEFAULT_LATENESS, run_sensor_file_assembly
from flowlens.streaming.scoring import run_flow_scoring


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flowlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(BATCH_JOBS))
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--output", help="write the result here as Parquet (the path must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    assemble = sub.add_parser("assemble", help="turn packet files into sensor files of flows")
    assemble.add_argument("--lateness", default=DEFAULT_LATENESS, help="how late a packet may arrive")
    score = sub.add_parser("score", help="score the flows of sensor files and log the verdicts")
    score.add_argument("--model", required=True, help="folder of a saved forest")
    for live in (assemble, score):
        live.add_argument("source", help="folder to watch")
        live.add_argument("output", help="folder for the results")
        live.add_argument("checkpoint", help="folder that holds the state of the job")
        live.add_argument("--every", type=float, default=5, metavar="SECONDS",
                          help="how often to look for new files; 0 stops when the current ones are done")
        live.add_argument("--files", type=int, default=None, help="most files to take at once")
    for command in (run, assemble, score):
        command.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(BATCH_JOBS)))
        return 0
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master)
    if args.command != "run":
        options = {"files_per_trigger": args.files, "trigger_seconds": args.every}
        if args.command == "assemble":
            report = run_sensor_file_assembly(spark, args.source, args.output, args.checkpoint, lateness=args.lateness, **options)
        else:
            report = run_flow_scoring(spark, args.source, args.model, args.output, args.checkpoint, source_format="jsonl", **options)
        if "query" in report:
            report["query"].awaitTermination()
        return 0
    result = BATCH_JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
