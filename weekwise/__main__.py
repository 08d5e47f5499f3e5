"""Run one task from the command line.

    python -m weekwise TASK DATA_DIR [--out PATH] [--state PATH] [--show N] [--master URL]

DATA_DIR holds the tables as ``<name>.parquet``. The result is written to PATH
as Parquet when ``--out`` is given, otherwise its first N rows are printed.
State-keeping tasks write their snapshots below ``spark.checkpoint.dir``, which
must name a folder every executor can reach. Tasks that can go on from an earlier
run do so in the folder that ``--state`` names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from weekwise import tasks
from weekwise.streaming import tasks as streaming_tasks


def available() -> dict:
    found = {}
    for module in (tasks, streaming_tasks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main() -> None:
    runnable = available()
    parser = argparse.ArgumentParser(prog="python -m weekwise", description="Run a weekwise task.")
    parser.add_argument("task", choices=sorted(runnable))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--state", help="keep the task's state here and go on from what it holds")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args()
    options = {"state_dir": args.state} if args.state else {}
    if args.state and "state_dir" not in inspect.signature(runnable[args.task]).parameters:
        parser.error(f"{args.task} does not keep state between runs")
    builder = SparkSession.builder.appName(f"weekwise-{args.task}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = runnable[args.task](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
