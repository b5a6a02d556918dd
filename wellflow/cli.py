"""Command-line runner: ``python -m wellflow.cli JOB DATA_DIR OUT`` (or the same
file under ``spark-submit``) runs one job and writes its result as Parquet.

``JOB`` is a job function name from ``wellflow.plans`` or
``wellflow.streaming.jobs`` taking ``(spark, data_dir)``; ``--list`` prints
them. The session comes from the launcher (master, resources, and the shared
``spark.checkpoint.dir`` are set with ``--conf``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import wellflow.plans


def jobs() -> dict:
    """Job name -> function, for every public ``(spark, data_dir)`` function."""
    modules = [importlib.import_module(f"wellflow.plans.{m.name}")
               for m in pkgutil.iter_modules(wellflow.plans.__path__)]
    modules.append(importlib.import_module("wellflow.streaming.jobs"))
    found = {}
    for m in modules:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ == m.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parses the arguments, runs the job and writes its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="wellflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--target", help="folder of a merge or stream to go on from (default: start anew)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        print("\n".join(sorted(table)))
        return 0
    if not (args.job and args.data_dir and args.out) or args.job not in table:
        parser.error("give a job from --list, a data folder and an output folder")
    from wellflow.session import build_session
    from wellflow.tables import counted, row_count
    spark = build_session(app_name=f"wellflow-{args.job}")
    if args.target and "target" not in inspect.signature(table[args.job]).parameters:
        parser.error(f"{args.job} keeps no target folder")
    kept = {"target": args.target} if args.target else {}
    counted(table[args.job](spark, args.data_dir, **kept), "written").write.mode(args.mode).parquet(args.out)
    print(f"{row_count('written')} rows written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
