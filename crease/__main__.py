"""Command line: list the jobs, or run one over a folder of tables.

    python -m crease list
    python -m crease run top_run_scorers /data/cricket --show 10
    python -m crease run feed_to_careers /data/cricket --out /data/out/careers \\
        --checkpoint-dir hdfs:///checkpoints
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crease.plans import batch, streams


def jobs() -> dict:
    """Every public job of ``crease.plans``: functions of (spark, folder)."""
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crease", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None,
                     help="shared folder for checkpoints and written tables")
    run.add_argument("--out", default=None, help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:34} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m crease list'")

    from crease.session import build_session
    shared = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, extra_conf=shared)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
