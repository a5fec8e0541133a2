"""Run one pumpsight job from the command line and write its result as Parquet.

    python -m pumpsight list
    python -m pumpsight <job> <tables_dir> <output_dir> [--master local[8]]

The output folder must not exist yet. ``spark.checkpoint.dir`` (for work tables,
models and stream checkpoints) comes from the Spark configuration.
"""

from __future__ import annotations

import argparse
import sys

from .session import build_session


def job_table() -> dict:
    """Job name -> function of (spark, tables_dir)."""
    from .plans import clean, current, exports, fleet, loads, stand_tests, stored_scores, training
    from .streaming import exports as sx
    from .streaming import readings as sr
    from .streaming import stateful as ss
    modules = [current, clean, stored_scores, fleet, exports, loads, training, stand_tests, sr, sx, ss]
    table = {}
    for mod in modules:
        for name in dir(mod):
            if name.endswith("_job") and callable(getattr(mod, name)):
                table[name[:-4]] = getattr(mod, name)
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pumpsight", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = job_table()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir or not args.output_dir:
        parser.error("give a known job, a tables folder and an output folder")
    spark = build_session(args.master)
    jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
