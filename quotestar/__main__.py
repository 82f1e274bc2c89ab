"""Run one job from the command line.

    python -m quotestar <job> <table folder> [--output PATH] [--show N]

Without --output the first rows are printed; with it the result is written
as Parquet to a new folder (an existing folder is an error, never replaced).

Jobs that write take more: --target names the folder of a standing table or
warehouse, so that the next call continues it; --run-date, --first-year and
--last-year say what to load. A scheduler's nightly call is

    python -m quotestar warehouse_setup_and_nights /data/quotes \\
        --target /data/warehouse --run-date 2024-01-02 --checkpoint-dir /data/checkpoints
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from quotestar import jobs
from quotestar.session import build_session, ensure_checkpoint_dir


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotestar", description="Run a quotestar job over a table folder.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("root", help="folder holding quote_stage, quote_archives and load_runs")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--checkpoint-dir", help="shared folder for what jobs write, if the session names none")
    parser.add_argument("--target", help="folder of the table or warehouse that the job continues")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="the night to load, as yyyy-mm-dd")
    parser.add_argument("--first-year", type=int)
    parser.add_argument("--last-year", type=int)
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    given = {name: getattr(args, name) for name in ("target", "run_date", "first_year", "last_year")}
    given = {name: value for name, value in given.items() if value is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session()
    if args.checkpoint_dir:
        ensure_checkpoint_dir(spark, args.checkpoint_dir)
    result = job(spark, args.root, **given)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
