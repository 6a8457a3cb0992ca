"""Run one job from the command line.

    python -m regionlens <job> <tables_folder> [--out FOLDER] [--show N]
        [--format TABLE=FORMAT ...] [--typed-cases PATH --typed-economy PATH]
        [--region NAME] [--country NAME] [--term TERM ...]

The job's result is written as Parquet to ``--out`` when given (the folder
must not exist), otherwise its first ``--show`` rows are printed.  With
typed tables, as ``ingest_daily_cases`` and ``ingest_gdp_years`` write them, a
report doesn't parse the raw ones.  ``--format`` names the format (csv, tsv or
json) of a table that isn't Parquet.  ``--region``, ``--country`` and ``--term``
are passed to jobs that take them.  Use ``--list`` to see the job names.  Session settings come from the usual Spark
configuration (spark-submit options or spark-defaults.conf).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from regionlens.settings import build_session


def job_names() -> list[str]:
    from regionlens.plans import jobs
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m regionlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--typed-cases", help="typed case table to read instead of the raw one")
    parser.add_argument("--typed-economy", help="typed economy table to read instead of the raw one")
    parser.add_argument("--format", action="append", default=[], metavar="TABLE=FORMAT",
                        help="format of a table that isn't Parquet, such as posts=json")
    parser.add_argument("--region", help="region to report on")
    parser.add_argument("--country", help="country to report on")
    parser.add_argument("--term", action="append", help="topic term, may be repeated")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error("give a job name (see --list) and a tables folder")
    if bool(args.typed_cases) != bool(args.typed_economy):
        parser.error("give both typed tables or none")
    from regionlens.plans import jobs
    job = getattr(jobs, args.job)
    options = {name: value for name, value in (("region", args.region), ("country", args.country), ("terms", args.term))
               if value is not None}
    unknown = options.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    if not all("=" in pair for pair in args.format):
        parser.error("give formats as TABLE=FORMAT")
    formats = dict(pair.split("=", 1) for pair in args.format)
    spark = build_session(f"regionlens-{args.job}")
    if args.typed_cases:
        tables = jobs.Inputs.from_typed(spark, args.tables, args.typed_cases, args.typed_economy, formats)
    else:
        tables = jobs.Inputs(spark, args.tables, formats=formats)
    result = job(spark, tables, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
