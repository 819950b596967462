"""Run one job from the command line.

    python -m usagemart <job> <source_dir> [--out PATH] [--show N] [--work-dir DIR]
                                          [--root DIR] [--run-time TIME]

``job`` is the name of any job function in ``usagemart.plans`` or
``usagemart.streaming.jobs`` (for example ``daily_queries_by_database`` or
``warehouse_first_load``).  With ``--out`` the result is written there as
parquet; otherwise the first rows are printed.  ``--root`` names the lasting
warehouse that the warehouse jobs load into, ``--run-time`` the UTC time they
stamp rows with.
"""

from __future__ import annotations

import argparse
import inspect

from usagemart.plans import activity, audits, dimensions, fact_refresh, facts, history, mining, reports, staging, warehouse
from usagemart.session import local_session
from usagemart.streaming import jobs as streaming_jobs

JOB_MODULES = (reports, activity, audits, mining, staging, dimensions, facts, fact_refresh, history, warehouse, streaming_jobs)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("build_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="usagemart", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="*", help="local cores when no cluster session is configured")
    parser.add_argument("--work-dir", help="shared folder for tables the job stores (sets spark.checkpoint.dir)")
    parser.add_argument("--root", help="folder of the warehouse to load into")
    parser.add_argument("--run-time", help="UTC time of the load, as YYYY-MM-DD HH:MM:SS")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    options = {name: value for name, value in (("root", args.root), ("run_ts", args.run_time)) if value}
    unknown = options.keys() - inspect.signature(job).parameters
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    extra = {"spark.checkpoint.dir": args.work_dir} if args.work_dir else None
    spark = local_session(cores=args.master, extra=extra)
    result = job(spark, args.source_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
