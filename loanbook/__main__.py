"""Command line: run a loanbook job on a folder of input tables.

    python -m loanbook loan_detail /data/loans --out /data/reports/loan_detail
    python -m loanbook backfill_loads /data/loans --out /data/history/current

The result is written as Parquet to ``--out``, which must not exist yet (or is
shown when the option is absent).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from loanbook.plans import aging, detail, history, models, named, reports


def _jobs() -> dict:
    out = {}
    for module in (aging, detail, history, named, reports, models):
        for name in dir(module):
            fn = getattr(module, name)
            if not inspect.isfunction(fn) or name.startswith("_") or fn.__module__ != module.__name__:
                continue
            required = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
            if len(required) == 2 and fn.__annotations__.get("return") == "DataFrame":
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="loanbook", description="Run a loan-servicing job with Spark.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="new folder to write the result to as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"loanbook-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
