"""Command-line runner: ``python -m quotelens JOB --tables FOLDER [options]``.

Runs one job of :mod:`quotelens.jobs` over a folder of input tables and
either shows the first rows, prints report sentences, appends the result to
a JDBC table, or writes it as a new snapshot of a Parquet result table.
The Spark session comes from ``spark-submit`` (or a local one when run
directly); cluster settings such as ``spark.checkpoint.dir`` are read from it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quotelens import jobs
from quotelens.plans.markets import DEFAULT_REPORT_TEMPLATE, report_lines
from quotelens.sinks import jdbc as jdbc_sink
from quotelens.sinks import tables as table_sink


# Readers of the input tables: useful from Python, not jobs of their own.
READERS = {"quote_lines", "tab_quote_lines", "province_lines", "market_directory", "valid_quotes", "valid_tab_quotes", "province_entries"}


def job_names() -> list[str]:
    """Every function of :mod:`quotelens.jobs` that runs a job over a table folder."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] in (["spark", "tables"], ["spark", "quote_files"]) and name not in READERS:
            names.append(name)
    return sorted(names)


def _value(job: str, name: str, text: str) -> object:
    """A job's parameter from the command line: whole numbers, numbers, lists separated by commas, or text."""
    accepted = inspect.signature(getattr(jobs, job)).parameters
    if name not in accepted or name in ("spark", "tables", "quote_files"):
        raise SystemExit(f"{job} has no parameter {name}")
    kind = str(accepted[name].annotation)
    if kind.startswith("Sequence"):
        return text.split(",")
    return int(text) if kind.startswith("int") else float(text) if kind.startswith("float") else text


def parameters_of(job: str, settings: list[str]) -> dict[str, object]:
    """Keyword arguments of a job from ``name=value`` settings.

    Jobs that run several analyses take ``analysis.name=value``, for example ``top_markets_per_province.k=5``.
    """
    found: dict[str, object] = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        analysis, _, own = name.rpartition(".")
        if analysis:
            found.setdefault("parameters", {}).setdefault(analysis, {})[own] = _value(analysis, own, text)
        else:
            found[name] = _value(job, name, text)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quotelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--tables", required=True, help="folder holding the input tables as Parquet, or the text files of jobs that read these")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as k=5 or provinces=山东,山西; may be repeated")
    parser.add_argument("--show", type=int, default=20, help="rows to show when nothing is written")
    parser.add_argument("--report", nargs="?", const=DEFAULT_REPORT_TEMPLATE, help="print one sentence per row")
    parser.add_argument("--out", help="write the result as a new snapshot of this Parquet table")
    parser.add_argument("--jdbc-url", help="append the result to a JDBC table at this URL")
    parser.add_argument("--jdbc-table", help="target JDBC table")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quotelens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, **parameters_of(args.job, args.set))
    wrote = False
    if args.out:
        snapshot = table_sink.write_snapshot(result, args.out)
        print(f"wrote snapshot {snapshot} of {args.out}")
        wrote = True
    if args.jdbc_url:
        props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password)) if v}
        jdbc_sink.append_jdbc(result, args.jdbc_url, args.jdbc_table or args.job, props)
        print(f"appended to {args.jdbc_table or args.job}")
        wrote = True
    if args.report:
        for row in report_lines(result, args.report).toLocalIterator():
            print(row.line)
    elif not wrote:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
