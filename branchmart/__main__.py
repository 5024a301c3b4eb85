"""Run one job from the command line and write or show its result.

    python -m branchmart consolidate --tables /data/registry --output /data/out/mart
    python -m branchmart top_keys_in_mart --tables /data/registry --param n=25
    spark-submit --py-files branchmart.zip branchmart/__main__.py office_freshness --tables /data/registry --show 20

The session is taken as configured (``spark-submit`` settings, ``spark.checkpoint.dir``
for the jobs that write). ``--output`` writes Parquet to a path that must not exist
yet (nothing there is replaced); without it, ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from branchmart.jobs import mart, reports, residents, schema, snapshots

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "consolidate": mart.consolidate,
    "consolidate_frame": mart.consolidate_frame,
    "consolidate_as_of": mart.consolidate_as_of,
    "stage_branch": mart.stage_branch,
    "publish_mart_view": mart.publish_mart_view,
    "export_mart": mart.export_mart,
    "refresh_export": mart.refresh_export,
    "land_generation": mart.land_generation,
    "add_branch": mart.add_branch,
    "load_and_refresh": mart.load_and_refresh,
    "population_profile": residents.population_profile,
    "resident_map_tiles": residents.resident_map_tiles,
    "linked_households": residents.linked_households,
    "resident_history": residents.resident_history,
    "stage_listed_branches": residents.stage_listed_branches,
    "source_scan": snapshots.source_scan,
    "max_generation": snapshots.max_generation,
    "latest_snapshot": snapshots.latest_snapshot,
    "rows_at_generation": snapshots.rows_at_generation,
    "require_not_null": snapshots.require_not_null,
    "star_except": snapshots.star_except,
    "tag_branch": snapshots.tag_branch,
    "dropped_null_key_rows": snapshots.dropped_null_key_rows,
    "late_rows": snapshots.late_rows,
    "generation_history": snapshots.generation_history,
    "generation_changes": snapshots.generation_changes,
    "newest_load_accounting": snapshots.newest_load_accounting,
    "landing_changes": snapshots.landing_changes,
    "validate_branch_schemas": schema.validate_branch_schemas,
    "staged_columns": schema.staged_columns,
    "mart_schema": schema.mart_schema,
    "resolve_key_column": schema.resolve_key_column,
    "approx_distinct_keys": reports.approx_distinct_keys,
    "landing_quality_report": reports.landing_quality_report,
    "mart_rows_per_office": reports.mart_rows_per_office,
    "office_freshness": reports.office_freshness,
    "empty_offices": reports.empty_offices,
    "repeated_mart_rows": reports.repeated_mart_rows,
    "repeated_keys_per_office": reports.repeated_keys_per_office,
    "keys_in_several_offices": reports.keys_in_several_offices,
    "top_keys_in_mart": reports.top_keys_in_mart,
    "load_audit": reports.load_audit,
}


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="branchmart", description="Run one branchmart job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding the registry tables as Parquet")
    parser.add_argument("--output", help="write the result here as Parquet (the path must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="a job parameter such as office=C5 or n=25 (repeatable)",
    )
    return parser.parse_args(argv)


def job_parameters(job: Callable[..., DataFrame], pairs: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` pairs typed like the job's defaults (int, or a tuple of comma-separated values)."""
    signature = inspect.signature(job)
    values: dict[str, object] = {}
    for pair in pairs:
        name, sep, text = pair.partition("=")
        if not sep or name not in signature.parameters or name in ("spark", "tables_dir"):
            raise SystemExit(f"unknown parameter {pair!r}; the job takes {list(signature.parameters)[2:]}")
        default = signature.parameters[name].default
        annotation = str(signature.parameters[name].annotation)
        if isinstance(default, tuple):
            values[name] = tuple(v for v in text.split(",") if v)
        elif isinstance(default, int) or annotation.startswith("int"):
            values[name] = int(text)
        else:
            values[name] = text
    return values


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Run the job named in ``argv``; write or show its result and return it."""
    args = parse(argv)
    job = JOBS[args.job]
    result = job(spark, args.tables, **job_parameters(job, args.param))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return result


def main() -> None:
    spark = SparkSession.builder.appName("branchmart").getOrCreate()
    run(spark, sys.argv[1:])


if __name__ == "__main__":
    main()
