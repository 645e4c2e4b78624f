"""Command-line entry point for the lake jobs.

    python -m lakeward land     --landing PATH --raw PATH --log PATH
    python -m lakeward land-new --landing PATH --raw PATH --log PATH
    python -m lakeward refresh  --landing PATH --lake PATH [--database NAME]
    python -m lakeward clean    --landing PATH --processed PATH --quarantine PATH [--no-balance-files] [--check-header]
    python -m lakeward curate   --processed PATH --curated PATH [--database NAME]
    python -m lakeward merge    --landing PATH --processed PATH --quarantine PATH
    python -m lakeward profile  --input PATH --format csv|json|parquet --output PATH

On a cluster, pass this file to spark-submit with the same arguments.

The masking salt is read from the session conf or the environment
(lakeward.secrets); it is never a command-line argument.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakeward", description="Review lake jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)
    for name, text in (
        ("land", "copy landed files to the raw zone as quoted text, logging skipped records"),
        ("land-new", "add the files that landed since the last run to the raw zone, and report counts per file"),
    ):
        n = sub.add_parser(name, help=text)
        n.add_argument("--landing", required=True)
        n.add_argument("--raw", required=True)
        n.add_argument("--log", required=True)
    r = sub.add_parser("refresh", help="landed files to processed zone, marts and SQL tables")
    r.add_argument("--landing", required=True)
    r.add_argument("--lake", required=True)
    r.add_argument("--database", default=None)
    r.add_argument("--min-retained", type=float, default=0.5)
    c = sub.add_parser("clean", help="landed files to the processed zone")
    c.add_argument("--landing", required=True)
    c.add_argument("--processed", required=True)
    c.add_argument("--quarantine", required=True)
    c.add_argument("--min-retained", type=float, default=0.5)
    c.add_argument("--no-balance-files", dest="balance_files", action="store_false")
    c.add_argument("--check-header", action="store_true", help="fail on header names that do not match")
    u = sub.add_parser("curate", help="processed zone to the curated marts")
    u.add_argument("--processed", required=True)
    u.add_argument("--curated", required=True)
    u.add_argument("--database", default=None)
    m = sub.add_parser("merge", help="merge landed files into the processed zone by Id")
    m.add_argument("--landing", required=True)
    m.add_argument("--processed", required=True)
    m.add_argument("--quarantine", required=True)
    f = sub.add_parser("profile", help="one-row data-quality profile, written as JSON")
    f.add_argument("--input", required=True)
    f.add_argument("--format", default="csv")
    f.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"lakeward-{args.job}").getOrCreate()

    from lakeward.operators import profiling
    from lakeward.plans import curation, landed, raw_zone, serving, upsert
    from lakeward.secrets import masking_salt
    from lakeward.sources import landing, readers

    if args.job == "land":
        kept, skipped = landing.landing_copy_files(spark, args.landing, args.raw, args.log)
        print({"copied": kept.count(), "skipped": skipped.count()})
    elif args.job == "land-new":
        raw_zone.land_raw_zone(spark, args.landing, args.raw, args.log).orderBy("file_name").show(truncate=False)
    elif args.job == "refresh":
        db = args.database or serving.DEFAULT_DATABASE
        landed.lake_refresh(spark, args.landing, args.lake, masking_salt(spark), db, args.min_retained).show(truncate=False)
    elif args.job == "clean":
        from lakeward.plans import cleaning

        raw = readers.read_landed_csv(spark, args.landing, file_info=True, check_header=args.check_header)
        counts = cleaning.run_cleaning(
            raw, args.processed, args.quarantine, masking_salt(spark), args.min_retained,
            input_paths=(args.landing,), balance_files=args.balance_files,
        )
        print(counts)
    elif args.job == "curate":
        rows = curation.run_curation(spark, args.processed, args.curated)
        if args.database:
            serving.register_external_tables(spark, args.curated, args.database)
        print(rows)
    elif args.job == "merge":
        typed = readers.read_landed_csv(spark, args.landing, file_info=True)
        print(upsert.merge_by_id(spark, typed, args.processed, args.quarantine, masking_salt(spark)))
    elif args.job == "profile":
        df = readers.scan_by_format(spark, args.input, args.format)
        profiling.write_profile(profiling.profile_dataset(df, args.input, args.format), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
