"""Command line: run the pipeline steps on a cluster or locally.

    python -m metroframe bootstrap --raw /warehouse/raw
    python -m metroframe ingest    --landed /landing/landed_rows.parquet --raw /warehouse/raw
    python -m metroframe daily     --landed /landing/landed_rows.parquet --raw /warehouse/raw --marts /warehouse/marts
    python -m metroframe studies   --raw /warehouse/raw --publish /shared/studies
    python -m metroframe merge     --raw /warehouse/raw --state /warehouse/current --feed terminal_otp

Each command exits with status 1 when a step fails (a feed, the quality gate, a study), so a scheduler
can retry or alert; reruns are safe.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from metroframe.session import SESSION_CONF

log = logging.getLogger("metroframe")


def session() -> SparkSession:
    """The active session (spark-submit) with the settings the jobs rely on."""
    builder = SparkSession.builder.appName("metroframe")
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _landed(spark, args):
    from metroframe.sources.files import read_csv_files, read_json_pages
    if args.json_pages:
        return read_json_pages(spark, args.landed, args.feed)
    if args.csv_files:
        return read_csv_files(spark, args.landed, args.feed)
    return spark.read.parquet(args.landed)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="metroframe")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("bootstrap", "ingest", "daily", "studies", "merge"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True, help="folder of the raw tables")
        if name in ("ingest", "daily"):
            p.add_argument("--landed", required=True, help="landed_rows table, or a landing folder")
            p.add_argument("--json-pages", action="store_true", help="--landed holds JSON pages of --feed")
            p.add_argument("--csv-files", action="store_true", help="--landed holds CSV files of --feed")
            p.add_argument("--feed", help="feed of the landing folder")
        if name == "daily":
            p.add_argument("--marts", required=True, help="folder of the mart tables")
        if name == "studies":
            p.add_argument("--publish", required=True, help="folder of the published study documents")
        if name == "merge":
            p.add_argument("--state", required=True, help="folder of the current-state tables")
            p.add_argument("--feed", required=True)
            p.add_argument("--merges", type=int, default=1)
    args = parser.parse_args(argv)
    spark = spark or session()

    from metroframe.sources.tables import TableStore
    raw = TableStore(spark, args.raw)
    if args.command == "bootstrap":
        from metroframe.plans.ingest import bootstrap_tables
        log.info("created %s", bootstrap_tables(spark, raw))
        return 0
    if args.command == "ingest":
        from metroframe.plans.ingest import ingest_all
        report = ingest_all(spark, _landed(spark, args), raw)
        for r in report.results:
            log.info("%s %s fetched=%d loaded=%d skipped=%d", r.feed, r.status, r.rows_fetched,
                     r.rows_loaded, r.rows_skipped)
        return 0 if report.ok else 1
    if args.command == "daily":
        from metroframe.plans.daily import daily_run
        result = daily_run(spark, _landed(spark, args), raw, TableStore(spark, args.marts))
        if not result.gate_passed:
            log.error("quality gate failed: %s", ", ".join(result.failed_checks))
        if result.failed_tests:
            log.warning("model tests failing: %s", ", ".join(result.failed_tests))
        return 0 if result.gate_passed and result.ingest.ok else 1
    if args.command == "studies":
        from metroframe.plans.studies import publish_studies
        statuses = publish_studies(spark, args.raw, args.publish)
        for study, status in statuses:
            log.info("%s %s", study, status)
        return 0 if all(s == "ok" for _, s in statuses) else 1
    from metroframe.plans.merge import CurrentState
    from metroframe.sources.tables import read_raw
    state = CurrentState(spark, args.state, args.feed)
    log.info("merge steps: %d", state.merge_pending(read_raw(spark, args.raw, args.feed), merges=args.merges))
    return 0


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    sys.exit(main())
