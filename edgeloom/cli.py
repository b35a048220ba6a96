"""Command-line interface for running a job from a JSON config: `python -m edgeloom import job.json`."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from edgeloom.errors import ConfigError
from edgeloom.jobs.algorithm_job import run_algorithm
from edgeloom.jobs.import_job import replay_rejected, run_import
from edgeloom.jobs.migration_job import run_migration
from edgeloom.runtime.session import build_session

_JOBS_WITHOUT_REPORT = {"algorithm": run_algorithm, "migrate": run_migration}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgeloom", description="Graph analytics and imports on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    algorithm_parser = subparsers.add_parser(
        "algorithm", help="run a graph algorithm over an edge list"
    )
    import_parser = subparsers.add_parser(
        "import", help="load tags and edge types into a graph"
    )
    replay_parser = subparsers.add_parser(
        "replay", help="repair and retry the records that an import rejected"
    )
    migrate_parser = subparsers.add_parser(
        "migrate", help="copy a graph into one with other ids or partitions"
    )
    for subparser in (algorithm_parser, import_parser, replay_parser, migrate_parser):
        subparser.add_argument(
            "config",
            type=Path,
            help='a JSON file; its section "spark" holds session settings',
        )
    import_parser.add_argument(
        "--dry-run", action="store_true", help="check everything and write nothing"
    )
    import_parser.add_argument(
        "--reload", metavar="FOLDER", help="replay the failed statements in this folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. For imports and replays, print the report as JSON lines."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("edgeloom").setLevel(logging.INFO)
    try:
        config = json.loads(args.config.read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        parser.error(f"cannot read {args.config}: {error}")
    spark = build_session(f"edgeloom {args.job}", config.pop("spark", None))
    try:
        if args.job in _JOBS_WITHOUT_REPORT:
            _JOBS_WITHOUT_REPORT[args.job](spark, config)
            return
        if args.job == "replay":
            report = replay_rejected(spark, config)
        else:
            report = run_import(spark, config, args.dry_run, args.reload)
    except ConfigError as error:
        parser.error(str(error))
    for row in report.collect():
        print(json.dumps(row.asDict()))
