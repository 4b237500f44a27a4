"""Command-line interface: ``python -m marketlake COMMAND``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from marketlake.cli import jobs, views
from marketlake.errors import LakeError
from marketlake.session import build_session

log = logging.getLogger("marketlake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, display or write its result tables, and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="marketlake",
        description="Build and query a lake of market prices and news.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs.register(subparsers)
    views.register(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(options.log_level)
    spark = build_session(master=options.master, settings=dict(options.set))
    try:
        tables = options.handler(spark, options) or {}
    except LakeError as error:
        log.error("%s", error)
        return 1

    for name, df in tables.items():
        if options.output:
            df.write.parquet(f"{options.output}/{name}")
        else:
            print(name)
            df.show(options.rows, truncate=60)
    return 0
