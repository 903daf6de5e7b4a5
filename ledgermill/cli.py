"""Command-line interface: one subcommand per job, with arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from ledgermill.analytics import (
    fundamentals,
    market,
    point_in_time,
    series,
    statements,
    store_profile,
)
from ledgermill.matching import duplicates, issuers, peers, spellings
from ledgermill.models import (
    anomalies,
    chart,
    fetching,
    imputation,
    outlook,
    peer_groups,
)
from ledgermill.plans import (
    audit,
    chain,
    crawl,
    ingest,
    mart,
    recrawl,
    stock_list,
    store,
)
from ledgermill.quality import completeness, consistency, validation
from ledgermill.session import build_session
from ledgermill.sources.statement_files import scan_fact_store
from ledgermill.sources.text_files import scan_line_list, scan_lines, scan_stock_master
from ledgermill.sources.workspace import dropping_intermediates
from ledgermill.stages import crawl as crawl_stages
from ledgermill.stages import ingest as ingest_stages
from ledgermill.stages import mart as mart_stages
from ledgermill.stages import outputs, readings
from ledgermill.streaming import facts, fetches

_MODULES = (
    *(stock_list, crawl, ingest, recrawl, store, audit, mart, chain),
    *(validation, completeness, consistency),
    *(fundamentals, series, statements, market, point_in_time, store_profile),
    *(issuers, spellings, duplicates, peers),
    *(outlook, peer_groups, imputation, fetching, anomalies, chart),
    *(facts, fetches),
    *(readings, ingest_stages, mart_stages, crawl_stages, outputs),
)
_PARSERS = {"int": int, "int | None": int, "dt.date": dt.date.fromisoformat}


def _is_job(name: str, member: object, module_name: str) -> bool:
    is_public = (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
    )
    return (
        is_public and next(iter(inspect.signature(member).parameters), None) == "spark"
    )


# A job is any public function in these modules that takes `spark` first, followed by paths and options.
JOBS: dict[str, Callable] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member, module.__name__)
}
# With --save, these readers convert CSV and text files into the tables of a data directory.
JOBS |= {
    reader.__name__: reader
    for reader in (scan_fact_store, scan_stock_master, scan_lines, scan_line_list)
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Required job parameters become positional arguments; the rest become options."""
    parser = argparse.ArgumentParser(
        prog="ledgermill", description="Spark jobs for company statements."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_type = _PARSERS.get(parameter.annotation, str)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=5, help="result rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report and the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = JOBS[arguments.pop("job")]
    save_path = arguments.pop("save")
    n_preview_rows = arguments.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgermill").setLevel(logging.INFO)
    spark = build_session()
    with dropping_intermediates():
        result = job(spark, **arguments)
        if save_path:
            result.write.parquet(save_path)
            result = spark.read.parquet(save_path)
        if n_preview_rows:
            result.show(n_preview_rows)
