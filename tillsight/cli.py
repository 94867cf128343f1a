"""Command-line interface for publishing the report suite and running predefined queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillsight.functions.credit import STANDARD_TERMS, CreditTerms
from tillsight.jobs.merchant_export import enrich_from_csv, profile_from_csv
from tillsight.jobs.reporting import run_report_suite
from tillsight.plans.catalog import QUERIES
from tillsight.sources.csv_lines import MalformedCsvError
from tillsight.sources.readers import read_purchases
from tillsight.sources.schemas import MissingColumnsError
from tillsight.sources.scratch import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (MissingColumnsError, MalformedCsvError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Analytics for merchant purchase data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_job(
        name: str, help_text: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(name, help=help_text)
        job_parser.add_argument(
            "--purchases", required=True, help="Parquet file or folder"
        )
        job_parser.add_argument(
            "--merchants", required=True, help="headed CSV file or folder"
        )
        job_parser.add_argument(
            "--output",
            required=True,
            help="folder in which each result replaces its own subfolder",
        )
        job_parser.set_defaults(command=handler)
        return job_parser

    add_job(
        "profile",
        "store all profiles of the raw inputs, and account for every merchant line",
        _profile,
    )
    add_job("enrich", "store the cleaned purchases with their merchants", _enrich)
    reports_parser = add_job(
        "reports",
        "publish all twelve business reports as CSV folders",
        _publish_reports,
    )
    reports_parser.add_argument(
        "--quarantine",
        help="folder for malformed merchant lines, which otherwise stop the run",
    )
    reports_parser.add_argument(
        "--part-files",
        action="store_true",
        help="leave each report as ordered, headed part files",
    )
    reports_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted CSV fields",
    )
    reports_parser.add_argument(
        "--default-rate",
        type=float,
        default=STANDARD_TERMS.default_rate,
        help="per month",
    )
    reports_parser.add_argument(
        "--gross-margin",
        type=float,
        default=STANDARD_TERMS.gross_margin,
        help="share of revenue",
    )

    query_parser = subparsers.add_parser(
        "query", help="run one ready-made query over a folder of input tables"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data",
        required=True,
        help="folder that holds purchases.parquet and the other inputs",
    )
    query_parser.add_argument(
        "--output",
        help="folder for the query's own files and for its result, in results/<name>",
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _get_spark_session() -> SparkSession:
    """Get or create the session. The master and other settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    return SparkSession.builder.appName("tillsight").getOrCreate()


def _publish_reports(options: argparse.Namespace) -> None:
    terms = CreditTerms(options.default_rate, options.gross_margin)
    run_summary = run_report_suite(
        _get_spark_session(),
        options.purchases,
        options.merchants,
        options.output,
        terms=terms,
        multi_line=options.multi_line,
        quarantine_dir=options.quarantine,
        single_files=not options.part_files,
    )
    run_summary.show(truncate=False)


def _profile(options: argparse.Namespace) -> None:
    profiles = profile_from_csv(
        read_purchases(_get_spark_session(), options.purchases),
        options.merchants,
        options.output,
    )
    profiles["checklist"].show(truncate=False, vertical=True)
    profiles["files"].orderBy("file_name").show(truncate=False)


def _enrich(options: argparse.Namespace) -> None:
    enriched = enrich_from_csv(
        read_purchases(_get_spark_session(), options.purchases),
        options.merchants,
        options.output,
    )
    write_table(enriched.merchants, options.output, "deduplicated_merchants")
    stored_purchases = write_table(
        enriched.purchases, options.output, "enriched_purchases"
    )
    stored_purchases.groupBy("match_status").count().orderBy("match_status").show()


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    result = query(_get_spark_session(), options.data, **query_kwargs)
    if options.output:
        write_table(result, f"{options.output}/results", options.name)
    # Show the query result directly, since the written table does not preserve row order.
    result.show(options.rows, truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")
