"""CLI: ``python -m panelwise.llm <report> --data <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from panelwise.llm import queries
from panelwise.session import build_session
from panelwise.sources.sinks import write_result

REPORTS = {
    report.__name__: report
    for report in (
        queries.contamination_report,
        queries.license_report,
        queries.mixture_report,
        queries.near_duplicate_report,
        queries.personal_data_report,
        queries.quality_rule_report,
        queries.quality_score_report,
        queries.secret_report,
        queries.toxicity_report,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and write the requested reports."""
    parser = argparse.ArgumentParser(
        "panelwise.llm", description="Report on a text corpus."
    )
    parser.add_argument("reports", nargs="+", choices=REPORTS)
    parser.add_argument(
        "--data", required=True, help="folder with each table as <name>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder in which to write the reports"
    )
    args = parser.parse_args(argv)
    spark = build_session("panelwise corpus reports")
    for name in args.reports:
        write_result(REPORTS[name](spark, args.data), f"{args.output}/{name}")


if __name__ == "__main__":
    main()
