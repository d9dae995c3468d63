"""CLI for the corpus operators: ``python -m fleetgauge.llm <plan> <data_dir> [result]``."""

import argparse
from collections.abc import Sequence

from fleetgauge.llm import plans
from fleetgauge.session import build_session
from fleetgauge.sources.tables import create_table

PLANS = {
    "contamination": plans.benchmark_contamination,
    "exact-duplicates": plans.exact_duplicate_groups,
    "near-duplicates": plans.near_duplicate_components,
    "boilerplate": plans.pages_without_boilerplate,
    "languages": plans.language_predictions,
    "licenses": plans.license_labels,
    "likelihood": plans.language_model_scores,
    "quality": plans.quality_scores,
    "toxicity": plans.toxicity_scores,
    "tokens": plans.token_round_trip,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator over a whole corpus."""
    parser = argparse.ArgumentParser(prog="fleetgauge.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for name, plan in PLANS.items():
        subparser = subparsers.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "result",
            nargs="?",
            help="a new folder to write; without it the first rows are printed",
        )
    args = parser.parse_args(argv)
    df = args.plan(build_session(), args.data_dir)
    if args.result:
        create_table(df, args.result)
    else:
        df.show()
