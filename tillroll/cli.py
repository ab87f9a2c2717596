"""Command-line interface: ``tillroll JOB DATA_DIR [options]``, with one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from tillroll.jobs import JOBS
from tillroll.session import build_session

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Keyword arguments for argparse's add_argument, keyed by job parameter name.
_PARAMETERS = {
    "output_dir": {
        "help": "folder for the job's tables; without it they last only as long as the run"
    },
    "table_prefix": {
        "help": "start of the SQL tables' names, such as 'shop.' for a database"
    },
    "interval": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "period": {
        "choices": ["week", "month", "quarter", "year"],
        "help": "how much of the feed makes one load",
    },
    "count": {"type": int, "help": "length of the top list"},
    "min_support": {
        "type": Fraction,
        "help": "share of baskets that makes products frequent, such as 1/500",
    },
    "depths": {"type": int, "nargs": "+", "help": "forest depths to compare"},
    "cutoff": {**_DATE, "help": "first day that churn features must not see"},
    "cutoffs": {
        **_DATE,
        "nargs": "+",
        "help": "cutoffs to walk through; the first is only trained on",
    },
    "split": {**_DATE, "help": "first day of the orders that the rules are tested on"},
    "start": {**_DATE, "help": "day of the earlier segmentation"},
    "end": {**_DATE, "help": "day of the later segmentation"},
    "date_from": {**_DATE, "help": "first day to include"},
    "date_to": {**_DATE, "help": "last day to include"},
    "countries": {"nargs": "+", "help": "countries to include"},
    "known_buyers": {
        "action": argparse.BooleanOptionalAction,
        "help": "only known, or only anonymous buyers",
    },
    "stock_code": {"help": "the one product to include"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail behaviour analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, **_PARAMETERS[parameter.name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    master = options.pop("master")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)

    result_df = job(build_session(master), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
