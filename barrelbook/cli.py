"""Command-line interface: ``barrelbook JOB DATA_DIR [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from barrelbook.errors import InputError
from barrelbook.jobs import JOBS, Job
from barrelbook.session import build_session

_OPTION_HELP = {
    "output_dir": "where to write; a new folder under spark.checkpoint.dir if not given",
    "strict": "fail on input that would otherwise be quarantined as unusable or too large",
    "loaded_at": "the load time, which new rows get as created_at; now, in UTC, if not given",
    "as_of": "the day that recent months are counted from; today if not given",
    "years": "the first and the last year to show",
    "benchmark": "the price series to compare with",
    "start": "the first month",
    "facets": "the attributes that a record must have",
    "days": "the days to look back to",
    "max_edits": "the most edits that count as a typo",
    "max_lag": "the longest lag to try, in months",
    "lag": "the months by which price leads production",
    "holdout_start": "the first month that the model doesn't learn from",
    "groups": "the number of peer groups",
}

# Sample values for inferring the type of options that default to the current time.
_OPTION_TYPE_EXAMPLES = {"loaded_at": datetime.min, "as_of": date.min}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show or save its result. Return 1 if the job raises ``InputError``."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    log = logging.getLogger("barrelbook")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except InputError as error:
        log.error("%s", error)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="barrelbook", description="Crude production, quota and price analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder with the input feeds and tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        help_text = _OPTION_HELP[parameter.name] + (
            " (default: %(default)s)" if parameter.default else ""
        )
        kwargs = _infer_argument_kwargs(
            _OPTION_TYPE_EXAMPLES.get(parameter.name, parameter.default)
        )
        parser.add_argument(flag, default=parameter.default, help=help_text, **kwargs)
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="otherwise print this many rows",
    )


def _infer_argument_kwargs(default: object) -> dict[str, object]:
    """Infer ``add_argument`` keyword arguments from an option's default value."""
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"nargs": "+", **_infer_argument_kwargs(default[0])}
    if isinstance(default, date):
        return {"type": type(default).fromisoformat}
    if isinstance(default, Mapping):
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": int if isinstance(default, int) else str}
