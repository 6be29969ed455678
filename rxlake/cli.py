"""Command-line interface for running jobs: `python -m rxlake JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from rxlake import api
from rxlake.plans.forecasting.models import Period
from rxlake.session import build_session
from rxlake.sources.outputs import write_csv
from rxlake.sources.scratch import ScratchScope

log = logging.getLogger(__name__)

# argparse settings for each supported job parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Period: {"type": Period.parse, "metavar": "yyyyMM-yyyyMM"},
}


def _add_job_subparser(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    description = inspect.getdoc(job).replace("%", "%%")
    parser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    parser.add_argument(
        "data_dir", help="the folder with the source tables or delivered files"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            option = f"--{parameter.name.replace('_', '-')}"
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new folder: CSV if PATH ends in .csv",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print unless --save is given",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="rxlake",
        description="Prescribing and medicine-shortage analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in api.__all__:
        _add_job_subparser(subparsers, getattr(api, name))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, output_path, num_rows = (
        options.pop(key) for key in ("job", "data_dir", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rxlake").setLevel(logging.INFO)
    try:
        with ScratchScope():
            result = getattr(api, job_name)(
                build_session(f"rxlake {job_name}"), data_dir, **options
            )
            if not output_path:
                result.show(num_rows, truncate=40)
            elif output_path.endswith(".csv"):
                write_csv(result, output_path)
            else:
                result.write.parquet(output_path)
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    return 0
