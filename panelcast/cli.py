"""Command-line interface: ``python -m panelcast JOB DATA_DIR [--out-dir FOLDER]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from panelcast.jobs import JOBS
from panelcast.operators.learners import LEARNERS
from panelcast.plans.end_to_end import StageFailedError
from panelcast.session import build_session
from panelcast.sources.tables import MissingInputError

log = logging.getLogger("panelcast")

# Each option is added to every job that has a parameter with the same name.
OPTIONS = {
    "out_dir": {
        "help": "where to write (default: a new folder under spark.checkpoint.dir)"
    },
    "trained_dir": {
        "help": "use the models in this output folder of a training or publishing job"
    },
    "panel": {
        "help": "the rows to use: feed, enriched, files, a load job's output FOLDER, csv:FOLDER, or FILES.csv"
    },
    "landing_dir": {
        "help": "the folder of loose CSV and JSON files (default: the data folder)"
    },
    "csv_file": {
        "help": "the combined CSV file (default: combined.csv in the data folder)"
    },
    "if_changed": {
        "help": "redo the stages whose inputs or settings have changed",
        "action": "store_true",
    },
    "europe": {
        "help": "use the built-in list of European places",
        "action": "store_true",
    },
    "start": {"help": "the first day of the calendar", "type": date.fromisoformat},
    "end": {"help": "the last day of the calendar", "type": date.fromisoformat},
    "image_format": {"help": "the kind of image to write", "choices": ["svg", "png"]},
    "learner": {"help": "the kind of forecaster to train", "choices": list(LEARNERS)},
    "enriched": {
        "help": "use the panel with yearly GDP in place of the feed's own",
        "action": "store_true",
    },
    "waves": {
        "help": "train and save the series in this many parts, one after the other",
        "type": int,
    },
    "region": {"help": "label the whole history with this name"},
}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, options: Mapping[str, dict] = OPTIONS
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder; else show its top",
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in options:
                flag = "--" + option.replace("_", "-")
                required = parameter.default is parameter.empty
                command.add_argument(
                    flag,
                    default=argparse.SUPPRESS,
                    required=required,
                    **options[option]
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    options: Mapping[str, dict] = OPTIONS,
) -> int:
    """Run one job and return the exit status."""
    args = vars(build_parser(jobs, options).parse_args(argv))
    job = jobs[args.pop("job")]
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **args)
    except (MissingInputError, StageFailedError) as error:
        log.error("%s %s", error, error.__cause__ or "")
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
    return 0
