"""Command-line interface: ``python -m starlex <job> ...``, or ``spark-submit starlex/__main__.py <job> ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starlex.plans import clean, embed, end_to_end, intake, rate, score, word_lists
from starlex.runtime import temp_path_scope
from starlex.settings import Settings
from starlex.sources.models import ModelLocation
from starlex.sources.splits import SplitPaths

JOBS: dict[str, Callable[..., DataFrame]] = {
    "word-lists": word_lists.write_default_word_lists,
    "key-export": intake.add_export_keys,
    "import-splits": intake.import_split_folders,
    "validate": clean.validate_reviews,
    "clean": clean.clean_and_split,
    "merge-edits": clean.merge_review_edits,
    "learn-vectors": embed.train_word_vectors,
    "refresh-vectors": embed.fine_tune_word_vectors,
    "training-set": rate.write_training_set,
    "train": rate.train_and_evaluate,
    "train-whole": rate.train_on_whole_split,
    "score": score.score_raw_reviews,
    "all": end_to_end.run_rating_pipeline,
}

# Job parameters with one of these names become required CLI options.
LOCATION_HELP = {
    "reviews": "the raw review export, as Parquet",
    "edits": "the review edits, as Parquet",
    "word_lists": "the folder with the cleaner's five word lists",
    "splits": "the cleaned splits: one location, or three for train, validation and test",
    "folders": "the train, validation and test folders, in that order",
    "word_model": "a saved word model",
    "model": "a saved rating model",
    "table": "the stored table of current reviews",
    "output": "where to write; what is there is replaced",
}


class _SplitLocationsAction(argparse.Action):
    """Parse either a single path for all splits or separate train, validation and test paths."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if len(values) not in (1, 3):
            parser.error(f"{option_string} takes one location or three")
        setattr(
            namespace, self.dest, SplitPaths(*values) if len(values) == 3 else values[0]
        )


# Extra add_argument() options for locations that are not a single plain path.
_ARGUMENT_OPTIONS = {
    "model": {"type": ModelLocation},
    "splits": {"nargs": "+", "action": _SplitLocationsAction},
    "folders": {"nargs": 3, "action": _SplitLocationsAction},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per location parameter."""
    parser = argparse.ArgumentParser(
        prog="starlex", description="Predict star ratings from review text."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters:
            if parameter in LOCATION_HELP:
                option = f"--{parameter.replace('_', '-')}"
                kwargs = _ARGUMENT_OPTIONS.get(parameter, {})
                subparser.add_argument(
                    option,
                    required=True,
                    metavar="PATH",
                    help=LOCATION_HELP[parameter],
                    **kwargs,
                )
            elif parameter == "settings":
                subparser.add_argument(
                    "--settings",
                    type=_read_settings,
                    default=Settings(),
                    metavar="FILE",
                    help="settings, as JSON",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, show the first rows of its result, and clean up its intermediate tables."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starlex").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"starlex {job_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with temp_path_scope(spark):
        JOBS[job_name](spark, **options).show(truncate=40)


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_dict(json.loads(Path(path).read_text()))
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc
