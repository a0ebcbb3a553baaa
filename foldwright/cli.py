"""The command line: one subcommand per job. Each prints the job's report as JSON."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from foldwright.learning.boosting import BoostedTrees
from foldwright.learning.cross_validation import MODES
from foldwright.learning.learners import RandomForest
from foldwright.learning.search import Budget
from foldwright.learning.spaces import Choice, fixed
from foldwright.learning.task import LOSSES, REGRESSION
from foldwright.operators.schema import TableSpec
from foldwright.plans.ensemble import blend_prediction_files, blend_stored_predictions
from foldwright.plans.fill_encode_scale import fill_encode_scale
from foldwright.plans.meta_feature import add_meta_feature
from foldwright.plans.preprocess import preprocess
from foldwright.plans.rain_stacking import stack_rain_models
from foldwright.plans.rain_tuning import tune_rain_classifier
from foldwright.plans.raw_to_submission import raw_to_submission
from foldwright.plans.second_source import prepare_second_source
from foldwright.plans.single_model import train_single_model
from foldwright.plans.stopped_folds import train_stopped_folds
from foldwright.plans.train_blend import train_and_blend
from foldwright.plans.train_eval import train_and_submit
from foldwright.session import build_session
from foldwright.sources.runs import Run

Job = Callable[..., Run | None]

JOB_REGISTRY: dict[str, Job] = {
    "fill-encode-scale": fill_encode_scale,
    "train-blend": train_and_blend,
    "blend-store": blend_stored_predictions,
    "blend-files": blend_prediction_files,
    "preprocess": preprocess,
    "second-source": prepare_second_source,
    "meta-feature": add_meta_feature,
    "train-eval": train_and_submit,
    "raw-to-submission": raw_to_submission,
    "single-model": train_single_model,
    "stopped-folds": train_stopped_folds,
    "rain-tuning": tune_rain_classifier,
    "rain-stacking": stack_rain_models,
}

_BOOLEAN_FLAG = {"action": argparse.BooleanOptionalAction}

# argparse settings per job parameter. The job's signature determines `required` and `default`.
_OPTIONS: dict[str, dict[str, Any]] = {
    "train": {"help": "the labelled table, as Parquet or CSV"},
    "test": {"help": "the table to predict, as Parquet or CSV"},
    "truth": {"help": "the table with the true values"},
    "output": {"help": "the folder for the results"},
    "workspace": {"help": "the folder in which the stages hand over their tables"},
    "predictions": {"help": "where the predictions are stored"},
    "models": {"nargs": "+", "help": "the names of the models to blend"},
    "value_column": {
        "help": "the name of the predictions in files, if not that of the target"
    },
    "first_test_id": {"type": int, "help": "the id of the first test prediction"},
    "source": {"help": "the second labelled table"},
    "preprocessor": {"help": "a saved preprocessor, if not that of the workspace"},
    "order_by": {"help": "the unique column that orders a source without ids"},
    "csv_root": {
        "help": "a folder of folders of CSV files, or a Parquet table of their lines"
    },
    "second_source": {"help": "the second labelled source"},
    "second_source_order": {
        "help": "the unique column that orders a second source without ids"
    },
    "objective": {"choices": list(LOSSES), "help": "the kind of target"},
    "regression_loss": {
        "choices": LOSSES[REGRESSION],
        "help": "squared or absolute error",
    },
    "hook": {
        "type": pkgutil.resolve_name,
        "help": "a feature hook, as module:function",
    },
    "val_share": {"type": float, "help": "the share of the rows to hold out"},
    "folds": {"type": int, "help": "the number of folds"},
    "cv_mode": {"choices": MODES, "help": "how the trials of a search are validated"},
    "cv_modes": {
        "choices": MODES,
        "nargs": "+",
        "help": "the kinds of validation to compare",
    },
    "round_limit": {"type": int, "help": "the most boosting rounds of a model"},
    "seed": {"type": int, "help": "the seed of splits and searches"},
    "multi_line": {
        "action": "store_true",
        "help": "let quoted CSV fields span lines; each file is then read by one task",
    },
    "bare_numbers": {**_BOOLEAN_FLAG, "help": "read each whole line as one prediction"},
    "exact_auc": {
        **_BOOLEAN_FLAG,
        "help": "score trials by the exact AUC instead of a sketch",
    },
    "encode": {**_BOOLEAN_FLAG, "help": "turn text into binary digits"},
    "scale": {**_BOOLEAN_FLAG, "help": "standardise numbers"},
    "scale_by_train": {
        **_BOOLEAN_FLAG,
        "help": "put all data sets on the scale of the training set",
    },
    "use_extended": {
        **_BOOLEAN_FLAG,
        "help": "use the tables with the meta-feature if there are any",
    },
    "resume": {
        **_BOOLEAN_FLAG,
        "help": "reuse finished output that had the same inputs",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the command-line arguments."""
    job, options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foldwright").setLevel(logging.INFO)
    run = job(build_session(f"foldwright {job.__name__}"), **options)
    print(json.dumps(run and {"path": run.path, **run.report}, indent=2))
    if run and run.report.get("submission", True) is None:
        raise SystemExit("Nothing was submitted.")


def parse_args(argv: Sequence[str] | None) -> tuple[Job, dict[str, Any]]:
    """Parse the command line and return the selected job and its keyword arguments."""
    parser = argparse.ArgumentParser("foldwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOB_REGISTRY.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )
    options = vars(parser.parse_args(argv))
    job = JOB_REGISTRY[options.pop("job")]
    if "target" in options:
        target, id_column, ignore = map(options.pop, ("target", "id", "ignore"))
        options["spec"] = TableSpec(
            target, id_column, tuple(ignore), options.pop("multi_line")
        )
    if "trials" in options:
        trials, seconds, fixed_params, max_trees = map(
            options.pop, ("trials", "seconds", "fix", "max_trees")
        )
        if (trials, seconds, fixed_params, max_trees) != (None, None, [], None):
            try:
                options["budget"] = Budget(
                    trials, seconds, dict(fixed_params), max_trees
                )
            except ValueError as error:
                parser.error(str(error))
    return job, options


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _OPTIONS:
            required = parameter.default is parameter.empty
            kwargs = {"required": True} if required else {"default": parameter.default}
            parser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS[name]
            )
        elif name == "spec":
            parser.add_argument("--target", required=True, help="the column to predict")
            parser.add_argument(
                "--id", default="id", help="the id column; made if it is absent"
            )
            parser.add_argument(
                "--ignore", nargs="+", default=[], help="columns to leave out"
            )
            parser.add_argument("--multi-line", **_OPTIONS["multi_line"])
        elif name == "budget":
            parser.add_argument(
                "--trials", type=int, help="end each search after so many trials"
            )
            parser.add_argument(
                "--seconds", type=float, help="end each search after so long"
            )
            parser.add_argument(
                "--max-trees", type=int, help="shorten models to so many trees"
            )
            parser.add_argument(
                "--fix",
                nargs="+",
                type=_fixed_parameter,
                default=[],
                metavar="NAME=VALUE",
                help="model parameters not to search, such as trees=50",
            )


def _fixed_parameter(text: str) -> tuple[str, Choice]:
    name, value = text.split("=", 1)
    valid_names = sorted(BoostedTrees().params | RandomForest().params)
    if name not in valid_names:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of {', '.join(valid_names)}"
        )
    try:
        return name, fixed(json.loads(value))
    except json.JSONDecodeError:
        return name, fixed(value)
