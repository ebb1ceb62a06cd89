"""Command-line interface: ``python -m samplekin JOB --data FOLDER --workspace FOLDER [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from samplekin.model import Model
from samplekin.operators.training import TrainingSettings
from samplekin.plans import learning, preprocessing, publishing, releases, search
from samplekin.schemas import FEATURE_SERVICES
from samplekin.session import build_session
from samplekin.sources.destinations import Destination
from samplekin.sources.tables import Tables
from samplekin.sources.workspace import Release, Workspace
from samplekin.streaming import features, requests, service

JOBS: dict[str, Callable] = {
    "validate-reports": preprocessing.validate_reports,
    "stage-reports": preprocessing.stage_reports,
    "rate-rules": preprocessing.rate_rules,
    "preprocess": preprocessing.preprocess,
    "build-feature-store": preprocessing.build_feature_store,
    "merge-updates": preprocessing.merge_updates,
    "compact-feature-log": preprocessing.compact_feature_log,
    "export-features": preprocessing.export_features,
    "publish-features": publishing.publish_features,
    "deliver-changes": publishing.deliver_changes,
    "audit-destinations": publishing.audit_destinations,
    "export-training-delta": preprocessing.export_training_delta,
    "prepare-model-input": learning.prepare_model_input,
    "train": learning.train_classifier,
    "retrain": learning.retrain_classifier,
    "cross-validate": learning.cross_validate,
    "validate-retraining": learning.validate_retraining,
    "measure-forgetting": learning.measure_forgetting,
    "import-models": learning.import_models,
    "compare-models": learning.compare_model_versions,
    "build-index": search.build_index,
    "compare-indexes": search.compare_index_versions,
    "build-cells": search.build_cells,
    "related": search.related_to,
    "answer-requests": search.write_answers,
    "build-graphs": search.relationship_graphs,
    "export-graphs": search.export_graphs,
    "bootstrap": releases.bootstrap,
    "refresh": releases.refresh,
    "publish": releases.publish_newest,
    "roll-back": releases.roll_back,
    "release-history": releases.release_history,
    "release-decisions": releases.release_decisions,
    "report-feed": features.report_feed,
    "training-feed": features.training_feed,
    "change-feed": features.change_feed,
    "index-feed": features.index_feed,
    "class-count-feed": features.class_count_feed,
    "prediction-feed": requests.prediction_feed,
    "relationship-feed": requests.relationship_feed,
    "serve": service.serve,
    "pack-outputs": service.pack_outputs,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


_KEY_VALUE_ARG_SPEC = {
    "action": "append",
    "default": [],
    "type": _parse_key_value,
    "metavar": "NAME=VALUE",
}
# Each job exposes only the options that match its parameter names.
_OPTIONS = {
    "service": {"choices": FEATURE_SERVICES},
    "services": {"choices": FEATURE_SERVICES, "nargs": "+"},
    "written_at": {
        "type": int,
        "help": "epoch second to stamp on features; a rerun takes the same",
    },
    "upsert": {
        "action": "store_true",
        "help": "also upsert the features into the wide table",
    },
    "adopt": {
        "action": argparse.BooleanOptionalAction,
        "help": "merge in the table sample_features",
    },
    "since": {"type": int, "help": "train on samples written after this epoch second"},
    "first_checkpoint": {
        "type": int,
        "help": "the checkpoint to use until one is stored",
    },
    "destination": {"help": "the path, or catalog table, to write to"},
    "delivery": {
        "help": "a name for this delivery, to send with each row along with is_new"
    },
    "repair": {
        "action": "store_true",
        "help": "send the rows of missing, stale and doubled keys again",
    },
    "to_format": {
        "help": "the Spark data source to write with, or 'table' for a catalog"
    },
    "to_option": {
        "action": "append",
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
        "help": "a writer option",
    },
    "long": {
        "action": "store_true",
        "help": "a row per sample and service instead of one per sample",
    },
    "append": {"action": "store_true", "help": "add to a destination that exists"},
    "log_batches": {
        "action": "store_true",
        "help": "save every batch's loss and accuracy with the model",
    },
    "folds": {
        "type": int,
        "help": "how many parts to hold out in turn; a refresh also takes 0",
    },
    "carry_over": {
        "action": argparse.BooleanOptionalAction,
        "help": "keep late and left-over samples for training",
    },
    "max_drop": {
        "type": float,
        "help": "hold back a retrained model whose accuracy falls by more than this",
    },
    "to_version": {"type": int, "help": "the model version to serve again"},
    "old_version": {
        "type": int,
        "help": "by default the model version before the new one",
    },
    "new_version": {"type": int, "help": "by default the greatest model version"},
    "sha256": {"nargs": "+", "help": "the samples to find relatives of"},
    "k": {"type": int, "help": "how many nearest samples to consider"},
    "approximate": {
        "action": "store_true",
        "help": "search the cells saved by build-cells",
    },
    "offline": {
        "action": "store_true",
        "help": "answer without reading sample_objects",
    },
    "compression": {"help": "the codec of the JSON files: by default gzip, or 'none'"},
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "answer_interval": {"help": "how often to answer the waiting requests"},
    "refresh_interval": {"help": "how often to retrain on the waiting updates"},
}
_SETTING_TYPES = {
    "epochs": int,
    "batch_size": int,
    "learning_rate": float,
    "keep_probability": float,
    "seed": int,
    "local_steps": int,
    "shards": int,
    "round_base": int,
    "block_momentum": float,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job = JOBS[args["job"]]
    job_kwargs = {name: args[name] for name in _OPTIONS if name in args}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is Destination:
            job_kwargs[name] = _destination(name, args)
    if settings := {name: args[name] for name in _SETTING_TYPES if name in args}:
        job_kwargs["settings"] = TrainingSettings(**settings)

    spark = build_session()
    tables = Tables(
        spark, args["data"], args["format"], dict(args["input"]), dict(args["option"])
    )
    match job(Workspace(tables, args["workspace"], dict(args["output"])), **job_kwargs):
        case StreamingQuery() as query:
            query.awaitTermination()
        case service.Service():
            spark.streams.awaitAnyTermination()
        case DataFrame() as result:
            result.show(args["show"], truncate=64)
        case Model() as model:
            print(*model.history, f"saved model version {model.version}", sep="\n")
        case Release() as release:
            print(f"serving model version {release.model_version} ({release.outcome})")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data",
        required=True,
        help="the folder, or catalog namespace, of the input tables",
    )
    common.add_argument(
        "--workspace", required=True, help="the folder for everything that jobs write"
    )
    common.add_argument(
        "--format",
        default="parquet",
        help="a Spark data source, or 'table' for a catalog",
    )
    common.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    common.add_argument(
        "--input", **_KEY_VALUE_ARG_SPEC, help="the location of one input table"
    )
    common.add_argument(
        "--output", **_KEY_VALUE_ARG_SPEC, help="the location of one output"
    )
    common.add_argument(
        "--option", **_KEY_VALUE_ARG_SPEC, help="an option for reading the input tables"
    )

    parser = argparse.ArgumentParser(prog="samplekin")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(job_parser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "settings":
            for setting, setting_type in _SETTING_TYPES.items():
                parser.add_argument(_to_flag(setting), type=setting_type)
        elif parameter.annotation is Destination:
            _add_writer_option(parser, name)
        elif name in _OPTIONS:
            parser.add_argument(
                _to_flag(name),
                required=parameter.default is parameter.empty,
                **_OPTIONS[name],
            )


def _add_writer_option(parser: argparse.ArgumentParser, name: str) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(f"--{name}-to", help=f"the location of the {name} table")
    target_group.add_argument(
        f"--{name}-table", help=f"the name of the {name} table in a catalog"
    )
    parser.add_argument(
        f"--{name}-format", default="parquet", help="its Spark data source"
    )
    parser.add_argument(
        f"--{name}-option", **_KEY_VALUE_ARG_SPEC, help="an option for writing it"
    )


def _destination(name: str, args: dict) -> Destination:
    in_catalog = f"{name}_table" in args
    target = args[f"{name}_table" if in_catalog else f"{name}_to"]
    return Destination(
        target, args[f"{name}_format"], dict(args[f"{name}_option"]), in_catalog
    )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
