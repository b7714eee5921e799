"""Command-line interface: ``tillwatch stages``, ``tillwatch job`` and ``tillwatch list``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.models.growth import BoostingSettings
from tillwatch.plans import (
    evaluation,
    explanation,
    exploration,
    intake,
    refresh,
    risk,
    stages,
    training,
    transactions,
    users,
)
from tillwatch.session import build_session
from tillwatch.sources.schemas import SchemaError
from tillwatch.sources.tables import TIME_FORMATS_SETTING, write_parquet
from tillwatch.streaming import arrivals, history, live_users, monitors
from tillwatch.streaming.runner import TriggerConfig

_JOB_MODULES = (
    intake,
    users,
    transactions,
    exploration,
    training,
    evaluation,
    explanation,
    risk,
    refresh,
    stages,
    arrivals,
    live_users,
    history,
    monitors,
)

JOBS = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        FileNotFoundError,
        FileExistsError,
        SchemaError,
        stages.MissingStageError,
    ) as error:
        print(f"tillwatch: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:38}{inspect.getdoc(job).splitlines()[0]}")


def _run_stages(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    settings = BoostingSettings(max_rounds=arguments.max_rounds)
    workflow = stages.Workflow(
        spark, arguments.data_dir, arguments.output_dir, settings
    )
    stages_run = workflow.run(arguments.only, arguments.force)
    print(
        f"Ran {', '.join(stages_run)}"
        if stages_run
        else "Nothing to do: all stages are finished"
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.name]
    options = {
        "output_dir": arguments.output_dir,
        "model_dir": arguments.model,
        "pace": TriggerConfig(interval=arguments.every),
        "settings": BoostingSettings(max_rounds=arguments.max_rounds),
    }
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    result = job(_create_session(arguments), arguments.data_dir, **kwargs)
    if arguments.output_dir and "output_dir" not in kwargs:
        result = write_parquet(result, f"{arguments.output_dir}/{arguments.name}")
    result.show()


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    spark_conf = {TIME_FORMATS_SETTING: "|".join(arguments.time_format)}
    return build_session(
        arguments.master, spark_conf if arguments.time_format else None
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwatch", description="Payment fraud analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    commands.add_parser("list", help="describe every job").set_defaults(
        command=_list_jobs
    )

    stages_cmd = commands.add_parser(
        "stages", help="run features, training, explanation and rules"
    )
    stages_cmd.set_defaults(command=_run_stages)
    stages_cmd.add_argument("data_dir")
    stages_cmd.add_argument("output_dir")
    stages_cmd.add_argument(
        "--only", nargs="+", choices=stages.STAGES, help="run just these stages"
    )
    stages_cmd.add_argument(
        "--force", action="store_true", help="also run finished stages"
    )

    job_cmd = commands.add_parser(
        "job", help="run one job and show the start of its result"
    )
    job_cmd.set_defaults(command=_run_job)
    job_cmd.add_argument("name", choices=JOBS, metavar="NAME")
    job_cmd.add_argument("data_dir")
    job_cmd.add_argument(
        "output_dir", nargs="?", help="where the job's tables are stored"
    )
    job_cmd.add_argument(
        "--model", help="a trained model's folder, to use instead of model_trees"
    )
    job_cmd.add_argument(
        "--every", help="keep a stream running at this interval, e.g. '1 minute'"
    )

    for command in (stages_cmd, job_cmd):
        command.add_argument(
            "--master", help="Spark master; leave unset under spark-submit"
        )
        command.add_argument(
            "--max-rounds",
            type=int,
            default=BoostingSettings.max_rounds,
            help="trees per model",
        )
        command.add_argument(
            "--time-format",
            action="append",
            default=[],
            help="a pattern for times that are not ISO 8601, e.g. 'dd.MM.yyyy HH:mm'",
        )
    return parser
