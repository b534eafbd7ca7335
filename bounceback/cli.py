"""Command-line interface: ``python -m bounceback <job> <source> [options]``.

A job's keyword parameters are exposed as options. The exit code is 0 on success, 1 if the job ran but found failed
checks, mismatched counts or a stale feed, and 2 if it couldn't run.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from bounceback.jobs import FINDINGS_FILTERS, JOBS, STREAMS
from bounceback.plans.rebuild import PhaseFailed
from bounceback.session import start_session
from bounceback.sources.scratch import stored
from bounceback.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCESS, FINDINGS, ERROR = 0, 1, 2

# Parsers for option types that can't be constructed directly from a string.
_OPTION_PARSERS: dict[Any, Callable[[str], Any]] = {
    str | None: str,
    int | None: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    tuple[int, ...]: lambda text: tuple(map(int, text.split(","))),
    Mapping[str, int]: json.loads,
    Mapping[str, str]: json.loads,
}


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for param in list(inspect.signature(job).parameters.values())[2:]:
        if param.annotation is bool:
            parse_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            parse_kwargs = {
                "type": _OPTION_PARSERS.get(param.annotation, param.annotation)
            }
        default_label = (
            "none, so that nothing outlasts the run"
            if param.name == "target"
            else param.default
        )
        flag = f"--{param.name.replace('_', '-')}"
        subparser.add_argument(
            flag,
            default=param.default,
            help=f"default: {default_label}",
            **parse_kwargs,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bounceback", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in (JOBS | STREAMS).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        if name in STREAMS:
            subparser.add_argument("inbox", help="the folder to watch for deliveries")
            subparser.add_argument(
                "target", help="the warehouse folder to keep current"
            )
            subparser.add_argument(
                "--once",
                action="store_true",
                help="stop when all waiting deliveries are done",
            )
            subparser.add_argument(
                "--every",
                default="1 minute",
                help="the time between batches; default: 1 minute",
            )
        else:
            subparser.add_argument(
                "source",
                help="a folder of input tables or landed files, or a warehouse",
            )
            subparser.add_argument(
                "--output",
                help="a new folder for the result as Parquet, instead of a preview",
            )
            _add_options(subparser, job)
    return parser


def run_job(
    spark: SparkSession,
    name: str,
    source: str,
    output: str | None = None,
    **options: Any,
) -> int:
    """Run a batch job, write or show its result, and return the exit code."""
    result_df = JOBS[name](spark, source, **options)
    if name in FINDINGS_FILTERS:
        result_df = stored(result_df)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(50, truncate=False)
    return (
        FINDINGS
        if name in FINDINGS_FILTERS
        and not result_df.where(FINDINGS_FILTERS[name]).isEmpty()
        else SUCCESS
    )


def run_stream(
    spark: SparkSession, name: str, inbox: str, target: str, once: bool, every: str
) -> int:
    """Run a streaming job on ``inbox`` until it is stopped or, with ``once``, until the backlog is processed."""
    job = STREAMS[name](Warehouse(spark, target), inbox)
    if once:
        job.catch_up()
    else:
        job.start(processingTime=every).awaitTermination()
    return SUCCESS


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the requested job, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bounceback").setLevel(logging.INFO)
    try:
        spark = start_session(settings={"spark.app.name": f"bounceback {name}"})
        return (run_stream if name in STREAMS else run_job)(spark, name, **options)
    except PhaseFailed as exc:
        log.error("%s", exc)
        return FINDINGS
    except (AnalysisException, LookupError, OSError, ValueError) as exc:
        log.error("%s can't run: %s", name, exc)
    except Exception:
        log.exception("%s failed", name)
    return ERROR
