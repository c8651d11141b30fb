"""Job registration and shared CLI options."""

import os
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from tillflow.sources.database import Database
from tillflow.streaming.runner import StreamRun

Run = Callable[[SparkSession, Namespace], None]

_CREDENTIAL_ENV_VARS = {
    "user": "TILLFLOW_DATABASE_USER",
    "password": "TILLFLOW_DATABASE_PASSWORD",
}


@dataclass(frozen=True)
class Option:
    flag: str
    settings: dict


def option(flag: str, help_text: str, **kwargs: object) -> Option:
    """Define a CLI option from ``add_argument`` keyword arguments. It is required unless it has a default."""
    return Option(
        flag, {"help": help_text, "required": "default" not in kwargs, **kwargs}
    )


@dataclass(frozen=True)
class Job:
    run: Run
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


class JobRegistry(list[Job]):
    def add(self, *options: Option) -> Callable[[Run], Run]:
        """Register the decorated function as a subcommand, using its docstring as the help text."""

        def register(func: Run) -> Run:
            self.append(Job(func, options))
            return func

        return register


SOURCE_TOPIC = option(
    "--source", "topic to read: kafka://host:port/name, or a folder standing in for one"
)
TOPIC = option(
    "--topic", "topic to write: kafka://host:port/name, or a folder standing in for one"
)
WAREHOUSE = option(
    "--warehouse", "where the keyed tables live: a jdbc: URL or a folder"
)
INDEX = option(
    "--index", "the http(s):// address of a search cluster, or a folder for bulk files"
)
OUTPUT = option("--output", "folder of the table to write")
ECHO = option("--echo", "also print every record", action="store_true", default=False)
FINISH = option(
    "--finish",
    "the input has ended: flush what is still open",
    action="store_true",
    default=False,
)
STREAMING = (
    option("--checkpoint", "folder for read positions and state; reuse it to resume"),
    option(
        "--interval",
        "keep running, with a batch every e.g. '10 seconds'; else catch up and end",
        default=None,
    ),
)


def build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval)


def resolve_warehouse(location: str) -> Database | str:
    """Return a ``Database`` for a JDBC URL, or the directory path unchanged.

    Credentials are read from environment variables to keep them off the command line.
    """
    if not location.startswith("jdbc:"):
        return location
    return Database(
        location,
        {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        },
    )


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
