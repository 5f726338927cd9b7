"""The commands of the command line: their arguments, and the jobs that they start."""

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

Job = Callable[[SparkSession, Namespace], None]

# Says what is wrong with a combination of arguments, before any session is started.
ArgsValidator = Callable[[Namespace], str | None]

DIRECTORY_ARGS = {
    "data": "folder with the source tables, or a curated zone",
    "landing": "landing zone",
    "curated": "curated zone",
    "analytics": "analytics zone",
    "lake": "folder of the lake",
    "live": "folder with the outputs of the live stages",
    "facts": "folder with the batch data that the live stages use",
    "state": "folder with the restart state of the live stages",
}


def add_command(
    commands: Action,
    name: str,
    job: Job,
    *folders: str,
    check: ArgsValidator | None = None,
) -> ArgumentParser:
    """Add a command that needs the named `FOLDERS` and is described by its job's docstring."""
    command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
    command.set_defaults(job=job, check=check)
    for folder in folders:
        command.add_argument(f"--{folder}", required=True, help=DIRECTORY_ARGS[folder])
    return command
