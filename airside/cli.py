"""Argument parsing for the ``airside`` CLI. Subcommands are implemented in ``commands``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from airside import commands
from airside.models.predictors import PREDICTORS
from airside.operators.lookups import LABEL_LOOKUPS
from airside.plans.catalog import JOBS
from airside.session import build_session

_DELIVERY = "folder of delivered CSV files"
_DATASET = "dataset folder"


def main(argv: Sequence[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.action is commands.list_jobs:
        commands.list_jobs()
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except commands.UsageError as error:
        parser.error(str(error))
    except FileExistsError as error:
        print(f"airside: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airside", description="Flight punctuality analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, **positionals: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(action)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for positional, help_text in positionals.items():
            subparser.add_argument(positional, help=help_text)
        return subparser

    _add_file_commands(add_command)
    _add_query_commands(add_command)
    _add_model_commands(add_command)
    _add_stream_command(add_command)
    return parser


def _add_file_commands(add_command: Callable) -> None:
    pairs = add_command(
        "pairs", commands.pairs, input=_DELIVERY, output="folder to create"
    )
    pairs.add_argument("--single-file", action="store_true", help="write one CSV file")
    pairs.add_argument(
        "--weekdays", help="lookup file; also save each flight's weekday name"
    )
    pairs.add_argument(
        "--correct-one-oclock", action="store_true", help="read 0100 as 1.0 hours"
    )

    prepare = add_command("prepare", commands.prepare_files, input=_DELIVERY)
    prepare.add_argument(
        "--month", default="", help="read only the files of this yyyy-MM"
    )
    help_text = (
        f"name the codes of a column from a lookup file: {', '.join(LABEL_LOOKUPS)}"
    )
    _add_key_value_option(prepare, "--label", "COLUMN", "FILE", help_text)
    _add_result_options(prepare)

    add_command("audit", commands.audit, input=_DELIVERY, output="folder to create")
    _add_result_options(add_command("infer", commands.infer, input=_DELIVERY))
    _add_result_options(add_command("unite", commands.unite, input=_DELIVERY))
    _add_result_options(add_command("describe", commands.describe, input=_DELIVERY))
    add_command("append", commands.append, input=_DELIVERY, history="history folder")
    add_command(
        "extend", commands.extend, input=_DELIVERY, pairs="folder of saved pairs"
    )


def _add_query_commands(add_command: Callable) -> None:
    sql = add_command("sql", commands.sql, query="Spark SQL statement")
    source = sql.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help=_DELIVERY)
    source.add_argument("--data", help="dataset folder; all its tables are offered")
    _add_key_value_option(
        sql, "--lookup", "NAME", "FILE", "offer a lookup file as a table"
    )
    _add_result_options(sql)

    as_of = add_command(
        "as-of", commands.as_of, versions="table stored by flight_version_history"
    )
    as_of.add_argument(
        "instant", type=datetime.fromisoformat, help="ISO 8601; UTC unless stated"
    )
    _add_result_options(as_of)

    add_command("list", commands.list_jobs)
    run = add_command("run", commands.run)
    run.add_argument("job", choices=JOBS, metavar="job", help="see 'airside list'")
    run.add_argument("data", help=_DATASET)
    run.add_argument(
        "--store", help="folder for the tables and models that the job keeps"
    )
    _add_key_value_option(
        run, "--set", "NAME", "VALUE", "change a parameter that 'airside list' shows"
    )
    _add_result_options(run)


def _add_model_commands(add_command: Callable) -> None:
    train = add_command("train", commands.train)
    predict = add_command("predict", commands.predict)
    for subparser in (train, predict):
        subparser.add_argument("predictor", choices=PREDICTORS)
        subparser.add_argument("data", help=_DATASET)
        subparser.add_argument("model", help="folder of the saved model")
    _add_result_options(predict)


def _add_stream_command(add_command: Callable) -> None:
    watch = add_command("watch", commands.watch)
    watch.add_argument("job", choices=commands.STREAMS)
    watch.add_argument(
        "input", help="folder in which files appear: CSV for 'files', else Parquet"
    )
    watch.add_argument("output", help="folder for the job's tables and checkpoint")
    watch.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    watch.add_argument("--every", default="1 minute", help="time between batches")
    watch.add_argument("--max-files", type=int, default=1_000, help="files per batch")
    watch.add_argument("--weekdays", help="lookup file, for 'weekdays'")
    watch.add_argument(
        "--model", help="model saved by 'airside train risk', for 'risk'"
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    parser.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    parser.add_argument("--rows", type=int, default=20, help="rows to show")


def _add_key_value_option(
    parser: argparse.ArgumentParser, option: str, key: str, value: str, help_text: str
) -> None:
    repeatable = {"nargs": 2, "action": "append", "default": []}
    parser.add_argument(
        option, metavar=(key, value), help=f"{help_text}; may be repeated", **repeatable
    )
