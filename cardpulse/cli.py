"""Command-line interface. Subcommands and their options are generated from the function signatures in ``commands``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Any, get_args, get_type_hints

from pyspark.sql import SparkSession

from cardpulse.commands import COMMANDS
from cardpulse.session import build_session


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_ARGUMENT_OPTIONS_BY_TYPE = {
    datetime: {"type": instant, "metavar": "TIME"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    bool: {"action": "store_true"},
}


def _iter_parameters(function: Callable) -> Iterator[tuple[str, type, Any]]:
    """Yield each parameter's name, type and default, skipping the SparkSession and unwrapping ``X | None`` to ``X``."""
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if hints[name] is not SparkSession:
            yield name, (get_args(hints[name]) or [hints[name]])[0], parameter.default


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for name, param_type, default in _iter_parameters(function):
        if is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        kwargs = (
            {"required": True}
            if default is inspect.Parameter.empty
            else {"default": default}
        )
        help_text = "default: %(default)s" if kwargs.get("default") else None
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            help=help_text,
            **kwargs,
            **_ARGUMENT_OPTIONS_BY_TYPE.get(param_type, {"type": param_type}),
        )


def _build_kwargs(function: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, options))
            if is_dataclass(param_type)
            else options[name]
        )
        for name, param_type, _ in _iter_parameters(function)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardpulse", description="Card-fraud features, training and scoring on Spark."
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        _add_options(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            function,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active SparkSession if there is one."""
    options = vars(build_parser().parse_args(argv))
    app_name = f"cardpulse {options['command']}"
    function = COMMANDS[options["command"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardpulse").setLevel(logging.INFO)
    try:
        kwargs = _build_kwargs(function, options)
        function(
            SparkSession.getActiveSession()
            or build_session(app_name, dict(options["conf"])),
            **kwargs,
        )
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"{app_name}: {error}") from error
