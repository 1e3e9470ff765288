"""Command-line interface. Each command's options are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Iterator, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import partial
from typing import Any

from tillwatch.commands import COMMANDS
from tillwatch.errors import InputError
from tillwatch.session import build_session

log = logging.getLogger("tillwatch")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on an ``InputError``."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        COMMANDS[name](build_session(f"tillwatch {name}"), **options)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tillwatch", description="Fraud analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def override(settings: Any, name: str, text: str) -> Any:
    """Return a copy of ``settings`` with one field set to the value parsed from ``text``.

    Use a dotted name, such as ``boosted.trees``, for a nested field.
    """
    field_name, _, nested_path = name.partition(".")
    current = getattr(settings, field_name)
    updated = (
        override(current, nested_path, text)
        if nested_path
        else _parse_setting_value(current, text)
    )
    return replace(settings, **{field_name: updated})


class _OverrideAction(argparse.Action):
    """Apply a ``--set NAME=VALUE`` override to a command's settings."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        name, _, text = values.partition("=")
        settings = getattr(namespace, self.dest)
        if name not in dict(_flatten_settings(settings)):
            parser.error(f"there is no setting {name}")
        try:
            setattr(namespace, self.dest, override(settings, name, text))
        except ValueError:
            parser.error(f"{text!r} is no value for {name}")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(flag, required=True, metavar="LOCATION")
    elif default is None:
        parser.add_argument(flag)
    elif is_dataclass(default):
        defaults_text = ", ".join(
            f"{name}={_format_setting_value(value)}"
            for name, value in _flatten_settings(default)
        )
        parser.add_argument(
            "--set",
            dest=parameter.name,
            action=_OverrideAction,
            default=default,
            metavar="NAME=VALUE",
            help=f"override a setting; the defaults are {defaults_text}",
        )
    elif isinstance(default, bool):
        action = argparse.BooleanOptionalAction
        parser.add_argument(
            flag, action=action, default=default, help=f"default: {default}"
        )
    else:
        parse_value = partial(_parse_setting_value, default)
        help_text = f"default: {_format_setting_value(default)}"
        parser.add_argument(flag, type=parse_value, default=default, help=help_text)


def _parse_setting_value(example: Any, text: str) -> Any:
    """Parse ``text`` as the type of ``example``. Tuple items are comma-separated."""
    if isinstance(example, tuple):
        return tuple(
            map(type(example[0]) if example else str, filter(None, text.split(",")))
        )
    return type(example)(text)


def _format_setting_value(value: Any) -> str:
    return ",".join(map(str, value)) if isinstance(value, tuple) else str(value)


def _flatten_settings(settings: Any, prefix: str = "") -> Iterator[tuple[str, Any]]:
    for field in fields(settings):
        value = getattr(settings, field.name)
        if is_dataclass(value):
            yield from _flatten_settings(value, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, value
