"""Generate command-line options from the keyword-only parameters of jobs."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from types import UnionType
from typing import get_args, get_origin


def add_commands(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable],
    parent_parser: argparse.ArgumentParser,
) -> None:
    """Add a subcommand per job, with the job's own options and those inherited from ``parent_parser``.

    A parameter with a dataclass default expands to one option per field.
    """
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[parent_parser],
            help=description.partition("\n")[0],
            description=description,
            allow_abbrev=False,
        )
        subparser.set_defaults(job=job)
        for param in get_keyword_only_parameters(job):
            if is_dataclass(param.default):
                for field in fields(param.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)


def get_keyword_only_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the keyword-only parameters of ``job``."""
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def get_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the keyword arguments for the selected job from the parsed command line."""
    return {
        param.name: _get_option_value(param, args)
        for param in get_keyword_only_parameters(args.job)
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add an option that takes multiple values for a sequence, a JSON object for a mapping, or one typed value."""
    option_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if get_origin(option_type) in (Sequence, tuple):
        type_kwargs = {"nargs": "+", "type": get_args(option_type)[0]}
    elif get_origin(option_type) is Mapping:
        type_kwargs = {
            "type": lambda text: _parse_json_mapping(text, get_args(option_type)[1]),
            "metavar": "JSON",
        }
    else:
        type_kwargs = {"type": option_type}
    is_required = default is inspect.Parameter.empty
    default_kwargs = (
        {"required": True}
        if is_required
        else {"default": default, "help": "default: %(default)s"}
    )
    parser.add_argument(f"--{name.replace('_', '-')}", **default_kwargs, **type_kwargs)


def _parse_json_mapping(text: str, value_type: type) -> dict:
    entries = json.loads(text)
    return (
        {key: value_type(**value) for key, value in entries.items()}
        if is_dataclass(value_type)
        else entries
    )


def _get_option_value(param: inspect.Parameter, args: argparse.Namespace) -> object:
    if is_dataclass(param.default):
        overrides = {
            field.name: getattr(args, field.name) for field in fields(param.default)
        }
        return replace(param.default, **overrides)
    return getattr(args, param.name)
