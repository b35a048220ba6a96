"""Configuration validation, with error messages that name the invalid setting."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import Any, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from edgeloom.errors import ConfigError

T = TypeVar("T")


def validate_choice(description: str, value: Any, allowed: Collection[str]) -> str:
    """Return `value` in lowercase, raising `ConfigError` if that is not in `allowed`."""
    choice = str(value).lower()
    if choice not in allowed:
        raise ConfigError(
            f"unknown {description} {value!r}; choose from {', '.join(sorted(allowed))}"
        )
    return choice


def at_least(description: str, value: Any, minimum: int) -> int:
    """Validate that `value` is an integer of at least `minimum`, and return it."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ConfigError(
            f"{description} must be a whole number of at least {minimum}, not {value!r}"
        )
    return value


def find_column(description: str, schema: StructType, name: str) -> StructField:
    """Look up a column by exact name, falling back to a case-insensitive match."""
    candidates = [
        column for column in schema if column.name.lower() == str(name).lower()
    ]
    if not candidates:
        raise ConfigError(
            f"{description} has no column {name}; it has {', '.join(schema.names)}"
        )
    return next((column for column in candidates if column.name == name), candidates[0])


def require_columns(
    description: str, df: DataFrame, column_names: Iterable[str]
) -> None:
    """Raise `ConfigError` if `df` is missing any of the required columns."""
    for name in column_names:
        find_column(description, df.schema, name)


def validate_settings(
    description: str, func: Callable, settings: Mapping[str, Any], given: int = 0
) -> None:
    """Validate `settings` against the signature of `func`, skipping its first `given` parameters."""
    parameters = list(inspect.signature(func).parameters.values())[given:]
    unknown = sorted(set(settings) - {parameter.name for parameter in parameters})
    if unknown:
        raise ConfigError(f"{description} has no setting {', '.join(unknown)}")
    missing = [
        p.name
        for p in parameters
        if p.default is p.empty and settings.get(p.name) is None
    ]
    if missing:
        raise ConfigError(f"{description} needs the setting {', '.join(missing)}")


def call_with_settings(
    description: str, func: Callable[..., T], settings: Mapping[str, Any], *given: Any
) -> T:
    """Validate a config section and call `func` with it as keyword arguments."""
    validate_settings(description, func, settings, len(given))
    return func(*given, **settings)


def parse_choice(
    description: str,
    section: str | Mapping[str, Any],
    allowed: Collection[str],
    key: str = "type",
) -> tuple[str, dict[str, Any]]:
    """Parse `{"type": "csv", ...}`, or the shorthand `"csv"`, into the selected name and remaining settings."""
    settings = {key: section} if isinstance(section, str) else dict(section)
    return validate_choice(description, settings.pop(key, None), allowed), settings
