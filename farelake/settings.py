"""Load quality limits, gold options and extra columns from TOML. Omitted settings use defaults.

[limits]
passengers = [1, 8]

[gold]
grid_precision = 3
weekday_names = { 1 = "Sunday", 2 = "Monday" }

[columns]
airfield_fee = { type = "double", aliases = ["airport_fee"] }
"""

import tomllib
from dataclasses import dataclass, fields
from typing import Any

from farelake.operators.cleaning import DEFAULT_LIMITS, QualityLimits
from farelake.operators.declared import DeclaredColumns, DeclaredColumn
from farelake.plans.gold import DEFAULT_GOLD_OPTIONS, GoldOptions


@dataclass(frozen=True)
class Settings:
    """Values for the jobs' `limits`, `options` and `declared` arguments."""

    limits: QualityLimits = DEFAULT_LIMITS
    options: GoldOptions = DEFAULT_GOLD_OPTIONS
    declared: DeclaredColumns = ()


def load_settings(path: str) -> Settings:
    """Load a local settings file, rejecting unknown keys so that typos don't go unnoticed."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    _reject_unknown_keys(config, {"limits", "gold", "columns"})
    limits = config.get("limits", {})
    gold = config.get("gold", {})
    _reject_unknown_keys(limits, {field.name for field in fields(QualityLimits)})
    _reject_unknown_keys(gold, {field.name for field in fields(GoldOptions)})
    return Settings(
        QualityLimits(
            **{name: _parse_limit(name, value) for name, value in limits.items()}
        ),
        GoldOptions(
            **{name: _with_numeric_codes(value) for name, value in gold.items()}
        ),
        tuple(
            _parse_declared_column(*entry)
            for entry in config.get("columns", {}).items()
        ),
    )


def _reject_unknown_keys(section: dict[str, Any], allowed_keys: set[str]) -> None:
    unknown_keys = sorted(section.keys() - allowed_keys)
    if unknown_keys:
        raise ValueError(
            f"Unknown settings {unknown_keys}; known are {sorted(allowed_keys)}"
        )


def _parse_limit(name: str, value: Any) -> tuple[float, float]:
    match value:
        case [int() | float() as lower, int() | float() as upper] if lower <= upper:
            return lower, upper
    raise ValueError(f"The limit {name} must be [least, most], not {value!r}")


def _parse_declared_column(name: str, value: Any) -> DeclaredColumn:
    match value:
        case {"type": str() as dtype} if isinstance(value.get("aliases", []), list):
            _reject_unknown_keys(value, {"type", "aliases"})
            return DeclaredColumn(name, dtype, tuple(value.get("aliases", ())))
    raise ValueError(f"The column {name} needs a type, and may have a list of aliases")


def _with_numeric_codes(value: Any) -> Any:
    """Cast dict keys to int, since TOML keys are strings but labels are keyed by numeric code."""
    return (
        {int(code): label for code, label in value.items()}
        if isinstance(value, dict)
        else value
    )
