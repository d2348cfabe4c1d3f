"""Parse extra source columns, such as a new fee, using user-declared names and types."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import quoted
from farelake.functions.parsing import finite_or_null, parse_number, parse_time
from farelake.schema import NUMBERED_SILVER_SCHEMA, RAW_SOURCE_COLUMNS

_PARSERS = {
    "double": lambda text: finite_or_null(parse_number(text)),
    "int": lambda text: finite_or_null(parse_number(text)).try_cast("int"),
    "timestamp": parse_time,
    "string": lambda text: text,
}


@dataclass(frozen=True)
class DeclaredColumn:
    """A user-declared column of `type` double, int, timestamp or string, with optional aliases."""

    name: str
    type: str
    aliases: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.type not in _PARSERS:
            raise ValueError(
                f"The type of {self.name} must be one of {', '.join(_PARSERS)}"
            )
        if set(self.spellings) & {*NUMBERED_SILVER_SCHEMA.names, *RAW_SOURCE_COLUMNS}:
            raise ValueError(f"{self.name} or one of its aliases is a standard column")

    @property
    def spellings(self) -> list[str]:
        """The lowercased name and aliases, in order of precedence."""
        return [alias.lower() for alias in (self.name, *self.aliases)]


DeclaredColumns = Sequence[DeclaredColumn]


def parse_declared_columns(raw: DataFrame, declared: DeclaredColumns) -> DataFrame:
    """Coalesce each declared column and its aliases (case-insensitive) into one typed column.

    The first non-null value is parsed the same way as the standard columns. Missing or
    unparseable values become null; no rows are dropped.
    """
    if not declared:
        return raw

    def parse_column(column: DeclaredColumn) -> Column:
        matches = (
            name
            for alias in column.spellings
            for name in raw.columns
            if name.lower() == alias
        )
        raw_values = [F.col(quoted(name)).cast("string") for name in matches]
        return _PARSERS[column.type](
            F.coalesce(*raw_values, F.lit(None).cast("string"))
        )

    declared_names = {alias for column in declared for alias in column.spellings}
    passthrough = (
        quoted(name) for name in raw.columns if name.lower() not in declared_names
    )
    return raw.select(
        *passthrough, *(parse_column(column).alias(column.name) for column in declared)
    )
