"""The declared table catalog.

``table_columns`` lists, one row per declared column, every table of the
warehouse: staging ``mock_data``, the star ``dim_*`` and ``fact_sales``, and the
six ``report_*`` tables. Each row gives the declared type as written in the
DDL (``VARCHAR(100)``, ``DECIMAL(10,2)``, ``Int64`` ...), the VARCHAR length,
nullability, primary key, reference, report sort position and the staging
column the value is loaded from.

The catalog is schema metadata of fixed size (a few rows per table), so it is
read to the driver once and turned into schemas and rules there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "TEXT": "string",
    "STRING": "string",
    "INTEGER": "int",
    "INT": "int",
    "INT32": "int",
    "BIGINT": "bigint",
    "INT64": "bigint",
    "DATE": "date",
    "FLOAT64": "double",
    "DOUBLE": "double",
}


def spark_type(declared: str) -> str:
    """The Spark SQL type name of a declared column type."""
    t = declared.strip().upper()
    if t in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[t]
    if re.fullmatch(r"VARCHAR\s*\(\s*\d+\s*\)", t):
        return "string"
    m = re.fullmatch(r"DECIMAL\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)", t)
    if m:
        return f"decimal({int(m.group(1))},{int(m.group(2))})"
    raise ValueError(f"unknown declared type {declared!r}")


@dataclass(frozen=True)
class DeclaredColumn:
    table_name: str
    position: int
    column_name: str
    data_type: str
    max_length: int | None
    nullable: bool
    primary_key: bool
    refers_to: str | None
    sort_position: int | None
    source_column: str | None

    @property
    def spark_type(self) -> str:
        return spark_type(self.data_type)


class Catalog:
    """Declared tables, read once from a ``table_columns`` DataFrame."""

    def __init__(self, columns: list[DeclaredColumn]):
        seen: dict[tuple[str, str], DeclaredColumn] = {}
        for c in columns:
            seen.setdefault((c.table_name, c.column_name), c)
        self.columns = sorted(seen.values(), key=lambda c: (c.table_name, c.position))

    @classmethod
    def from_frame(cls, table_columns: DataFrame) -> "Catalog":
        fields = [f.name for f in DeclaredColumn.__dataclass_fields__.values()]
        rows = table_columns.select(*fields).collect()
        return cls([DeclaredColumn(**r.asDict()) for r in rows])

    @property
    def tables(self) -> list[str]:
        return sorted({c.table_name for c in self.columns})

    def table(self, name: str) -> list[DeclaredColumn]:
        cols = [c for c in self.columns if c.table_name == name]
        if not cols:
            raise KeyError(f"table {name!r} is not declared")
        return sorted(cols, key=lambda c: c.position)

    def schema(self, name: str) -> T.StructType:
        """The declared schema of a table, columns in position order."""
        return T.StructType.fromDDL(
            ", ".join(f"`{c.column_name}` {c.spark_type}" for c in self.table(name))
        )

    def sort_key(self, name: str) -> list[str]:
        """The report sort key: columns with a sort position, in that order."""
        keyed = [c for c in self.table(name) if c.sort_position is not None]
        return [c.column_name for c in sorted(keyed, key=lambda c: c.sort_position)]

    def length_rules(self) -> list[DeclaredColumn]:
        """Columns with a declared maximum length and a staging source column."""
        return [c for c in self.columns if c.max_length is not None and c.source_column]

    def non_nullable(self, name: str) -> list[str]:
        return [c.column_name for c in self.table(name) if not c.nullable]
