"""Source configuration: which folders feed which table, and by which key.

A source is one lookup table fed by change events.  Its configuration is a
handful of rows (name, folder prefix, primary key, log table name), so it is
read once on the driver and turned into literal column expressions; it never
grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table


@dataclass(frozen=True)
class SourceSpec:
    """One configured source table."""

    name: str
    prefix: str
    key_columns: tuple[str, ...]
    log_table: str

    @staticmethod
    def parse_key(text: str) -> tuple[str, ...]:
        """``"A, B"`` -> ``("A", "B")``."""
        return tuple(part.strip() for part in text.split(",") if part.strip())


def specs_from_frame(df: DataFrame) -> list[SourceSpec]:
    """Collect a cdc_sources-shaped frame (configuration, one row per source) into specs."""
    rows = df.select("source_name", "source_prefix", "key_columns", "log_table").collect()
    specs = [
        SourceSpec(r.source_name, r.source_prefix, SourceSpec.parse_key(r.key_columns), r.log_table)
        for r in rows
    ]
    return sorted(specs, key=lambda s: s.name)


def load_specs(spark: SparkSession, base_dir: str) -> list[SourceSpec]:
    """Read the ``cdc_sources`` table of ``base_dir``."""
    return specs_from_frame(read_table(spark, base_dir, "cdc_sources"))


def spec_frame(spark: SparkSession, specs: Sequence[SourceSpec]) -> DataFrame:
    """The specs as a small frame (source_name, source_prefix, key_columns array)."""
    return spark.createDataFrame(
        [(s.name, s.prefix, list(s.key_columns), s.log_table) for s in specs],
        "source_name string, source_prefix string, key_columns array<string>, log_table string",
    )


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def source_map_sql(specs: Sequence[SourceSpec]) -> str:
    """SQL ``map(prefix, name, ...)`` of the configured sources."""
    if not specs:
        return "CAST(map() AS map<string,string>)"
    return "map(" + ", ".join(f"{sql_text(s.prefix)}, {sql_text(s.name)}" for s in specs) + ")"


def key_map_sql(specs: Sequence[SourceSpec]) -> str:
    """SQL ``map(name, array(key columns), ...)`` of the configured sources."""
    if not specs:
        return "CAST(map() AS map<string,array<string>>)"
    entries = [
        f"{sql_text(s.name)}, CAST(array({', '.join(sql_text(k) for k in s.key_columns)}) AS array<string>)"
        for s in specs
    ]
    return "map(" + ", ".join(entries) + ")"


def source_name_of(prefix: Column, specs: Sequence[SourceSpec]) -> Column:
    """Map a folder prefix to its configured source name (NULL if unknown)."""
    if not specs:
        return F.lit(None).cast("string")
    pairs = []
    for s in specs:
        pairs += [F.lit(s.prefix), F.lit(s.name)]
    return F.create_map(*pairs)[prefix]


def key_columns_of(source_name: Column, specs: Sequence[SourceSpec]) -> Column:
    """Map a source name to the array of its key column names."""
    if not specs:
        return F.array().cast("array<string>")
    pairs = []
    for s in specs:
        pairs += [F.lit(s.name), F.array(*[F.lit(k) for k in s.key_columns])]
    return F.create_map(*pairs)[source_name]


def spec_by_name(specs: Sequence[SourceSpec], name: str) -> SourceSpec:
    for s in specs:
        if s.name == name:
            return s
    raise KeyError(f"unknown source {name!r}")
