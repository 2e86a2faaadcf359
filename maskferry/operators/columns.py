"""Column-level operators: choosing sensitive and plain columns, filling, text forms.

All of them are projections: no shuffle, no extra scan, and Catalyst prunes
the columns they drop all the way into the source scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskferry.functions.names import resolve
from maskferry.functions.text import text_of


def resolve_columns(df: DataFrame, columns: str | Sequence[str]) -> list[str]:
    """Resolve a sensitive-column list against ``df``'s schema (see ``functions.names``)."""
    return resolve(columns, df.columns)


def select_sensitive(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Only the listed columns, in list order, with the source's spelling and types."""
    names = resolve_columns(df, columns)
    return df.select(*[F.col(_quote(n)) for n in names])


def select_plain(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Every column not listed, in source order. Unknown names raise instead of being ignored."""
    names = set(resolve_columns(df, columns))
    return df.select(*[F.col(_quote(n)) for n in df.columns if n not in names])


def fill_blank(df: DataFrame) -> DataFrame:
    """NULL becomes '' in every string column; other columns keep their values and NULLs."""
    return df.select(
        *[
            F.coalesce(F.col(_quote(f.name)), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(_quote(f.name))
            for f in df.schema.fields
        ]
    )


def stringify(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every column (or only ``columns``) as a nullable string in its fixed text form."""
    wanted = set(df.columns if columns is None else columns)
    return df.select(
        *[
            text_of(F.col(_quote(f.name)), f.dataType).alias(f.name) if f.name in wanted else F.col(_quote(f.name))
            for f in df.schema.fields
        ]
    )


def plain_then_sensitive(df: DataFrame, sensitive: Sequence[str]) -> list[str]:
    """Output column order of a migration: plain columns in source order, then the sensitive ones."""
    chosen = set(sensitive)
    return [c for c in df.columns if c not in chosen] + list(sensitive)


def unused_name(df: DataFrame | Sequence[str], stem: str) -> str:
    """A column name that does not collide with any column of ``df`` (ignoring case)."""
    taken = {c.lower() for c in (df.columns if isinstance(df, DataFrame) else df)}
    name, i = f"__{stem}", 0
    while name.lower() in taken:
        i += 1
        name = f"__{stem}_{i}"
    return name


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


quote_name = _quote
