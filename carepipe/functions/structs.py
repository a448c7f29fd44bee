"""Schema-driven column builders: flatten nested structs, scalarise for loading, clean text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_struct(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace struct columns by one column per leaf field, named ``parent<sep>child``; arrays stay."""
    cols: list[Column] = []

    def walk(dtype, path, name):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, path + [f.name], f"{name}{sep}{f.name}" if name else f.name)
        else:
            cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(name))

    for field in df.schema.fields:
        walk(field.dataType, [field.name], field.name)
    return df.select(*cols)


def scalarise_for_load(df: DataFrame) -> DataFrame:
    """Arrays and maps become JSON text (empty -> NULL), booleans become 0/1; other columns unchanged."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType)):
            out.append(F.when(F.size(c) > 0, F.to_json(c)).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            out.append(c.cast("int").alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def collapse_whitespace(c) -> Column:
    """Control characters removed, runs of white space collapsed to one space, ends trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.regexp_replace(c, r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]", ""), r"\s+", " "))


def normalise_text(c) -> Column:
    """Lower-case; every run of non-alphanumeric characters becomes one space; ends trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", " "))
