"""SQL text for wide tables.

A table with hundreds of feature columns needs one expression per column.
Built as Column objects, each costs several round trips to the JVM; built as
SQL text, a whole projection or aggregate is parsed in one call. Every
per-feature projection and aggregate in the library goes through here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_double(name: str) -> str:
    return f"CAST({quote(name)} AS DOUBLE)"


def nan_as_null(name: str) -> str:
    """The column as a double, with NaN turned into NULL."""
    v = as_double(name)
    return f"(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"


def array_of(items: Iterable[str]) -> str:
    return "array(" + ", ".join(items) + ")"


def names_array(names: Iterable[str]) -> str:
    return array_of(literal(n) for n in names)


def any_null(names: Iterable[str], value=nan_as_null) -> str:
    """True when any of the columns is NULL (or NaN, with the default reading)."""
    names = list(names)
    return f"(size(array_compact({array_of(value(n) for n in names)})) < {len(names)})"


def select(df: DataFrame, exprs: Iterable[str]) -> DataFrame:
    return df.selectExpr(*list(exprs))


def group_by(
    df: DataFrame, keys: list[str], aggs: Iterable[str], where: str | None = None
) -> DataFrame:
    """``SELECT keys, aggs FROM df [WHERE ...] GROUP BY keys`` in one parse.

    Keys may carry an alias (``expr AS name``); the grouping uses the expression.
    """
    select_list = ", ".join(list(keys) + list(aggs))
    sql = f"SELECT {select_list} FROM {{df}}"
    if where:
        sql += f" WHERE {where}"
    if keys:
        sql += " GROUP BY " + ", ".join(k.rsplit(" AS ", 1)[0] for k in keys)
    return df.sparkSession.sql(sql, df=df)


def melt(df: DataFrame, features: list[str], keep: Iterable[str] = (), value=as_double) -> DataFrame:
    """Long form: the ``keep`` columns, then feature, pos (0-based) and value per feature.

    Used for per-feature statistics: the aggregate that follows groups by
    feature, so each task emits one partial row per feature.
    """
    names = names_array(features)
    positions = array_of(str(i) for i in range(len(features)))
    values = array_of(value(c) for c in features)
    return df.selectExpr(
        *[quote(k) for k in keep],
        f"inline(arrays_zip({names}, {positions}, {values})) AS (feature, pos, value)",
    )
