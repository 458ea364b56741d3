"""Keyed deduplication by a total order, safe under hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T


def keep_greatest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the row whose `order` tuple is greatest; NULL keys group together.

    `order` lists column names or expressions compared left to right,
    greatest wins; NULL compares lowest, so it loses to any value (put a
    negated column in `order` for "smaller wins"). `carry` names the columns
    kept from the winning row (default: all non-key columns); a carried
    column that is also named in `order` travels once.

    Written as a grouped `max` of a struct rather than a ranking window, so
    each map task first reduces its share of a hot key to one row (partial
    aggregation) and no task ever receives all rows of one key.
    """
    keys = list(keys)
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys]
    named = [o for o in order if isinstance(o, str)]
    ordered = [F.col(o).alias(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    if any(_has_map(types[c]) for c in carry):
        # Maps cannot be compared, so the payload rides along with max_by;
        # `order` must then be a total order for the choice to be stable.
        best = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*ordered)).alias("_best")
    else:
        rest = [F.col(c) for c in carry if c not in named]
        best = F.max(F.struct(*ordered, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in carry])


def _has_map(t: T.DataType) -> bool:
    if isinstance(t, T.MapType):
        return True
    if isinstance(t, T.StructType):
        return any(_has_map(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return _has_map(t.elementType)
    return False


def has_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """True when some key value (NULLs equal) occurs more than once."""
    return not df.groupBy(*keys).count().filter(F.col("count") > 1).isEmpty()
