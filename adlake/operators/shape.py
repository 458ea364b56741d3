"""Row shaping: typing time columns, stamping, aligning and coercing to a target schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, functions as F, types as T

from adlake.functions.instants import parse_iso_instant
from adlake.schemas import MONTH_COLUMN, STAMP_COLUMN, TIME_FIELDS


def as_instant(value) -> Column:
    """A literal TIMESTAMP from an aware datetime or ISO text (UTC when no offset is given)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def parse_timestamps(df: DataFrame, columns: Iterable[str] = TIME_FIELDS) -> DataFrame:
    """Type ISO text columns as instants; bad text, epochs included, becomes NULL."""
    return df.withColumns({c: parse_iso_instant(c) for c in columns})


def stamp_extraction_time(df: DataFrame, as_of, column: str = STAMP_COLUMN) -> DataFrame:
    """Add one literal extraction instant, identical in every row however the work is split."""
    return df.withColumn(column, as_instant(as_of))


def with_month(df: DataFrame, source: str = "date_start", column: str = MONTH_COLUMN) -> DataFrame:
    """Add the first day of the UTC month of `source` (NULL when it is NULL)."""
    return df.withColumn(column, F.trunc(F.to_date(F.col(source)), "month"))


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select `schema`'s columns in its order and types, missing ones NULL.

    An input column that the target lacks is an error rather than being dropped.
    """
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the target schema: {extra}")
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def coerce_column(c, data_type: T.DataType) -> Column:
    """Cast text to `data_type`, NULL on bad input.

    Integers accept an optional sign and digits only; decimals and doubles
    accept decimal or exponent text; instants go through the ISO parser;
    strings are kept except that the exact text `nan` becomes NULL.
    Surrounding spaces make a number invalid.
    """
    s = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(s.rlike(_INTEGER), s.try_cast(data_type))
    if isinstance(data_type, T.DecimalType):
        # The cast rounds half up to the target scale.
        return F.when(s.rlike(_DECIMAL), s.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(s.rlike(_DECIMAL), s.try_cast(data_type))
    if isinstance(data_type, T.TimestampType):
        return parse_iso_instant(s)
    if isinstance(data_type, T.StringType):
        return F.when(s != F.lit("nan"), s)
    return s.try_cast(data_type)


def coerce_to_schema(df: DataFrame, types: Mapping[str, T.DataType], keep: Iterable[str] = ()) -> DataFrame:
    """Cast each column named in `types`; columns in `keep` pass through unchanged."""
    keep = list(keep)
    return df.select(*keep, *[coerce_column(c, t).alias(c) for c, t in types.items()])


def normalize_for_append(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Instants become zoneless UTC wall times cut to whole seconds; nested values become JSON text."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    out = df.withColumns(
        {c: F.date_trunc("second", F.col(c)).cast(T.TimestampNTZType()) for c in columns}
    )
    nested = [f.name for f in out.schema.fields if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    return out.withColumns({c: F.to_json(F.col(c)) for c in nested}) if nested else out


def as_fields(df: DataFrame, lead: Iterable[str]) -> DataFrame:
    """Present rows as the `lead` columns plus `fields`: every other column's name mapped to its value."""
    lead = list(lead)
    rest = [c for c in df.columns if c not in lead]
    pairs = []
    for c in rest:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return df.select(*lead, F.create_map(*pairs).alias("fields"))
