"""Key upsert of a batch into a table, as a full outer join with presence flags."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from adlake.operators.dedup import has_duplicate_keys
from adlake.schemas import STAMP_COLUMN


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def check_keys(df: DataFrame, keys: Sequence[str], side: str) -> None:
    """Raise when a key column is missing."""
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"{side} lacks key columns {missing}")


def merge_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    preserve: Iterable[str] = (STAMP_COLUMN,),
    reject_duplicates: bool = False,
) -> DataFrame:
    """Upsert `batch` into `target` on `keys` and return the whole result, in target columns.

    A batch row matches a target row when every key is equal and not NULL, so
    NULL keys never match. Matched rows take the batch value of every column
    except the keys and `preserve` (insert-only columns), NULL included;
    target columns the batch lacks keep their value. Unmatched batch rows are
    inserted (columns it lacks are NULL); unmatched target rows stay.

    Rows with a NULL key cannot match, so they bypass the join: this keeps a
    mass of NULL keys from landing in one join partition.
    """
    keys = list(keys)
    check_keys(target, keys, "target")
    check_keys(batch, keys, "batch")
    if reject_duplicates and has_duplicate_keys(batch.filter(~_any_null(keys)), keys):
        raise ValueError("the batch holds a key more than once")
    cols = target.columns
    types = dict(target.dtypes)
    preserve = set(preserve) | set(keys)
    have = set(batch.columns)

    t = target.filter(~_any_null(keys)).select(*[F.col(c).alias("t__" + c) for c in cols], F.lit(True).alias("t__present"))
    s = batch.filter(~_any_null(keys)).select(
        *[F.col(c).alias("s__" + c) for c in cols if c in have], F.lit(True).alias("s__present")
    )
    cond = [F.col("t__" + k) == F.col("s__" + k) for k in keys]
    joined = t.join(s, cond, "full_outer")

    def pick(c: str) -> Column:
        tv = F.col("t__" + c)
        sv = F.col("s__" + c) if c in have else F.lit(None).cast(types[c])
        if c in preserve or c not in have:
            return F.when(F.col("t__present"), tv).otherwise(sv).alias(c)
        return F.when(F.col("s__present"), sv).otherwise(tv).alias(c)

    matched_or_not = joined.select(*[pick(c) for c in cols])
    target_null = target.filter(_any_null(keys))
    batch_null = batch.filter(_any_null(keys)).select(
        *[(F.col(c) if c in have else F.lit(None).cast(types[c])).alias(c) for c in cols]
    )
    return matched_or_not.unionByName(target_null).unionByName(batch_null)
