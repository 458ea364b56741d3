"""Entity records (ad accounts, campaigns): known fields plus an extras map."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from adlake.functions.jsonline import keep_numbers, number_text
from adlake.schemas import AD_ACCOUNT_FIELDS, CAMPAIGN_FIELDS


def _override_text(v) -> str | None:
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def normalize_entity(
    df: DataFrame,
    known: Sequence[str],
    overrides: Mapping[str, object] | None = None,
    payload: str = "payload",
    keep: Sequence[str] = ("payload_id",),
) -> DataFrame:
    """Known fields start NULL, are overlaid with the payload, then with `overrides`.

    Values are JSON strings as given, JSON null as NULL, anything else as its
    compact JSON text. Keys outside `known`, from the payload or the
    overrides, go to `extras`; an override wins even when it is NULL.
    """
    overrides = dict(overrides or {})
    m = F.from_json(keep_numbers(payload), T.MapType(T.StringType(), T.StringType()))
    m = F.transform_values(m, lambda _, v: number_text(v))
    over_known = {k: v for k, v in overrides.items() if k in known}
    over_extra = {k: v for k, v in overrides.items() if k not in known}
    cols = []
    for k in known:
        if k in over_known:
            cols.append(F.lit(_override_text(over_known[k])).cast("string").alias(k))
        else:
            cols.append(m[k].alias(k))
    # Payload keys that stay in extras: neither known nor replaced by an override.
    excluded = F.array(*[F.lit(k) for k in list(known) + list(over_extra)])
    extras = F.map_filter(
        F.coalesce(m, F.create_map().cast("map<string,string>")),
        lambda k, v: ~F.array_contains(excluded, k),
    )
    if over_extra:
        pairs = []
        for k, v in over_extra.items():
            pairs += [F.lit(k), F.lit(_override_text(v)).cast("string")]
        extras = F.map_concat(extras, F.create_map(*pairs))
    return df.select(*keep, *cols, extras.alias("extras"))


def normalize_campaign(df: DataFrame, overrides: Mapping[str, object] | None = None, keep=("payload_id",)) -> DataFrame:
    """Campaign objects over the 39 campaign fields."""
    return normalize_entity(df, CAMPAIGN_FIELDS, overrides, keep=keep)


def normalize_ad_account(df: DataFrame, overrides: Mapping[str, object] | None = None, keep=("payload_id",)) -> DataFrame:
    """Ad-account objects over the 59 account fields."""
    return normalize_entity(df, AD_ACCOUNT_FIELDS, overrides, keep=keep)
