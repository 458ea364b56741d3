"""Reports over the loaded tables: gains per period, action lists, changes of entities and gaps in the landing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from adlake.functions.jsonline import field_texts, is_json_array, is_json_object, number_text, parse_objects, quote_numbers
from adlake.operators.dedup import keep_greatest
from adlake.schemas import FACT_KEY, STAMP_COLUMN

_WHOLE = r"^-?\d+$"
_PLAIN = r"^-?\d+(\.\d+)?$"
_MONEY = T.DecimalType(37, 9)


def period_gains(fact: DataFrame) -> DataFrame:
    """What each campaign gained per reporting period, from rows that hold its totals since `date_start`.

    Rows with a NULL key column are left out; of rows with equal keys the last
    updated counts, then the last extracted. A gain is the total less the last
    valid total of an earlier `date_stop`, so gains add up to the last valid
    total; a total that isn't a plain number has none. Rates are NULL where a
    part is NULL or the divisor is 0.
    """
    totals = {
        "impressions": F.when(F.col("impressions").rlike(_WHOLE), F.col("impressions").try_cast("bigint")),
        "clicks": F.when(F.col("clicks").rlike(_WHOLE), F.col("clicks").try_cast("bigint")),
        "spend": F.when(F.col("spend").rlike(_PLAIN), F.col("spend").try_cast(_MONEY)),
    }
    keyed = fact.dropna(subset=list(FACT_KEY)).select(*FACT_KEY, "updated_time", STAMP_COLUMN, "account_id", "account_currency", *totals)
    rows = keep_greatest(keyed, FACT_KEY, ["updated_time", STAMP_COLUMN]).withColumns(totals)
    periods = Window.partitionBy("campaign_id", "date_start").orderBy("date_stop")
    earlier = periods.rowsBetween(Window.unboundedPreceding, -1)
    before = F.lag("date_stop").over(periods)
    gains = rows.select(
        *FACT_KEY, "account_id", "account_currency",
        F.coalesce(F.date_diff("date_stop", before), F.date_diff("date_stop", "date_start") + 1).alias("days"),
        *[(F.col(c) - F.coalesce(F.last(c, ignorenulls=True).over(earlier), F.lit(0).cast(_MONEY if c == "spend" else "bigint"))).alias(c) for c in totals],
    )
    number = {c: F.col(c).cast("double") for c in totals}
    return gains.withColumn("spend", F.col("spend").cast("decimal(38,9)")).withColumns({
        "ctr": F.try_divide(100 * number["clicks"], number["impressions"]),
        "cpc": F.try_divide(number["spend"], number["clicks"]),
        "cpm": F.try_divide(1000 * number["spend"], number["impressions"]),
    })


def action_rows(fact: DataFrame) -> DataFrame:
    """One row per action in the fact table's action lists.

    Every string column but `campaign_id` is searched for JSON arrays. Their
    elements that are objects with an `action_type` give a row: `field`,
    `action_no` (the place among all elements, from 1), `action_type`, `value`.
    """
    names = [f.name for f in fact.schema.fields if isinstance(f.dataType, T.StringType) and f.name != "campaign_id"]
    texts = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in names])
    likely = F.filter(texts, lambda t: F.ltrim(t["text"]).startswith("[") | t["text"].rlike(r"^\s+\["))
    lists = fact.select(*FACT_KEY, F.explode(likely).alias("t")).filter(is_json_array(F.col("t.text")))
    # Whether an element is an object, since a string may hold an object's text.
    kinds = F.transform(F.try_parse_json("t.text").cast("array<variant>"), lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    elements = lists.select(
        *FACT_KEY, "t.field", kinds.alias("objects"),
        F.posexplode(F.from_json(quote_numbers("t.text"), T.ArrayType(T.StringType()))).alias("pos", "element"),
    )
    is_object = F.coalesce(F.get("objects", F.col("pos")), is_json_object("element"))
    parsed = elements.filter(is_object).select(
        *FACT_KEY, "field", (F.col("pos") + 1).cast("int").alias("action_no"),
        F.from_json("element", "action_type string, value string").alias("e"),
    )
    return parsed.filter("e.action_type is not null").select(
        *FACT_KEY, "field", "action_no", number_text("e.action_type").alias("action_type"), number_text("e.value").alias("value")
    )


def _comparable(value: Column, nested: Column) -> Column:
    """JSON text with object keys in one order where it was an object or array; other text as it is."""
    return F.when(nested, F.coalesce(F.to_json(F.try_parse_json(value)), value)).otherwise(value)


def _nested(payload: str) -> Column:
    """Which of a JSON object's values are objects or arrays, and not strings that look like one."""
    values = F.try_parse_json(payload).cast("map<string,variant>")
    return F.transform_values(values, lambda _, v: F.coalesce(F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)"), F.lit(False)))


# `.0` at the end of a number outside strings.
_WHOLE_FRACTION = r'(?s)\G((?:[^"]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*?[0-9])\.0(?![0-9.eE])'


def same_content(one: Column, two: Column) -> Column:
    """Whether texts are equal, or both JSON arrays or both objects with equal content, numbers by value."""
    def content(text: Column) -> Column:
        whole = is_json_array(text) | is_json_object(text)
        return F.when(whole, F.regexp_replace(F.to_json(F.try_parse_json(text)), _WHOLE_FRACTION, "$1"))

    nested = one.rlike(r"^\s*[\[{]") & two.rlike(r"^\s*[\[{]")
    return one.eqNullSafe(two) | (nested & F.coalesce(content(one) == content(two), F.lit(False)))


def reconcile(landed: DataFrame, fact: DataFrame) -> DataFrame:
    """Where the fact table and the rows that landed last disagree.

    `landed` has one row per key, with `object_path`. A key is `missing` from the fact table, an `extra` row never landed,
    and a pair `differs` in the columns listed in `differing`. Rows with a NULL key column are left out.
    The stamp of the extraction isn't compared.
    """
    columns = [c for c in fact.columns if c not in (*FACT_KEY, STAMP_COLUMN)]
    texts = F.array(*[F.col(c).cast("string") for c in columns])
    keys = list(FACT_KEY)
    ours = landed.dropna(subset=keys).select(*keys, "object_path", texts.alias("landed"))
    theirs = fact.dropna(subset=keys).select(*keys, texts.alias("stored"))
    pairs = F.arrays_zip(F.array(*map(F.lit, columns)).alias("name"), F.col("landed"), F.col("stored"))
    unlike = F.filter(pairs, lambda p: ~p["landed"].eqNullSafe(p["stored"]) & ~same_content(p["landed"], p["stored"]))
    differing = F.when(F.col("landed").isNotNull() & F.col("stored").isNotNull(), F.transform(unlike, lambda p: p["name"]))
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("landed").isNull(), "extra").otherwise("differs")
    rows = ours.join(theirs, keys, "full_outer").select(status.alias("status"), *keys, differing.alias("differing"), "object_path")
    return rows.filter("status != 'differs' or size(differing) > 0")


def spend_with_settings(periods: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each period's spend beside the campaign's settings in the last payload fetched by the end of its last local day.

    Periods and payloads are put in one order of time per campaign, and each period takes the payload before it. Of payloads
    fetched at once the greatest `payload_id` counts. A key that payload lacks is NULL, whatever earlier ones said.
    """
    names = ("id", "status", "daily_budget", "lifetime_budget")
    parsed = parse_objects(payloads.select("payload_id", "fetched_at", F.col("payload").alias("line")), names)
    settings = parsed.select("payload_id", "fetched_at", *field_texts("_j", names)).select(
        F.col("id").alias("campaign_id"), F.col("fetched_at").alias("at"), F.lit(1).alias("kind"), "payload_id",
        F.struct("payload_id", *names[1:]).alias("setting"),
    ).filter("campaign_id is not null")
    local_day_end = F.col("date_stop") + F.expr("interval 17 hours")
    timed = periods.select("campaign_id", local_day_end.alias("at"), F.lit(0).alias("kind"), F.struct(*periods.columns).alias("period"))
    order = Window.partitionBy("campaign_id").orderBy("at", "kind", "payload_id")
    every = timed.unionByName(settings, allowMissingColumns=True)
    last = every.withColumn("setting", F.last("setting", ignorenulls=True).over(order)).filter("kind = 0")
    return last.select("period.*", "setting.*")


def change_log(payloads: DataFrame) -> DataFrame:
    """Every top-level value that differs between an entity's successive payloads.

    `payloads` has `entity`, `payload_id`, `fetched_at` and `payload`. Payloads
    of the same entity and `id` follow each other by fetch time, then
    `payload_id`. An absent key equals JSON null and the order of an object's
    keys doesn't count. Payloads that aren't JSON objects or lack an id are left
    out. Days are compared apart and then linked, so an entity that is fetched
    all the time is spread over many tasks.
    """
    kind = T.MapType(T.StringType(), T.StringType())
    rows = payloads.filter(is_json_object("payload")).select(
        "entity", number_text(F.from_json(quote_numbers("payload"), "id string")["id"]).alias("id"),
        F.to_date("fetched_at").alias("day"), "fetched_at", "payload_id", "payload",
    ).filter("id is not null")
    entity_day = ["entity", "id", "day"]
    last = rows.groupBy(*entity_day).agg(F.max(F.struct("fetched_at", "payload_id", "payload")).alias("last"))
    day_before = last.select(*entity_day, F.lag("last.payload").over(Window.partitionBy("entity", "id").orderBy("day")).alias("carried"))
    within = Window.partitionBy(*entity_day).orderBy("fetched_at", "payload_id")
    pairs = rows.withColumn("before", F.lag("payload").over(within)).join(day_before, entity_day).select(
        "entity", "id", "payload_id", "fetched_at", "payload", F.coalesce("before", "carried").alias("before")
    ).filter("before is not null and before != payload")
    maps = pairs.select(
        "entity", "id", "payload_id", "fetched_at",
        F.from_json(quote_numbers("before"), kind).alias("old"), F.from_json(quote_numbers("payload"), kind).alias("new"),
        _nested("before").alias("old_nested"), _nested("payload").alias("new_nested"),
    )
    keys = F.array_union(F.map_keys("old"), F.map_keys("new"))
    fields = maps.select("*", F.explode(keys).alias("field")).select(
        "entity", "id", "payload_id", "fetched_at", "field",
        *[F.col(c)[F.col("field")].alias(c) for c in ("old", "new", "old_nested", "new_nested")],
    )
    old, new = (number_text(_comparable(F.col(c), F.col(f"{c}_nested"))) for c in ("old", "new"))
    return fields.filter(~old.eqNullSafe(new)).select(
        "entity", "id", "payload_id", "fetched_at", "field", number_text("old").alias("old_value"), number_text("new").alias("new_value")
    )


def landing_gaps(runs: DataFrame, sources: DataFrame, objects: DataFrame) -> DataFrame:
    """Per source, the longest stretches of successive runs that landed no data.

    `runs` has `run_id`, `logical_date` and `start_date`; they are numbered in one
    task, which suits a schedule and not a table that grows with the data.
    `objects` has `system_user_id`, `run_instant`, `to_minute` (the instant is cut
    to the minute) and `has_data`. A gap lies between two runs with data, or the
    ends of the schedule, so no row per source and run is made.
    """
    numbered = runs.select("run_id", "start_date", F.row_number().over(Window.orderBy("logical_date", "run_id")).alias("n"))
    starts = numbered.filter("start_date is not null").select(
        "n", F.explode(F.array(
            F.struct(F.lit(False).alias("to_minute"), F.col("start_date").alias("run_instant")),
            F.struct(F.lit(True).alias("to_minute"), F.date_trunc("minute", "start_date").alias("run_instant")),
        )).alias("s"),
    ).select("n", "s.*")
    landed = (
        objects.join(sources, "system_user_id", "left_semi").join(starts, ["to_minute", "run_instant"])
        .groupBy("system_user_id", "n").agg(F.max("has_data").alias("has_data"), F.count("*").alias("objects"))
    )
    ends = sources.crossJoin(numbered.agg((F.count("*") + 1).cast("int").alias("after"))).select(
        "system_user_id", F.explode(F.array(F.lit(0), "after")).alias("n"), F.lit(True).alias("has_data"), F.lit(0).cast("bigint").alias("objects")
    )
    order = Window.partitionBy("system_user_id").orderBy("n")
    data_run = F.when(F.col("has_data"), F.col("n"))
    marked = landed.unionByName(ends).withColumn("before", F.last(data_run, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    stretch = marked.groupBy("system_user_id", "before").agg(
        F.max(data_run).alias("after"), F.coalesce(F.sum(F.when(~F.col("has_data"), F.col("objects"))), F.lit(0)).alias("landed_objects")
    )
    gaps = stretch.filter("before is not null and after - before > 1").withColumns({"first": F.col("before") + 1, "last": F.col("after") - 1})
    first = numbered.select(F.col("n").alias("first"), F.col("run_id").alias("first_run_id"))
    last = numbered.select(F.col("n").alias("last"), F.col("run_id").alias("last_run_id"))
    return gaps.join(first, "first").join(last, "last").select(
        "system_user_id", "first_run_id", "last_run_id", (F.col("last") - F.col("first") + 1).cast("bigint").alias("runs"), "landed_objects"
    )
