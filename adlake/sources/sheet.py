"""The credential sheet: positional rows of (system user id, access token, note)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def body_rows(sheet: DataFrame, body_offset: int = 1) -> DataFrame:
    """Rows after the first `body_offset` rows in `sheet_row` order.

    The cut-off row number is found with a top-k (each partition keeps only
    its `body_offset` smallest rows) and applied as a literal filter, which
    reaches the scan; the sheet is never ranked in a single task.
    """
    if body_offset <= 0:
        return sheet
    cut = sheet.select("sheet_row").orderBy("sheet_row").limit(body_offset).agg(F.max("sheet_row").alias("cut")).first()
    if cut is None or cut["cut"] is None:
        return sheet
    return sheet.filter(F.col("sheet_row") > F.lit(cut["cut"]))


def source_config(sheet: DataFrame, body_offset: int = 1) -> DataFrame:
    """One source per body row: cell 0 as the id and cell 1 as the token, as read (missing cells NULL)."""
    return body_rows(sheet, body_offset).select(
        "sheet_row",
        F.get(F.col("cells"), 0).alias("system_user_id"),
        F.get(F.col("cells"), 1).alias("access_token"),
    )


def configured_sources(sheet: DataFrame, body_offset: int = 1) -> DataFrame:
    """Usable sources: trimmed id non-empty and a non-empty token. Later rows win for a repeated id."""
    cfg = source_config(sheet, body_offset).select(
        "sheet_row", F.trim("system_user_id").alias("system_user_id"), "access_token"
    )
    usable = cfg.filter((F.col("system_user_id") != "") & (F.col("access_token") != ""))
    best = F.max(F.struct("sheet_row", "access_token")).alias("b")
    return usable.groupBy("system_user_id").agg(best).select("system_user_id", "b.access_token", "b.sheet_row")


def validate_sheet(sheet: DataFrame, body_offset: int = 1) -> DataFrame:
    """Flag each body row: blank, missing token, padded id, repeated id and usable."""
    rows = body_rows(sheet, body_offset)
    cell0 = F.get(F.col("cells"), 0)
    cell1 = F.get(F.col("cells"), 1)
    trimmed = F.trim(cell0)
    sid = F.when(trimmed != "", trimmed)
    blank = F.forall(F.col("cells"), lambda c: F.coalesce(F.trim(c), F.lit("")) == "")
    missing = F.coalesce(cell1 == "", F.lit(True))
    out = rows.select(
        "sheet_row",
        sid.alias("system_user_id"),
        blank.alias("blank"),
        missing.alias("missing_token"),
        F.coalesce(cell0 != trimmed, F.lit(False)).alias("padded_id"),
    )
    first = out.filter(F.col("system_user_id").isNotNull()).groupBy("system_user_id").agg(
        F.min("sheet_row").alias("first_row")
    )
    out = out.join(first, "system_user_id", "left")
    return out.select(
        "sheet_row",
        "system_user_id",
        "blank",
        "missing_token",
        "padded_id",
        F.coalesce(F.col("sheet_row") > F.col("first_row"), F.lit(False)).alias("repeated_id"),
        (~F.col("blank") & ~F.col("missing_token") & F.col("system_user_id").isNotNull()).alias("usable"),
    )
