"""Data-quality checks on the log feed: rejected lines, copies, lateness, store dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import dates, text
from tillcast.operators.ledger import keep_if
from tillcast.sources.logs import is_text_log


def rejected_lines(lines: DataFrame, min_fields: int = 5) -> DataFrame:
    """Every line giving no usable daily amount, with the first reason that applies.

    ``blank``: nothing left after cleaning; ``short``: fewer than ``min_fields``
    comma parts; ``bad_date``: the date field is not a strict day-first date.
    Amounts are never a reason. One map-only pass; the cleaned text and its
    parts are computed in earlier projections, so each line is cleaned and
    split once although the reason refers to them several times.
    """
    staged = lines.select("path", "line_no", "line", text.clean_line("line").alias("_c"))
    staged = staged.select("path", "line_no", "line", "_c", text.split_fields("_c").alias("_p"))
    staged = staged.select("path", "line_no", "line", "_c", F.size("_p").alias("_n"), text.field(F.col("_p"), 0).alias("_d"))
    reason = (
        F.when(F.col("_c") == "", F.lit("blank"))
        .when(F.col("_n") < min_fields, F.lit("short"))
        .when(dates.parse_date_strict("_d").isNull(), F.lit("bad_date"))
    )
    staged = staged.select("path", "line_no", "line", reason.alias("_r"))
    return staged.select("path", "line_no", keep_if(F.col("_r").isNotNull(), reason=F.col("_r"), line=F.col("line")))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose content equals another file's, line for line.

    Each file gets a fingerprint (line count, byte count and two order-aware
    64-bit hashes combined with XOR over ``(line_no, line)``) in one partial +
    final aggregate. Files sharing a fingerprint form candidate groups whose
    representative is the smallest path; each member is then compared line by
    line with its representative only (a join on ``(rep, line_no)``), which
    is linear in the lines of the candidates and never pairs all members.
    """
    fp = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line")).alias("_bytes"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.hash("line", "line_no")).alias("_h2"),
    )
    sig = ["lines", "_bytes", "_h1", "_h2"]
    groups = fp.groupBy(*sig).agg(F.min("path").alias("group_path"), F.count(F.lit(1)).alias("_n"))
    cand = fp.join(groups.where(F.col("_n") > 1), sig).select("path", "group_path", "lines")
    member_lines = lines.join(cand.select("path", "group_path"), "path")
    rep_lines = lines.join(cand.select(F.col("group_path").alias("path")).distinct(), "path").select(F.col("path").alias("group_path"), "line_no", F.col("line").alias("_rep_line"))
    # A member differs when one of its lines is absent from, or differs in, the representative.
    mismatched = (
        member_lines.join(rep_lines, ["group_path", "line_no"], "left")
        .where(~F.col("line").eqNullSafe(F.col("_rep_line")))
        .select("path")
        .distinct()
    )
    verified = cand.join(mismatched, "path", "left_anti")
    copies = verified.groupBy("group_path").agg(F.count(F.lit(1)).alias("copies"))
    return (
        verified.join(copies, "group_path")
        .where(F.col("copies") > 1)
        .select("path", "group_path", F.col("lines").cast("bigint"), F.col("copies").cast("bigint"))
    )


def sales_outside_store_dates(ledger_with_ds: DataFrame, stores: DataFrame) -> DataFrame:
    """Dated ledger rows of unknown stores, or dated before opening or after closing.

    ``stores`` is a dimension table; the join leaves the choice of a broadcast
    to Spark's size statistics and AQE.
    """
    rows = ledger_with_ds.where(F.col("ds").isNotNull())
    st = stores.select(F.col("store").alias("_store"), "opened_on", "closed_on", F.lit(True).alias("_known"))
    joined = rows.join(st, rows["store"] == st["_store"], "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_store"))
        .when(F.col("ds") < F.col("opened_on"), F.lit("before_open"))
        .when(F.col("closed_on").isNotNull() & (F.col("ds") > F.col("closed_on")), F.lit("after_close"))
    )
    return joined.select("path", "line_no", "store", "sku", "ds", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def sku_description_variants(cleaned: DataFrame, min_fields: int = 5) -> DataFrame:
    """Skus whose dated lines carry more than one description text.

    Pre-aggregates to distinct ``(sku, desc)`` pairs before counting, so a
    sku with a huge number of lines is combined map-side.
    """
    parts = text.split_fields("clean")
    rows = cleaned.select(parts.alias("_p")).where(F.size("_p") >= min_fields)
    rows = rows.where(dates.parse_date_strict(text.field(F.col("_p"), 0)).isNotNull()).select(
        text.field(F.col("_p"), 2).alias("sku"), text.field(F.col("_p"), 3).alias("desc")
    )
    pairs = rows.groupBy("sku", "desc").agg(F.count(F.lit(1)).alias("_n"))
    per_sku = pairs.groupBy("sku").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_n").cast("bigint").alias("lines"),
        F.max(F.length("desc")).cast("int").alias("longest"),
    )
    return per_sku.where(F.col("variants") > 1).select("sku", F.col("variants").cast("bigint"), "lines", "longest")


def late_lines(ledger_with_ds: DataFrame, files: DataFrame, max_lag_days: int = 35) -> DataFrame:
    """Dated ledger rows whose file arrived more than ``max_lag_days`` after their day."""
    rows = ledger_with_ds.where(F.col("ds").isNotNull())
    joined = rows.join(files.select("path", "arrived_at"), "path")
    lag = F.datediff(F.to_date("arrived_at"), F.col("ds")).cast("int")
    return joined.select("path", "line_no", "ds", "arrived_at", lag.alias("lag_days")).where(
        F.col("lag_days") > max_lag_days
    )


def file_freshness(ledger_with_ds: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed ``.txt`` file: its dated rows, first and last day, arrival and lag."""
    per_file = (
        ledger_with_ds.where(F.col("ds").isNotNull())
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("ds").alias("min_ds"), F.max("ds").alias("max_ds"))
    )
    listed = files.where(is_text_log(F.col("path"))).select("path", "arrived_at")
    j = listed.join(per_file, "path", "left")
    return j.select(
        "path",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "min_ds",
        "max_ds",
        "arrived_at",
        F.datediff(F.to_date("arrived_at"), F.col("max_ds")).cast("int").alias("lag_days"),
    )


SUMMARY_COUNTS = (
    "lines",
    "blank",
    "short",
    "bad_date",
    "dated_rows",
    "late_rows",
    "unknown_store",
    "before_open",
    "after_close",
)


def file_quality_summary(
    lines: DataFrame, files: DataFrame, stores: DataFrame, min_fields: int = 5, max_lag_days: int = 35
) -> DataFrame:
    """One row per file of the feed or of the file listing, for feed monitoring.

    Counts per file: all lines, the rejection reasons of :func:`rejected_lines`,
    dated rows, rows of :func:`late_lines`, and the store-date reasons of
    :func:`sales_outside_store_dates`. Lines are first combined to one row per
    ``(path, reason, store, day)`` (map-side partial aggregation, so a hot file
    or store is reduced before any exchange); only those rows meet the store
    and file tables. Listed ``.txt`` files without lines get zero counts.
    """
    staged = lines.select("path", text.clean_line("line").alias("_c"))
    staged = staged.select("path", "_c", text.split_fields("_c").alias("_p"))
    ds = dates.parse_date_strict(text.field(F.col("_p"), 0))
    staged = staged.select(
        "path",
        F.when(F.col("_c") == "", F.lit("blank")).when(F.size("_p") < min_fields, F.lit("short")).alias("_r"),
        F.when((F.col("_c") != "") & (F.size("_p") >= min_fields), text.field(F.col("_p"), 1)).alias("store"),
        F.when((F.col("_c") != "") & (F.size("_p") >= min_fields), ds).alias("ds"),
    )
    reason = F.coalesce("_r", F.when(F.col("ds").isNull(), F.lit("bad_date")))
    combined = (
        staged.select("path", reason.alias("reason"), F.when(reason.isNull(), F.col("store")).alias("store"), "ds")
        .groupBy("path", "reason", "store", "ds")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    st = stores.select(F.col("store").alias("_store"), "opened_on", "closed_on", F.lit(True).alias("_known"))
    arrivals = files.select(F.col("path").alias("_fpath"), "arrived_at")
    j = combined.join(st, combined["store"] == st["_store"], "left").join(
        arrivals, combined["path"] == arrivals["_fpath"], "left"
    )
    dated = F.col("reason").isNull()
    store_reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_store"))
        .when(F.col("ds") < F.col("opened_on"), F.lit("before_open"))
        .when(F.col("closed_on").isNotNull() & (F.col("ds") > F.col("closed_on")), F.lit("after_close"))
    )
    late = F.datediff(F.to_date("arrived_at"), F.col("ds")) > max_lag_days

    def count_if(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    per_file = j.groupBy("path").agg(
        F.sum("n").cast("bigint").alias("lines"),
        *[count_if(F.col("reason") == r).alias(r) for r in ("blank", "short", "bad_date")],
        count_if(dated).alias("dated_rows"),
        count_if(dated & late).alias("late_rows"),
        *[count_if(dated & (store_reason == r)).alias(r) for r in ("unknown_store", "before_open", "after_close")],
    )
    listed = files.where(is_text_log(F.col("path"))).select(
        F.col("path").alias("_lpath"), F.col("arrived_at").alias("_arrived")
    )
    out = per_file.join(listed, per_file["path"] == listed["_lpath"], "full")
    return out.select(
        F.coalesce("path", "_lpath").alias("path"),
        F.col("_arrived").alias("arrived_at"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COUNTS],
    )
