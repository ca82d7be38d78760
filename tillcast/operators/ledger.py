"""From raw log lines to ledger rows and typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import dates, text


def keep_if(cond, **cols):
    """Generator that emits one row of ``cols`` where ``cond`` holds and none elsewhere.

    Filtering inside a generator keeps Catalyst from pushing the condition
    below the projection that computes it, which would evaluate the (string
    heavy) expressions a second time.
    """
    return F.inline(F.when(cond, F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def clean_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, clean)``: cleaned text of every line that is not left empty."""
    cleaned = lines.select("path", "line_no", text.clean_line("line").alias("_c"))
    return cleaned.select("path", "line_no", keep_if(F.col("_c") != "", clean=F.col("_c")))


def extract_fields(cleaned: DataFrame, min_fields: int = 5) -> DataFrame:
    """Split cleaned lines on every comma and keep date, store, sku and amount text.

    Lines with fewer than ``min_fields`` parts are dropped. Quotes were removed
    before the split, so a quoted comma shifts later fields.
    """
    split = cleaned.select("path", "line_no", text.split_fields("clean").alias("_p"))
    p = F.col("_p")
    return split.select(
        "path",
        "line_no",
        keep_if(
            F.size(p) >= min_fields,
            store=text.field(p, 1),
            sku=text.field(p, 2),
            date_raw=text.field(p, 0),
            value_raw=text.field(p, 4),
        ),
    )


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Ledger rows ``(path, line_no, store, sku, date_raw, value_raw)`` from raw lines.

    Map-only: projections and generators, no shuffle. Each string function
    runs once per line.
    """
    return extract_fields(clean_lines(lines))


def forecast_records(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Typed rows as the forecast flow reads a ledger.

    Strict day-first dates, sign stripped, amounts truncated: every amount adds
    to its day.
    """
    keys = ["store", "sku"] if keys is None else keys
    staged = ledger.select(*keys, "date_raw", text.strip_sign("value_raw").alias("_v"))
    return staged.select(
        *keys,
        dates.parse_date_strict("date_raw").alias("ds"),
        text.coerce_amount("_v", stripped=True).alias("y"),
    )


def dates_by_file(ledger: DataFrame) -> DataFrame:
    """``(path, line_no, date_order, ds)``: strict dates, read in the order that each file uses.

    A file is ``month_first`` if more of its rows are dates only when read that way than are
    dates only when read day first; else it is ``day_first``. Other files have no say.
    """
    both = ledger.select("path", "line_no", dates.parse_date_strict("date_raw").alias("_day"), dates.parse_date_strict("date_raw", month_first=True).alias("_month"))
    lead = F.count_if(F.col("_day").isNull() & F.col("_month").isNotNull()) - F.count_if(F.col("_month").isNull() & F.col("_day").isNotNull())
    month_first = both.groupBy("path").agg(lead.alias("_lead")).where("_lead > 0").select("path", F.lit("month_first").alias("_order"))
    order = F.coalesce("_order", F.lit("day_first"))
    ds = F.when(order == "month_first", F.col("_month")).otherwise(F.col("_day"))
    return both.join(month_first, "path", "left").select("path", "line_no", order.alias("date_order"), ds.alias("ds"))


def baseline_records(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Typed rows as the baseline flow reads a ledger: lenient dates, signed amounts."""
    keys = ["store", "sku"] if keys is None else keys
    staged = ledger.select(*keys, text.strip("date_raw").alias("_d"), text.strip("value_raw").alias("_v"))
    # The range check refers to the date twice; in a step of its own the date is parsed once.
    staged = staged.select(*keys, "_v", dates.first_match(F.col("_d"), dates.LENIENT_FORMATS).alias("_ds"))
    return staged.select(
        *keys,
        dates.in_range(F.col("_ds")).alias("ds"),
        text.coerce_amount("_v", stripped=True).alias("y"),
    )


def strict_signed_records(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Strict day-first dates with the sign kept, for comparing logs with other ledgers."""
    keys = ["store", "sku"] if keys is None else keys
    staged = ledger.select(*keys, "date_raw", text.strip("value_raw").alias("_v"))
    return staged.select(
        *keys,
        dates.parse_date_strict("date_raw").alias("ds"),
        text.coerce_amount("_v", stripped=True).alias("y"),
    )


def load_ledger_entries(entries: DataFrame) -> DataFrame:
    """Typed exported ledger: ``(entry_id, store, sku, ds, y)``, one row per entry."""
    staged = entries.select(
        "entry_id", "store", "sku", text.strip("date_raw").alias("_d"), text.strip("value_raw").alias("_v")
    )
    return staged.select(
        "entry_id",
        "store",
        "sku",
        dates.parse_date_lenient("_d", stripped=True).alias("ds"),
        text.coerce_amount("_v", stripped=True).alias("y"),
    )


def dedup_entries(entries: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """One row per logical entry: the latest export, ties broken by the largest id.

    Rows equal in ``identity`` (nulls equal to nulls) are one entry. This is a
    grouped ``max`` over a struct ordered by (exported_at, entry_id), a partial
    and final aggregate, so an entry re-exported millions of times is combined
    map-side instead of being gathered into one task.
    """
    identity = identity or ["source", "store", "sku", "date_raw", "value_raw"]
    best = F.max(F.struct(F.col("exported_at"), F.col("entry_id"))).alias("_best")
    grouped = entries.groupBy(*identity).agg(best, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        F.col("_best.entry_id").alias("entry_id"),
        *identity,
        F.col("_best.exported_at").alias("exported_at"),
        "copies",
    )
