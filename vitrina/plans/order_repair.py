"""Second chance for orders refused for their purchase date: read it in other formats and load them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.dates import parse_day_first, parse_iso_date
from vitrina.plans import warehouse as wh
from vitrina.session import cut_lineage


def parse_other_formats(text: Column) -> Column:
    """``yyyy-MM-dd``, ``d/M/yy`` (this century) or ``d/M/yyyy HH:mm`` text as a date, else null."""
    short_year = F.regexp_replace(text, r"^([0-9]{1,2}/[0-9]{1,2})/([0-9]{2})\z", "$1/20$2")
    without_time = F.regexp_replace(text, r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) (?:[01][0-9]|2[0-3]):[0-5][0-9]\z", "$1")
    return F.coalesce(parse_iso_date(text), F.when(short_year != text, parse_day_first(short_year)),
                      F.when(without_time != text, parse_day_first(without_time)))


def reload_quarantine(spark: SparkSession, raw: DataFrame, database: str) -> DataFrame:
    """Repair the dates of refused orders, load what the star's other rules accept, keep the rest refused.

    ``raw`` are the exports that ``database`` was loaded from. New dimension keys continue
    after the stored ids. Returns one row per order that was in the quarantine: its place,
    ``order_id``, ``fecha`` in any of the formats, and ``resultado``: ``loaded`` or the reason
    why it stays refused.
    """
    side = wh.quarantine_database(database)
    refused = cut_lineage(spark.table(f"`{side}`.`{wh.QUARANTINE_TABLE}`"))
    dims, fact = wh.read_star(spark, database)
    bad_dates = refused.where("reason = 'bad_date'").select(*wh.ORD)
    # Repeats share their date's text, so only the unreadable ones need to be cleaned again.
    unreadable = raw.where(parse_day_first(F.col("purchase_date")).isNull())
    repaired = cut_lineage(wh.clean_store_orders(unreadable).join(bad_dates, wh.ORD, "left_semi")
                           .withColumn("fecha", parse_other_formats(F.col("purchase_date"))))
    loaded, still_refused = (cut_lineage(df) for df in wh.classify(repaired, fact))

    remaining = refused.where("reason <> 'bad_date'").unionByName(still_refused)
    load = wh.begin_load(spark, database)
    wh.append_to_table(remaining, database, wh.QUARANTINE_TABLE, load)
    wh.append_star(loaded, database, load, dims)
    # The orders leave the quarantine in the step that shows them in the star.
    wh.finish_load(spark, database, load, new_quarantine=True)

    outcome = remaining.unionByName(loaded.select(*wh.ORD, "order_id", "purchase_date", F.lit("loaded").alias("reason")))
    text = F.col("purchase_date")
    return outcome.select(*wh.ORD, "order_id", F.coalesce(parse_day_first(text), parse_other_formats(text)).alias("fecha"),
                          F.col("reason").alias("resultado"))
