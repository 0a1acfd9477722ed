"""Data-quality reports: coverage by county, crosstabs, sector mix and headline counts.

All are single grouped aggregations (partial aggregation before the shuffle),
so their cost is one pass over the entity table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip
from ..session import checkpointed


def pct(part: Column, total: Column) -> Column:
    """Percentage rounded to one decimal, halves to even."""
    return F.bround(F.lit(100.0) * part / total, 1)


def is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def county_coverage(entities: DataFrame) -> DataFrame:
    """Per non-null county: totals and shares that are diesel, active, geocoded, sector-matched."""
    measures = {
        "diesel": is_true(F.col("is_diesel_like")),
        "active": is_true(F.col("is_active_like")),
        "geocoded": F.col("latitude").isNotNull(),
        "with_sector": F.col("sector_primary").isNotNull(),
    }
    g = (entities.filter(F.col("county").isNotNull()).groupBy("county")
         .agg(F.count(F.lit(1)).alias("total_sites"), *[count_if(c).alias(k) for k, c in measures.items()]))
    cols = ["county", "total_sites"]
    for k in measures:
        cols += [k, pct(F.col(k), F.col("total_sites")).alias(f"{k}_pct")]
    return g.select(*cols)


def crosstab(entities: DataFrame, code_col: str, flag_col: str, false_name: str,
             true_name: str, margin: str = "All") -> DataFrame:
    """Counts of ``code_col`` by a boolean flag, with a margin row; null codes are left out."""
    rows = entities.filter(F.col(code_col).isNotNull())
    g = (rows.rollup(code_col)
         .agg(count_if(~F.coalesce(F.col(flag_col), F.lit(False))).alias(false_name),
              count_if(F.coalesce(F.col(flag_col), F.lit(False))).alias(true_name),
              F.grouping(code_col).alias("_g")))
    return g.select(F.when(F.col("_g") == 1, F.lit(margin)).otherwise(F.col(code_col)).alias(code_col),
                    false_name, true_name, (F.col(false_name) + F.col(true_name)).alias("all"))


def product_crosstab(entities: DataFrame) -> DataFrame:
    return crosstab(entities, "product_code", "is_diesel_like", "not_diesel", "diesel")


def status_crosstab(entities: DataFrame) -> DataFrame:
    return crosstab(entities, "status_code", "is_active_like", "not_active", "active")


def sector_composition(scored: DataFrame) -> DataFrame:
    """Per non-null sector: count, share of all rows and mean score (one decimal, half even)."""
    total = scored.agg(F.count(F.lit(1)).alias("_all")).withColumn("_k", F.lit(1))
    g = (scored.filter(F.col("sector_primary").isNotNull()).groupBy("sector_primary")
         .agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("_avg"))
         .withColumn("_k", F.lit(1)))
    j = g.join(F.broadcast(total), "_k")
    return j.select("sector_primary", "count", pct(F.col("count"), F.col("_all")).alias("pct_of_total"),
                    F.bround(F.col("_avg"), 1).alias("avg_score"))


def qa_summary(scored: DataFrame) -> DataFrame:
    """Headline counts as (metric, value) rows."""
    tiers = {"tier_a": "Tier A", "tier_b": "Tier B", "tier_c": "Tier C", "park": "Park"}
    aggs = [F.count(F.lit(1)).alias("total_entities"),
            count_if(is_true(F.col("is_diesel_like"))).alias("diesel_like"),
            count_if(is_true(F.col("is_active_like"))).alias("active_like"),
            count_if(F.col("latitude").isNotNull()).alias("geocoded"),
            count_if(F.col("sector_primary").isNotNull()).alias("with_sector")]
    if "tier" in scored.columns:
        aggs += [count_if(F.col("tier") == t).alias(k) for k, t in tiers.items()]
    wide = scored.agg(*aggs)
    names = [c for c in wide.columns]
    return wide.unpivot([], names, "metric", "value").select("metric", F.col("value").cast("long"))


def build_summary(entities: DataFrame, directory_rows: DataFrame) -> DataFrame:
    """Build counts and rows per capacity bucket (rank: count descending, label ascending)."""
    counts = entities.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(is_true(F.col("is_diesel_like"))).alias("diesel_like"),
        count_if(is_true(F.col("is_active_like"))).alias("active_like"),
        count_if(F.col("latitude").isNotNull()).alias("geocoded"),
        count_if(F.col("sector_primary").isNotNull()).alias("sector_matched"))
    metrics = counts.unpivot([], counts.columns, "metric", "value")
    directory = directory_rows.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("directory_rows").alias("metric"), "value")
    buckets = (entities.filter(F.col("capacity_bucket").isNotNull()).groupBy("capacity_bucket")
               .agg(F.count(F.lit(1)).alias("value")))
    # A handful of bucket labels: ranking them needs no partitioning.
    ranked = buckets.select(
        F.concat(F.lit("bucket:"), F.col("capacity_bucket")).alias("metric"), "value",
        F.row_number().over(Window.orderBy(F.desc("value"), F.asc("capacity_bucket"))).alias("rank"))
    head = metrics.unionByName(directory).withColumn("rank", F.lit(None).cast("int"))
    return head.select("metric", F.col("value").cast("long"), "rank").unionByName(
        ranked.select("metric", F.col("value").cast("long"), F.col("rank").cast("int")))


def report_section(df: DataFrame, section: str, key_col: str, metrics: list[str]) -> DataFrame:
    """A report table as (section, key, metric, value) rows."""
    long = df.select(F.col(key_col).cast("string").alias("key"),
                     *[F.col(m).cast("double").alias(m) for m in metrics])
    return long.unpivot(["key"], metrics, "metric", "value").select(
        F.lit(section).alias("section"), "key", "metric", "value")


def qa_report(coverage: DataFrame, products: DataFrame, statuses: DataFrame,
              sectors: DataFrame, summary: DataFrame) -> DataFrame:
    """Bundle the QA tables into one sectioned (section, key, metric, value) table."""
    parts = [
        report_section(coverage, "county_coverage", "county",
                       [c for c in coverage.columns if c != "county"]),
        report_section(products, "product_crosstab", "product_code", ["not_diesel", "diesel", "all"]),
        report_section(statuses, "status_crosstab", "status_code", ["not_active", "active", "all"]),
        report_section(sectors, "sector_composition", "sector_primary",
                       ["count", "pct_of_total", "avg_score"]),
        summary.select(F.lit("summary").alias("section"), F.col("metric").alias("key"),
                       F.lit("value").alias("metric"), F.col("value").cast("double").alias("value")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def unread_values(table: DataFrame, name: str, readable: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """The texts of a landed table's columns that can't be read, with their rows and share of the non-empty ones.

    ``readable`` says for each column whether a stripped text can be read. All
    columns come from one scan, and values are counted before they are shuffled;
    readable ones count as one.
    """
    texts = [F.struct(F.lit(c).alias("column_name"), strip(F.col(c)).alias("value"),
                      F.coalesce(test(strip(F.col(c))), F.lit(False)).alias("read")) for c, test in readable.items()]
    counts = checkpointed(
        table.select(F.explode(F.array(*texts)).alias("t")).select("t.*").filter(F.col("value") != "")
        .groupBy("column_name", F.when(~F.col("read"), F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("row_count")))
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("_all"))
    return (counts.filter(F.col("value").isNotNull()).join(F.broadcast(totals), "column_name")
            .select(F.lit(name).alias("table_name"), "column_name", "value", "row_count",
                    (F.col("row_count") / F.col("_all")).alias("share")))
