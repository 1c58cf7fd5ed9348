"""Live report counts over a stream of appended comment rows.

The daily sentiment timeline and the headline KPIs are kept as streaming
aggregations (state checkpointed, so a restart resumes the counts) and
refreshed every 30 seconds. A row is counted on its publish day whatever its
age: no watermark drops late comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from murmur.functions.text import utc_date
from murmur.schemas import COMMENTS


def read_comment_stream(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of appended comment-table files."""
    reader = spark.readStream.schema(COMMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def live_sentiment_counts(comments: DataFrame) -> DataFrame:
    """Running count per (publish day, label) of analysed rows."""
    return (comments.where(F.col("sentiment_label").isNotNull())
            .groupBy(utc_date("published_at").alias("day"), "sentiment_label")
            .agg(F.count(F.lit(1)).alias("comments")))


def live_kpi_totals(comments: DataFrame) -> DataFrame:
    """Running totals behind the headline KPIs (one row)."""
    analysed = comments.where(F.col("sentiment_label").isNotNull())
    return analysed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sentiment_label") == "positive").alias("positive"),
        F.count_if(F.col("sentiment_label") == "neutral").alias("neutral"),
        F.count_if(F.col("sentiment_label") == "negative").alias("negative"),
        F.sum("sentiment_score").alias("score_sum"),
        F.count("sentiment_score").alias("scored"),
    )


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """KPI row from running totals; total 0 and NULLs before any row arrives."""
    pct = {c: F.try_divide(F.col(c) * F.lit(100.0), F.col("total"))
           for c in ("positive", "neutral", "negative")}
    row = totals.select(
        F.col("total").cast("long").alias("total"),
        pct["positive"].alias("positive_pct"),
        pct["neutral"].alias("neutral_pct"),
        pct["negative"].alias("negative_pct"),
        F.try_divide(F.col("score_sum"), F.col("scored")).alias("avg_score"))
    empty = totals.sparkSession.createDataFrame(
        [(0, None, None, None, None)],
        "total bigint, positive_pct double, neutral_pct double, negative_pct double, "
        "avg_score double")
    return row.unionByName(empty).agg(
        F.max("total").alias("total"),
        *[F.max_by(c, "total").alias(c) for c in
          ("positive_pct", "neutral_pct", "negative_pct", "avg_score")])
