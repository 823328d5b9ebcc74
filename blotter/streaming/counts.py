"""Streaming daily counts and yearly quality measures of the incident feed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.cleaning import drop_incomplete, parse_incidents
from blotter.operators.quality import QUALITY_MEASURES

# A row is left out of the daily counts when it lands this long after the incident.
LATE_AFTER = "30 days"

COUNTED_SCHEMA = (
    "id bigint, ingested_at timestamp, updated_on timestamp, day date, primary_type string, arrest_label double"
)


def countable_rows(raw: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Complete rows that landed within ``late_after`` of the incident, reduced to what counting needs."""
    parsed = drop_incomplete(parse_incidents(raw))
    on_time = F.col("ingested_at") <= F.col("date_ts") + F.expr(f"INTERVAL {late_after}")
    return parsed.filter(on_time).select(
        "id", "ingested_at", "updated_on", F.to_date("date_ts").alias("day"), "primary_type", "arrest_label"
    )


def land_countable_rows(
    spark: SparkSession, raw_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each batch's countable rows to ``sink`` through the exactly-once file sink."""
    writer = (
        countable_rows(raw_stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def daily_counts(counted: DataFrame) -> DataFrame:
    """Per (day, category): incidents counted once by their first on-time arrival, and arrests.

    Which version of an id counts depends on every arrival, including ones
    that land later in a different batch, so the choice is made over the
    landed rows: per id the earliest ``ingested_at``, then ``updated_on``,
    reduced with a partial aggregation before the shuffle.
    """
    first = counted.groupBy("id").agg(
        F.min(F.struct("ingested_at", "updated_on", "day", "primary_type", "arrest_label")).alias("f")
    )
    return first.groupBy(F.col("f.day").alias("day"), F.col("f.primary_type").alias("primary_type")).agg(
        F.count(F.lit(1)).alias("incident_count"), F.sum("f.arrest_label").cast("long").alias("arrests")
    )


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The daily counts over every committed batch of the sink."""
    return daily_counts(spark.read.schema(COUNTED_SCHEMA).parquet(sink))


def _period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", F.col("year").cast("string"))


def without_near_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` without repeats inside one Arrow batch (10,000 rows by default), before any shuffle.

    Duplicate removal in a stream has no such first step of its own, so all rows of an id that fills
    a third of the feed would go to one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()

    return rows.mapInArrow(run, rows.schema)


def maintain_quality_by_year(
    spark: SparkSession, raw_stream: DataFrame, measures_path: str, distinct_path: str, checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Two stateful streaming aggregations over every raw row, late ones included.

    * per period: row count, null times, flag sums, time bounds (state of one
      row per period);
    * per period: distinct ids, reduced where they are read, then via
      ``dropDuplicates(period, id)`` and a count, with the seen (period, id)
      keys kept in the state store.
    Both emit their small per-period results in complete mode, and each
    trigger overwrites the result table, so a replayed trigger writes the
    same rows again.
    """
    parsed = _period(parse_incidents(raw_stream))
    measures = parsed.groupBy("period").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col("date_ts").isNull(), 1).otherwise(0)).cast("long").alias("null_date_count"),
        F.sum("arrest_label").alias("arrest_sum"),
        F.sum("domestic_int").cast("double").alias("domestic_sum"),
        F.min("date_ts").alias("min_date"),
        F.max("date_ts").alias("max_date"),
    )
    distinct_ids = (
        without_near_repeats(parsed.filter(F.col("id").isNotNull()).select("period", "id"))
        .dropDuplicates(["period", "id"])
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    )

    def overwrite(path: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.coalesce(1).write.mode("overwrite").parquet(path)

        return write

    queries = []
    for frame, path, sub in ((measures, measures_path, "measures"), (distinct_ids, distinct_path, "distinct")):
        writer = (
            frame.writeStream.outputMode("complete")
            .foreachBatch(overwrite(path))
            .option("checkpointLocation", f"{checkpoint}/{sub}")
        )
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
        queries.append(query)
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def read_quality_by_year(spark: SparkSession, measures_path: str, distinct_path: str) -> DataFrame:
    """The per-period quality measures from the two maintained result tables."""
    measures = spark.read.parquet(measures_path)
    distinct = spark.read.parquet(distinct_path)
    joined = measures.join(distinct, measures["period"].eqNullSafe(distinct["period"]), "left").select(
        measures["*"], F.coalesce(distinct["distinct_ids"], F.lit(0)).alias("distinct_ids")
    )
    return joined.select(
        "period",
        "row_count",
        "distinct_ids",
        (F.col("row_count") - F.col("distinct_ids")).alias("duplicate_id_count"),
        "null_date_count",
        (F.col("arrest_sum") / F.col("row_count")).alias("arrest_rate"),
        (F.col("domestic_sum") / F.col("row_count")).alias("domestic_rate"),
        "min_date",
        "max_date",
    ).select(*["period", *QUALITY_MEASURES])
