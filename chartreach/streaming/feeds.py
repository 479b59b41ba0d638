"""Streaming jobs over the correction feeds, whose messages may be duplicated or out of order."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, struct
from pyspark.sql.streaming import DataStreamWriter

from chartreach.analyses.audio import filter_complete_features
from chartreach.functions.dates import utc_date
from chartreach.functions.parsing import parse_date, parse_rank, parse_streams
from chartreach.operators.duplicates import deduplicate_stream
from chartreach.operators.kmeans import ClusterModel
from chartreach.plans.merging import CHART_RULES
from chartreach.schemas import TABLES
from chartreach.sources.filesystem import join_path
from chartreach.streaming.job import AggregateJob

LATE_AFTER_DAYS = 7


class ChartUpsert(AggregateJob):
    """Upserts the latest version of each corrected chart row, and quarantines messages without a key."""

    source = "chart_updates"
    key = ("chart_date", "region", "chart", "track_id")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        value_columns = ("title", "chart_rank", "streams")
        parsed_columns = {
            "chart_date": col("day"),
            "chart_rank": parse_rank(),
            "streams": parse_streams(),
        }
        message_columns = ("update_id", "received_at", *value_columns)
        valid_df = (
            CHART_RULES.accepted(stream)
            .withColumns(parsed_columns)
            .select(*self.key, *message_columns)
        )
        grouped = deduplicate_stream(valid_df, ["update_id"]).groupBy(*self.key)
        latest = (f"latest.{name}" for name in message_columns)
        return grouped.agg(
            _latest_message(*value_columns), count("*").alias("versions")
        ).select(*self.key, *latest, "versions")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        quarantine = (
            CHART_RULES.rejected(stream)
            .writeStream.format("parquet")
            .option("path", self._quarantine)
        )
        return {**super().writers(stream), "quarantine": quarantine}

    def rejected(self) -> DataFrame:
        """Return the quarantined messages, including duplicate deliveries."""
        return self.spark.read.schema(TABLES[self.source]).parquet(self._quarantine)

    @property
    def _quarantine(self) -> str:
        return join_path(self.folder, "quarantine")


class FeedLateness(AggregateJob):
    """Monitors the lag in days between a correction's chart date and its arrival, per UTC date received."""

    source = "chart_updates"
    key = ("received_day",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        dated_df = stream.withColumn("received_day", utc_date("received_at"))
        lags_df = dated_df.select(
            "update_id",
            "received_day",
            datediff("received_day", parse_date()).alias("lag"),
        )
        grouped = deduplicate_stream(lags_df, ["update_id"]).groupBy(*self.key)
        return grouped.agg(
            count("*").alias("updates"),
            count_if(col("lag").isNull()).alias("undated"),
            count_if(col("lag") > LATE_AFTER_DAYS).alias("late"),
            avg("lag").alias("mean_lag"),
            F.max("lag").alias("max_lag"),
        )


class StyleScoring(AggregateJob):
    """Assigns each track a style cluster from its latest complete feature update, using a saved model."""

    source = "feature_updates"
    key = ("track_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        expire_after: float | None = None,
    ):
        super().__init__(spark, folder, expire_after)
        self._model = ClusterModel.load(spark, model_path)

    def parameters(self) -> dict:
        return {**super().parameters(), "model": asdict(self._model)}

    def aggregate(self, stream: DataFrame) -> DataFrame:
        scored_df = (
            self._model.assign(filter_complete_features(stream))
            .groupBy(*self.key)
            .agg(_latest_message("cluster", "distance"))
        )
        return scored_df.select(
            *self.key, "latest.update_id", "latest.cluster", "latest.distance"
        )


def _latest_message(*value_columns: str) -> Column:
    """Build an aggregate that selects the ``latest`` message's values, by ``received_at`` and then ``update_id``."""
    return F.max(struct("received_at", "update_id", *value_columns)).alias("latest")
