"""SQL statements for the four study questions, run against the stored joined table or the catalog view.

The two variants use slightly different definitions. ``quality.reconcile_results`` quantifies the differences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartreach.analyses.questions import (
    MIN_REGION_ROWS,
    MIN_SPAN_ENTRIES,
    MIN_WIDE_REACH_REGIONS,
)
from chartreach.functions import sql
from chartreach.functions.statistics import TIE_DECIMALS
from chartreach.schemas import PROFILE_VALUES, STREAM_PREDICTORS
from chartreach.sources.catalog import temporary_view


@dataclass(frozen=True)
class SqlQuestions:
    """SQL builder for one variant of the questions. Each question method takes a table name and returns a statement."""

    span_keys: tuple[str, ...]
    dates_are_text: bool
    profile_names: tuple[str, ...]
    counts_rows_without_streams: bool
    deviation: str
    top_tracks: int | None

    def statements(self, table: str) -> dict[str, str]:
        """Return the SQL statements keyed by result name."""
        builders = (self.longevity, self.profile, self.correlation, self.concentration)
        return {
            f"q{number}": builder(table)
            for number, builder in enumerate(builders, start=1)
        }

    def answer(self, df: DataFrame) -> dict[str, DataFrame]:
        """Query ``df`` through a temporary view and return the DataFrames keyed by result name."""
        with temporary_view(df) as view_name:
            return {
                name: df.sparkSession.sql(statement)
                for name, statement in self.statements(view_name).items()
            }

    def longevity(self, table: str) -> str:
        """Build the chart longevity query (question 1).

        With string dates, a span's duration is null unless its minimum and maximum are both valid dates.
        """
        return f"""
            WITH stays AS (
                SELECT region, min(chart_date) AS first_date, max(chart_date) AS last_date, count(*) AS entries
                FROM {table} GROUP BY {", ".join(self.span_keys)}
            )
            {self.longevity_of_stays("stays")}
        """

    def longevity_of_stays(self, spans_table: str) -> str:
        """Build the question 1 query over chart spans with ``region``, ``first_date``, ``last_date`` and ``entries``."""
        first, last = (
            sql.date(column) if self.dates_are_text else column
            for column in ("first_date", "last_date")
        )
        return f"""
            SELECT region,
                   avg(datediff({last}, {first})) AS avg_chart_days,
                   avg(entries) AS avg_chart_entries,
                   count(*) AS track_count
            FROM {spans_table} WHERE entries >= {MIN_SPAN_ENTRIES}
            GROUP BY region ORDER BY avg_chart_days DESC, region
        """

    def profile(self, table: str) -> str:
        """Build the regional audio profile query (question 2). Means ignore nulls, while ``cnt`` counts all rows."""
        means = (
            f"{sql.mean(column)} AS {alias}"
            for column, alias in zip(PROFILE_VALUES, self.profile_names)
        )
        return f"""
            SELECT region, {", ".join(means)}, count(*) AS cnt
            FROM {table} GROUP BY region ORDER BY cnt DESC, region
        """

    def correlation(self, table: str) -> str:
        """Build the query that correlates streams with audio features per region (question 3)."""
        correlations = (
            f"{sql.correlation('streams', name)} AS corr_{short_name}"
            for name, short_name in STREAM_PREDICTORS.items()
        )
        return f"""
            SELECT region, {", ".join(correlations)}, count({"*" if self.counts_rows_without_streams else "streams"}) AS cnt
            FROM {table} GROUP BY region HAVING cnt >= {MIN_REGION_ROWS} ORDER BY cnt DESC, region
        """

    def concentration(self, table: str) -> str:
        """Build the stream concentration query (question 4). Top-N results rank by a rounded ``cv`` for determinism."""
        sort_key = f"round(cv, {TIE_DECIMALS})" if self.top_tracks else "cv"
        return f"""
            WITH tracks AS (
                SELECT track_id, title,
                       count(DISTINCT if(streams IS NULL, NULL, region)) AS country_count,
                       {sql.mean("streams")} AS avg_streams,
                       {sql.dispersion(self.deviation, "streams")} AS std_streams
                FROM {table} GROUP BY track_id, title
            )
            SELECT *, try_divide(std_streams, avg_streams) AS cv FROM tracks WHERE country_count >= {MIN_WIDE_REACH_REGIONS}
            ORDER BY {sort_key} DESC, track_id, title LIMIT {self.top_tracks or "ALL"}
        """


JOINED_TABLE_QUESTIONS = SqlQuestions(
    span_keys=("track_id", "title", "region"),
    dates_are_text=False,
    profile_names=("dance", "energy", "tempo"),
    counts_rows_without_streams=True,
    deviation="stddev_samp",
    top_tracks=None,
)
VIEW_QUESTIONS = SqlQuestions(
    span_keys=("track_id", "region"),
    dates_are_text=True,
    profile_names=PROFILE_VALUES,
    counts_rows_without_streams=False,
    deviation="stddev_pop",
    top_tracks=30,
)
