"""Select the cohort and its chart rows across regions, and build the joined table behind most analyses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    trunc,
    zeroifnull,
)

from chartreach.analyses.audio import (
    compute_catalogue_coverage,
    filter_complete_features,
    deduplicate_audio_features,
)
from chartreach.analyses.entries import (
    SALT_COLUMNS,
    filter_origin,
    filter_year,
    has_track_id,
    cast_chart_columns,
    has_positive_streams,
    with_parsed_columns,
)
from chartreach.functions.parsing import extract_track_id
from chartreach.functions.statistics import sum_where
from chartreach.operators.joins import (
    join_with_fixed_salt,
    join_lookup,
    join_with_bloom_filter,
)
from chartreach.operators.ranking import first_per_group
from chartreach.schemas import (
    CHART_COLUMNS,
    FEATURE_COLUMNS,
    JOINED_COLUMNS,
    STYLE_VALUES,
)
from chartreach.sources.scratch import (
    MeasuredTable,
    materialize,
    materialize_with_stats,
)
from chartreach.study import DEFAULT_STUDY, Study


@dataclass(frozen=True)
class Cohort:
    """A study's cohort over raw chart and catalogue data, and the table that joins the two.

    The joined table is an inner join of the cohort's chart rows for the study year, across all regions, with the
    complete catalogue rows. Tracks without a complete row are dropped, and duplicate catalogue ids cause fan-out.
    Most analyses need only ``tracks`` or ``totals``, which are computed without building the table.

    ``members`` is an optional table of ``track_id`` values to use instead of deriving the cohort from the charts.
    """

    charts: DataFrame
    features: DataFrame
    study: Study = DEFAULT_STUDY
    members: DataFrame | None = None

    def keys(self) -> DataFrame:
        if self.members is not None:
            return self.members.select("track_id").distinct()
        return get_cohort_keys(self.charts, self.study)

    def joined_table(self) -> DataFrame:
        """Build the joined table, applying the cohort filter to the catalogue so chart rows are joined only once."""
        track_features = get_track_features(
            materialize_with_stats(self.keys(), "cohort"), self.features
        )
        return join_features(filter_year(self.charts, self.study), track_features)

    def tracks(self) -> DataFrame:
        """Return one row per track in the joined table, with its deduplicated audio features."""
        return deduplicate_audio_features(self.features).join(
            self.keys(), "track_id", "left_semi"
        )

    def totals(
        self,
        group_cols: Sequence[str],
        additive_aggs: Mapping[str, Column],
        invariant_aggs: Mapping[str, Column] | None = None,
        catalogue: Mapping[str, Column] | None = None,
        only: Column | None = None,
    ) -> DataFrame:
        """Aggregate the joined table by ``track_id`` and ``group_cols``, which can be chart columns or ``month``.

        Both inputs are pre-aggregated, so hot keys in the charts or the catalogue cannot skew the join.
        ``additive_aggs`` are counts and sums over chart rows, which scale with duplicate catalogue ids.
        ``invariant_aggs`` are chart aggregates unaffected by that fan-out: min, max, mean, population variance and
        distinct count. ``catalogue`` holds invariant aggregates over the track's catalogue rows. ``only`` filters
        the raw chart rows before aggregation and does not affect cohort membership.
        """
        rows = filter_year(self.charts, self.study)
        totals = aggregate_charts(
            rows if only is None else rows.where(only),
            group_cols,
            {**additive_aggs, **(invariant_aggs or {})},
        )
        tracks = aggregate_catalogue(self.features, catalogue or {})

        if (
            self.members is None
            and only is None
            and set(group_cols) - {"month"} == {"region"}
        ):
            joined = filter_cohort_members(totals, self.study.in_origin()).join(
                tracks, "track_id"
            )
        else:
            # A track can have any number of titles or charts, so salt the join to spread its totals across tasks.
            joined = join_with_fixed_salt(
                totals,
                tracks.join(self.keys(), "track_id", "left_semi"),
                ["track_id"],
                group_cols,
            )
        return scale_by_catalogue_count(joined, additive_aggs)


def aggregate_charts(
    charts: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    rows = cast_chart_columns(charts).withColumn("month", trunc("chart_date", "month"))
    return rows.groupBy("track_id", *group_cols).agg(*_alias_aggregates(aggregates))


def aggregate_catalogue(
    features: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate each track's complete rows, including the row count used by ``scale_by_catalogue_count``."""
    return (
        filter_complete_features(features)
        .groupBy("track_id")
        .agg(count("*").alias("_copies"), *_alias_aggregates(aggregates))
    )


def scale_by_catalogue_count(
    totals: DataFrame, additive_cols: Iterable[str]
) -> DataFrame:
    """Multiply chart totals by the catalogue row count. Expects totals joined to ``aggregate_catalogue`` output."""
    return totals.withColumns(
        {name: col(name) * col("_copies") for name in additive_cols}
    ).drop("_copies")


def get_cohort_keys(charts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return the distinct ``track_id`` values that charted in the origin market in the study year.

    URLs without an id yield '' and null URLs yield null; neither can match a catalogue track.
    """
    return (
        filter_origin(charts, study)
        .select(extract_track_id().alias("track_id"))
        .distinct()
    )


def is_cohort_member(condition: Column, track_col: str = "track_id") -> Column:
    """Return whether any row of the same track satisfies ``condition``, avoiding a second scan of the charts.

    This uses a window partitioned by track. To keep partitions small, apply it only to data already
    aggregated by track and region or month.
    """
    return count_if(condition).over(Window.partitionBy(track_col)) > 0


def filter_cohort_members(totals: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows of tracks that satisfy ``is_cohort_member``, excluding rows without a track id."""
    return (
        totals.withColumn("_member", is_cohort_member(condition) & has_track_id())
        .where("_member")
        .drop("_member")
    )


def compute_cohort_presence(
    charts: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return ``first_day``, ``last_day`` and total positive ``streams`` per cohort track and region in the study year.

    A row with an invalid date can qualify its track for the cohort, but is excluded from the aggregates.
    """
    rows = cast_chart_columns(
        filter_year(charts, study).where(col("region").isNotNull())
    )
    presence = rows.groupBy("track_id", "region").agg(
        F.min("chart_date").alias("first_day"),
        F.max("chart_date").alias("last_day"),
        sum_where(
            col("chart_date").isNotNull() & has_positive_streams(), "streams"
        ).alias("streams"),
    )
    return filter_cohort_members(presence, study.in_origin()).where(
        col("first_day").isNotNull()
    )


def get_cohort_rows(charts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return the cohort's raw chart rows for the study year, flagging those whose exact URL charted in the origin.

    Membership is resolved on the distinct URLs, so the wide rows are joined only once.
    """
    rows = filter_year(charts, study).where(col("url").isNotNull())
    urls = rows.groupBy("url").agg((count_if(study.in_origin()) > 0).alias("same_url"))
    urls = materialize(with_parsed_columns(urls, "track_id"), "urls")
    cohort_keys = urls.where("same_url").select("track_id").distinct()
    cohort_urls = join_with_fixed_salt(
        urls, cohort_keys, ["track_id"], ["url"], "left_semi"
    )
    return join_lookup(rows, cohort_urls, ["url"], spread_by=SALT_COLUMNS).select(
        "track_id", *CHART_COLUMNS, "same_url"
    )


def get_track_features(tracks: MeasuredTable, features: DataFrame) -> MeasuredTable:
    """Return the complete, typed catalogue rows for the given ``track_id`` values."""
    rows_with_id = features.select(*FEATURE_COLUMNS).where(col("id").isNotNull())
    matched = join_with_bloom_filter(
        rows_with_id,
        tracks.renamed(track_id="id"),
        ["id"],
        "left_semi",
        spread_by=STYLE_VALUES,
    )
    return materialize_with_stats(filter_complete_features(matched), "described")


def join_features(
    charts: DataFrame,
    track_features: MeasuredTable,
    track_counts: DataFrame | None = None,
) -> DataFrame:
    """Cast the date and streams of raw chart rows, and join them to ``track_features`` on ``track_id``.

    If available, pass the output of ``count_track_rows`` so a salted join need not scan the charts for hot keys.
    """
    joined = join_with_bloom_filter(
        cast_chart_columns(charts),
        track_features,
        ["track_id"],
        spread_by=SALT_COLUMNS,
        key_counts=track_counts,
    )
    return joined.select(*JOINED_COLUMNS)


def count_track_rows(charts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return each ``track_id`` with its row ``count`` for the study year and a cohort ``member`` flag."""
    urls = filter_year(charts, study).groupBy("url")
    urls = urls.agg(
        count("*").alias("count"), count_if(study.in_origin()).alias("origin_rows")
    )
    tracks = urls.groupBy(extract_track_id().alias("track_id"))
    return tracks.agg(
        F.sum("count").alias("count"), (F.sum("origin_rows") > 0).alias("member")
    )


def prepare_counts(
    charts: DataFrame, features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a single row with ``cohort_size`` and ``joined_rows``, computed from per-track counts."""
    members = count_track_rows(charts, study).where("member")
    return members.join(compute_catalogue_coverage(features), "track_id", "left").agg(
        count("*").alias("cohort_size"),
        zeroifnull(F.sum(col("count") * col("complete_copies"))).alias("joined_rows"),
    )


def one_row_per_track(cohort: Cohort) -> DataFrame:
    """Return each track's earliest joined row with its deduplicated audio features. Ties break deterministically."""
    chart_cols = ("title", "chart_date", "region", "streams")
    rows = cast_chart_columns(filter_year(cohort.charts, cohort.study)).select(
        "track_id", *chart_cols
    )
    order = [
        asc_nulls_last(name) for name in ("chart_date", "region", "title", "streams")
    ]
    first_entries = first_per_group(rows, ["track_id"], order)
    return first_entries.join(cohort.tracks(), "track_id").select(
        "track_id", *chart_cols, *STYLE_VALUES
    )


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in aggregates.items()]
