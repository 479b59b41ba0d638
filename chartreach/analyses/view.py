"""The analysis view that exposes the cohort to SQL users.

The view intentionally differs from the joined table:

* cohort membership is matched on the full url, so other url variants of a track are excluded;
* tracks with incomplete audio features are kept, with nulls;
* dates remain strings, and ranks are cast to integers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chartreach.analyses.entries import (
    SALT_COLUMNS,
    filter_origin,
    filter_year,
    with_parsed_columns,
)
from chartreach.functions import sql
from chartreach.functions.parsing import parse_decimal, parse_rank, parse_streams
from chartreach.operators.joins import (
    FIXED_SALT_BUCKETS,
    join_with_fixed_salt,
    join_lookup,
)
from chartreach.schemas import CHART_COLUMNS, STREAM_PREDICTORS
from chartreach.sources.monthly import MONTH
from chartreach.study import DEFAULT_STUDY, Study

VIEW_COLUMNS = (*CHART_COLUMNS, "track_id", *STREAM_PREDICTORS)


def get_origin_urls(charts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return each distinct ``url`` that charted in the study's origin market and year, with its ``track_id``."""
    return with_parsed_columns(
        filter_origin(charts, study).select("url").where("url IS NOT NULL").distinct(),
        "track_id",
    )


def analysis_view(
    charts: DataFrame, features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the analysis view from DataFrames that are not registered in a catalog."""
    urls = get_origin_urls(charts, study)
    audio_columns = (parse_decimal(name).alias(name) for name in STREAM_PREDICTORS)
    catalogue = features.withColumnRenamed("id", "track_id")
    url_features = join_with_fixed_salt(
        catalogue, urls, ["track_id"], list(STREAM_PREDICTORS)
    ).select("url", "track_id", *audio_columns)
    joined = join_lookup(
        filter_year(charts, study), url_features, ["url"], spread_by=SALT_COLUMNS
    )
    return joined.withColumns(
        {"chart_rank": parse_rank(), "streams": parse_streams()}
    ).select(*VIEW_COLUMNS)


def build_analysis_view_query(
    charts_table: str,
    features_table: str,
    study: Study,
    partitioned_by_month: bool = False,
) -> str:
    """Build the view's SQL query over catalog tables. Set ``partitioned_by_month`` if the charts table is partitioned.

    The underlying files change, so skew cannot be measured in advance. Both joins use a fixed number of salt buckets,
    like ``join_with_fixed_salt``. The salt includes the file name, so duplicate rows from different files also spread out.
    """
    date_columns = ["chart_date", MONTH] if partitioned_by_month else ["chart_date"]
    year_filter = " AND ".join(
        f"startswith({name}, '{study.year}')" for name in date_columns
    )
    exploded_salt = f"explode(sequence(0, {FIXED_SALT_BUCKETS - 1})) AS lane"
    audio_columns = ", ".join(
        f"{sql.decimal(name)} AS {name}" for name in STREAM_PREDICTORS
    )
    casts = {
        "chart_rank": sql.integer("chart_rank", "INT"),
        "streams": sql.integer("streams", "BIGINT"),
    }

    def build_salt_expr(salt_columns: Iterable[str]) -> str:
        return f"pmod(hash(_metadata.file_name, {', '.join(salt_columns)}), {FIXED_SALT_BUCKETS}) AS lane"

    return f"""
        WITH year_rows AS (SELECT *, {build_salt_expr(SALT_COLUMNS)} FROM {charts_table} WHERE {year_filter}),
        catalogue AS (SELECT *, {build_salt_expr(STREAM_PREDICTORS)} FROM {features_table}),
        origin_urls AS (SELECT DISTINCT url FROM year_rows WHERE {sql.contains_text("region", study.origin)}),
        origin_lanes AS (SELECT url, {sql.track_id("url")} AS id, {exploded_salt} FROM origin_urls),
        described AS (SELECT url, id AS track_id, {audio_columns} FROM catalogue JOIN origin_lanes USING (id, lane)),
        described_lanes AS (SELECT *, {exploded_salt} FROM described)
        SELECT {", ".join(f"{casts.get(name, name)} AS {name}" for name in VIEW_COLUMNS)}
        FROM year_rows JOIN described_lanes USING (url, lane)
    """
