"""Build and write the joined table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from chartreach.analyses.cohort import (
    Cohort,
    count_track_rows,
    get_track_features,
    join_features,
)
from chartreach.analyses.entries import filter_year
from chartreach.sources.scratch import (
    materialize,
    materialize_with_stats,
    compute_table_stats,
)
from chartreach.sources.tables import scan_joined, write_parquet

logger = logging.getLogger(__name__)


class PreparationResult(NamedTuple):
    joined: DataFrame
    cohort_size: int
    joined_rows: int


def store_joined_table(cohort: Cohort, path: str) -> PreparationResult:
    """Overwrite the joined table as Parquet, read it back and return it with the cohort size and row count.

    The charts are scanned twice: once to count rows per track, which identifies the cohort and the skewed keys,
    and once for the join. Both reported counts are computed from the written data.
    """
    track_counts = materialize(count_track_rows(cohort.charts, cohort.study), "tracks")
    member_ids = track_counts.where("member").select("track_id")
    cohort_keys = (
        compute_table_stats(member_ids)
        if cohort.members is None
        else materialize_with_stats(cohort.keys(), "cohort")
    )
    track_features = get_track_features(cohort_keys, cohort.features)
    write_parquet(
        join_features(
            filter_year(cohort.charts, cohort.study), track_features, track_counts
        ),
        path,
    )

    joined = scan_joined(cohort.charts.sparkSession, path)
    result = PreparationResult(joined, cohort_keys.count, joined.count())
    logger.info(
        "The cohort has %d tracks and the joined table %d rows",
        result.cohort_size,
        result.joined_rows,
    )
    return result
