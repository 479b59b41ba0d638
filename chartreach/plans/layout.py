"""A study's directory layout and the schemas of its published results."""

from __future__ import annotations

from dataclasses import dataclass

from chartreach.sources.filesystem import join_path

# DDL schemas of the four answers, computed from the joined table and from the catalog view respectively.
ANSWER_LAYOUTS = {
    "q1": "region string, avg_chart_days double, avg_chart_entries double, track_count bigint",
    "q2": "region string, dance double, energy double, tempo double, cnt bigint",
    "q3": "region string, corr_dance double, corr_energy double, corr_tempo double, corr_valence double, cnt bigint",
    "q4": "track_id string, title string, country_count bigint, avg_streams double, std_streams double, cv double",
}
SQL_ANSWER_LAYOUTS = {
    **ANSWER_LAYOUTS,
    "q2": "region string, danceability double, energy double, tempo double, cnt bigint",
}
RESULT_LAYOUTS = {
    **ANSWER_LAYOUTS,
    "cluster_summary": (
        "cluster int, avg_danceability double, avg_energy double, avg_tempo double, avg_valence double, "
        "track_count bigint"
    ),
    "cluster_region_streams": "cluster int, region string, total_streams bigint",
}


@dataclass(frozen=True)
class StudyFolder:
    """Paths within a study's output folder."""

    root: str

    @property
    def charts_csv(self) -> str:
        return join_path(self.root, "raw", "charts")

    @property
    def features_csv(self) -> str:
        return join_path(self.root, "raw", "features")

    @property
    def monthly_charts(self) -> str:
        return join_path(self.root, "monthly_charts")

    @property
    def joined(self) -> str:
        return join_path(self.root, "joined")

    @property
    def warehouse(self) -> str:
        return join_path(self.root, "warehouse")

    @property
    def style_model(self) -> str:
        return join_path(self.root, "style_model")

    def result(self, name: str) -> str:
        return join_path(self.root, "results", name)

    def sql_result(self, name: str) -> str:
        return self.result(f"sql_{name}")

    def report(self, name: str) -> str:
        return join_path(self.root, "reports", name)

    def stage_journal(self, stage: str) -> str:
        return join_path(self.root, "stages", stage)
