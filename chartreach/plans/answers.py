"""Publish the answers to the four questions from the joined table and from the catalog view."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartreach.analyses.quality import MEASURE_KEY
from chartreach.analyses.sql_questions import JOINED_TABLE_QUESTIONS, VIEW_QUESTIONS
from chartreach.analyses.view import build_analysis_view_query
from chartreach.functions.sql import identifier
from chartreach.parallelism import run_concurrently
from chartreach.plans.layout import ANSWER_LAYOUTS, SQL_ANSWER_LAYOUTS, StudyFolder
from chartreach.schemas import CHART_COLUMNS, FEATURE_COLUMNS, STREAM_PREDICTORS
from chartreach.sources.catalog import (
    create_database,
    create_view,
    register_native_csv_table,
)
from chartreach.sources.delimited import (
    load_delimited,
    load_result,
    write_csv,
    write_delimited,
)
from chartreach.sources.filesystem import qualify_path
from chartreach.sources.monthly import MONTH
from chartreach.sources.scratch import materialize
from chartreach.sources.tables import scan_joined
from chartreach.study import DEFAULT_STUDY, Study

ANALYSIS_VIEW = "analysis_view"


def publish_answers(
    spark: SparkSession, folder: StudyFolder, view: str | None = None
) -> None:
    """Run each question's query on the stored joined table and write the result to its own CSV directory.

    The table remains registered as a temp view named ``view``, which defaults to a name derived from the folder.
    """
    view = identifier(view or f"{default_database_name(spark, folder)}_joined")
    scan_joined(spark, folder.joined).createOrReplaceTempView(view)
    statements = JOINED_TABLE_QUESTIONS.statements(view).items()
    run_concurrently(
        spark,
        [
            partial(write_csv, spark.sql(query), folder.result(name))
            for name, query in statements
        ],
    )


def register_analysis_view(
    spark: SparkSession,
    folder: StudyFolder,
    study: Study = DEFAULT_STUDY,
    database: str | None = None,
    monthly: bool = False,
) -> DataFrame:
    """Register the folder's CSV files as ``charts`` and ``features`` tables, and create ``analysis_view`` on them.

    If ``monthly`` is set, ``charts`` reads the monthly files instead of the raw export. This function is idempotent.
    """
    database = database or default_database_name(spark, folder)
    charts_table = identifier(database, "charts")
    features_table = identifier(database, "features")
    create_database(spark, database, folder.warehouse)
    if monthly:
        register_native_csv_table(
            spark, charts_table, folder.monthly_charts, CHART_COLUMNS, partition=MONTH
        )
    else:
        register_native_csv_table(spark, charts_table, folder.charts_csv, CHART_COLUMNS)
    register_native_csv_table(
        spark, features_table, folder.features_csv, FEATURE_COLUMNS
    )
    query = build_analysis_view_query(charts_table, features_table, study, monthly)
    return create_view(spark, identifier(database, ANALYSIS_VIEW), query)


def default_database_name(spark: SparkSession, folder: StudyFolder) -> str:
    """Derive a database name from a hash of the folder path, so that two studies never share tables."""
    return (
        "chartreach_"
        + hashlib.sha256(qualify_path(spark, folder.root).encode()).hexdigest()[:12]
    )


def materialize_analysis_columns(rows: DataFrame) -> DataFrame:
    """Materialize the columns used by the questions to avoid recomputing them for each query."""
    return materialize(
        rows.select(
            "track_id", "title", "chart_date", "region", "streams", *STREAM_PREDICTORS
        ),
        "asked",
    )


def publish_sql_answers(view_df: DataFrame, folder: StudyFolder) -> None:
    """Run each question's query on the catalog view and write the result to its own directory as delimited text."""
    spark = view_df.sparkSession
    results = VIEW_QUESTIONS.answer(materialize_analysis_columns(view_df))
    run_concurrently(
        spark,
        [
            partial(write_delimited, df, folder.sql_result(name))
            for name, df in results.items()
        ],
    )


def read_answers(spark: SparkSession, folder: StudyFolder) -> dict[str, DataFrame]:
    return {
        name: load_result(spark, folder.result(name), schema)
        for name, schema in ANSWER_LAYOUTS.items()
    }


def read_sql_answers(spark: SparkSession, folder: StudyFolder) -> dict[str, DataFrame]:
    schemas = SQL_ANSWER_LAYOUTS.items()
    return {
        name: load_delimited(spark, folder.sql_result(name), schema)
        for name, schema in schemas
    }


def to_long_format(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the four answers and union them into one DataFrame with a row per measure value."""

    def unpivot_answer(name: str, answer_df: DataFrame) -> DataFrame:
        id_columns = [column for column in answer_df.columns if column in MEASURE_KEY]
        return answer_df.unpivot(id_columns, None, "measure", "value").withColumn(
            "result", lit(name)
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union, (unpivot_answer(name, df) for name, df in answers.items())
    ).select(*MEASURE_KEY, "value")
