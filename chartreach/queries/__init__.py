"""Every job and analysis as a ready-made query: a function of a session and a data folder.

The data folder holds the input tables as ``<name>.parquet``. Queries use the default study, and those that
store something do so in a new scratch folder. To choose the study or keep the output, call the functions
in ``analyses``, ``plans`` and ``streaming`` that a query is made of.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartreach.queries import (
    answers,
    cohort,
    ingest,
    longevity,
    markets,
    quality,
    streams,
    styles,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """The queries by name: the public functions of this package's topic modules."""
    return {
        name: function
        for module in (
            ingest,
            cohort,
            answers,
            styles,
            quality,
            updates,
            longevity,
            markets,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
