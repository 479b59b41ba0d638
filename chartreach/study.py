"""The parameters that define a cohort of tracks."""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import col

from chartreach.functions.text import contains_text


@dataclass(frozen=True)
class Study:
    """The cohort under study: every track that charted in the origin market during the year.

    The cohort is defined by geography, not genre. ``origin`` is a case-insensitive substring of the region
    name, so "korea" matches both "South Korea" and "KOREA, REPUBLIC OF".
    """

    year: int = 2021
    origin: str = "korea"

    def __post_init__(self) -> None:
        if not 1000 <= self.year <= 9999:
            raise ValueError(f"The year must have four digits, got {self.year}")
        if not self.origin.strip():
            raise ValueError("The origin must name a market, but it is blank")

    @property
    def last_day(self) -> datetime.date:
        return datetime.date(self.year, 12, 31)

    @property
    def slug(self) -> str:
        """A directory name that uniquely identifies this study."""
        return f"{self.year}-{quote(self.origin.lower(), safe='').replace('%', '_')}"

    def in_year(self, column: str = "chart_date") -> Column:
        """Match date strings, valid or not, that start with the study year. Supports predicate pushdown."""
        return col(column).startswith(str(self.year))

    def in_origin(self, column: str = "region") -> Column:
        return contains_text(column, self.origin)


DEFAULT_STUDY = Study()
