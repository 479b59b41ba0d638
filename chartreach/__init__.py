"""Spark jobs that measure how tracks from one market's charts spread to other markets."""

from chartreach.analyses.cohort import Cohort
from chartreach.study import Study

__all__ = ["Cohort", "Study"]
