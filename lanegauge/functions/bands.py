"""Traffic-light grades for report metrics.

Reports show missing data as 0, so every band grades 0 and null as ``none``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when


def _grade_no_data(value: Column) -> Column:
    return when(value.isNull() | isnan(value) | (value == 0), "none")


@dataclass(frozen=True)
class Band:
    """Inclusive ``good`` and ``warn`` thresholds; values that meet neither are graded ``bad``."""

    good: float
    warn: float

    def __call__(self, value: Column) -> Column:
        def meets_threshold(threshold: float) -> Column:
            return value <= threshold if self.good < self.warn else value >= threshold

        grade = (
            _grade_no_data(value)
            .when(meets_threshold(self.good), "good")
            .when(meets_threshold(self.warn), "warn")
        )
        return grade.otherwise("bad")


# Service-level thresholds, in percent.
breach_band = Band(good=5, warn=10)
zrto_band = Band(good=1.5, warn=3)
success_band = Band(good=70, warn=50)


def volume_band(value: Column) -> Column:
    """Grade any nonzero volume as ``active``; volume has no thresholds."""
    return _grade_no_data(value).otherwise("active")
