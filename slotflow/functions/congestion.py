"""Congestion classification based on a lane's quarter-hour volume."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


@dataclass(frozen=True)
class Thresholds:
    """Vehicle counts per quarter hour above which congestion is Low, Medium or High."""

    low: int = 50
    medium: int = 75
    high: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.low <= self.medium <= self.high:
            raise ValueError(f"thresholds must rise from low to high: {self}")

    def congested(self, volume: Column) -> Column:
        """Return whether the volume exceeds the low threshold. A null volume returns false."""
        return coalesce(volume > self.low, lit(False))

    def level(self, volume: Column) -> Column:
        """Classify the volume as 'High', 'Medium', 'Low' or 'Normal'. Null maps to 'Normal'."""
        thresholds = {"High": self.high, "Medium": self.medium, "Low": self.low}
        cases = (
            when(volume > threshold, label) for label, threshold in thresholds.items()
        )
        return coalesce(*cases, lit("Normal"))


DEFAULT_THRESHOLDS = Thresholds()
