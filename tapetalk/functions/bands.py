"""Colour bands: map a value to the colour of the highest threshold it meets or exceeds."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """A base colour and a mapping of thresholds (inclusive lower bounds) to colours."""

    base: str
    thresholds: dict[float, str]

    @classmethod
    def by_percent(
        cls, base: str, percent_thresholds: dict[int, str], low: int, high: int
    ) -> "Bands":
        """Create bands from thresholds given as percentages of the range from ``low`` to ``high``."""
        return cls(
            base,
            {
                (100 * low + percent * (high - low)) / 100: colour
                for percent, colour in percent_thresholds.items()
            },
        )

    def of(self, column: str) -> Column:
        """Return the band colour for a column's value, or null if the value is null."""
        value = F.col(column)
        colour = F.when(value.isNotNull(), self.base)
        for threshold, band_colour in sorted(self.thresholds.items()):
            colour = F.when(value >= threshold, band_colour).otherwise(colour)
        return colour
