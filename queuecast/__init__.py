"""queuecast: daily contact-volume cleaning and forecasting as Spark DataFrame jobs.

Raw contact exports become daily series per segment; the series are gap-filled,
trimmed at launch, cleaned of outliers around known promotions, back-tested
against a family of models, and forecast with an 80% interval and event uplift.
Every step is a DataFrame -> DataFrame operator over any number of series.
"""

from queuecast.config import ForecastConfig

__all__ = ["ForecastConfig"]
__version__ = "0.2.1"
