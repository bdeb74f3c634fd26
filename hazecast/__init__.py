"""Air-quality histories, training tables and 72-hour AQI forecasts on Apache Spark."""

__version__ = "0.1.0"
