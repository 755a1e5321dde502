"""Readers for the raw exports, keyed actuals, orders, calendars and uploads."""

from queuecast.sources.tables import FEED_COLUMNS, InputTables

__all__ = ["FEED_COLUMNS", "InputTables"]
