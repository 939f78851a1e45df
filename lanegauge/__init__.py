"""Delivery-performance analytics for a parcel carrier, on Apache Spark."""

from lanegauge.period import Period
from lanegauge.rules import Rules

__all__ = ["Period", "Rules"]
