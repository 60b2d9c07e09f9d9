"""Spark-native analytics for metro service-disruption logs.

The package cleans raw incident exports, rolls them up into daily facts, joins
weather, calendar and service-request context, and measures which conditions go
with more disruption. Every operator is a lazy ``DataFrame -> DataFrame``
transformation built from Spark's built-in expressions.
"""

from transitlens.config import AnalysisConfig, DEFAULT_CONFIG

__all__ = ["AnalysisConfig", "DEFAULT_CONFIG"]
