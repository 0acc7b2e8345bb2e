"""Request-answering jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatcast.plans.context import Prepared
from seatcast.streaming import route_trend as trend


def route_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every stored route look-up request with the carrier's seat history on that route."""
    p = Prepared(spark, data_dir)
    return trend.route_trend(p.tables.trend_requests, p.seats)
