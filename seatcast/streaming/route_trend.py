"""Route look-ups: answer free-text requests with a carrier's seat history on a route.

A request such as ``'ab, xyz-uvw'`` is normalised, split into a carrier and two
airport codes, and matched in either direction.  The answer set of a request
depends only on its carrier and undirected route, so the history side is
prepared once as a static table keyed by ``(carrier, route)`` with each row's
position and the route's row count.  Requests then need a single equi-join,
which works the same for a batch of requests and for a request stream
(a stream-static join; no state is kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatcast.functions import codes
from seatcast.sources.schemas import TREND_REQUESTS

# A request needs at least this many matching rows to be answered.
MIN_TREND_ROWS = 10

OUTPUT_COLUMNS = ["request_id", "carrier", "orig", "dest", "qidx", "position", "seats"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Carrier and undirected route of each request; unparseable requests get a null route.

    The carrier is the text before the first comma, else before the first space;
    the route is the rest without spaces and hyphens, and must be six letters.
    """
    text = requests.select("request_id", codes.normalize_request("request_text").alias("_t"))
    comma, space = F.instr("_t", ","), F.instr("_t", " ")
    split = text.withColumn("_cut", F.when(comma > 0, comma).otherwise(space))
    carrier = F.trim(F.when(F.col("_cut") > 0, F.expr("substring(_t, 1, _cut - 1)")).otherwise(F.col("_t")))
    rest = F.when(F.col("_cut") > 0, F.expr("substring(_t, _cut + 1)")).otherwise(F.lit(""))
    parsed = split.select("request_id", carrier.alias("carrier"), F.regexp_replace(rest, "[ -]", "").alias("_route"))
    ok = F.col("_route").rlike("^[A-Z]{6}$")
    a, b = F.substring("_route", 1, 3), F.substring("_route", 4, 3)
    return parsed.select("request_id", "carrier", F.when(ok, codes.undirected_route(a, b)).alias("route"))


def trend_index(panel: DataFrame, min_rows: int = MIN_TREND_ROWS) -> DataFrame:
    """Panel rows keyed by carrier and undirected route, numbered by quarter then origin.

    Routes with fewer than ``min_rows`` rows are left out, so a request on them gets nothing.
    """
    rows = panel.select("carrier", "orig", "dest", "qidx", "seats",
                        codes.undirected_route("orig", "dest").alias("route"))
    by_route = Window.partitionBy("carrier", "route")
    ordered = by_route.orderBy("qidx", "orig")
    indexed = rows.withColumn("position", F.row_number().over(ordered).cast("int")) \
        .withColumn("_n", F.count(F.lit(1)).over(by_route))
    return indexed.filter(F.col("_n") >= min_rows).drop("_n")


def route_trend(requests: DataFrame, panel: DataFrame, min_rows: int = MIN_TREND_ROWS) -> DataFrame:
    """One row per request and matching panel row, in either direction."""
    parsed = parse_requests(requests).filter(F.col("route").isNotNull())
    return parsed.join(trend_index(panel, min_rows), ["carrier", "route"], "inner").select(*OUTPUT_COLUMNS)


def start_route_trend_stream(spark: SparkSession, requests_dir: str, panel: DataFrame, sink_dir: str,
                             checkpoint_dir: str, min_rows: int = MIN_TREND_ROWS) -> StreamingQuery:
    """Answer requests arriving as Parquet files in ``requests_dir``, appending answers to ``sink_dir``.

    The static index is joined to each micro-batch; the checkpoint folder makes
    the query restartable after a failure without answering a request twice.
    """
    stream = spark.readStream.schema(TREND_REQUESTS).parquet(requests_dir)
    answers = route_trend(stream, panel, min_rows)
    return (answers.writeStream.format("parquet").outputMode("append")
            .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
