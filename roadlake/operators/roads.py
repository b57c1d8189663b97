"""Roads that the free text of accident reports names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A highway number such as i-95 or us-101, not within a longer word or number of any script.
ROAD_NAME = r"(?<![\p{L}\p{Nd}])(?:i|us|sr|cr)-[0-9]+(?![\p{L}\p{Nd}])"


def dangerous_roads(silver: DataFrame) -> DataFrame:
    """(State, road, count, mean_severity): accidents on each road that descriptions name.

    A report counts once for each different road it names. ``mean_severity`` covers
    the classes 1 to 4 and is null where a road has none of them.
    """
    roads = F.array_distinct(F.regexp_extract_all("Description", F.lit(ROAD_NAME), F.lit(0)))
    named = silver.select("State", "Severity", F.explode(roads).alias("road"))
    return named.groupBy("State", "road").agg(
        F.count("*").alias("count"), F.avg(F.when(F.col("Severity").between(1, 4), F.col("Severity"))).alias("mean_severity")
    )
