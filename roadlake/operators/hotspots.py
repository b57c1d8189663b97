"""Areas where accidents cluster: connected groups of densely hit map cells.

Rows are counted per map cell first, so everything after that grows with the
area the data covers (some 26 million cells for the whole globe) and not
with the number of accidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.lake import stored
from roadlake.operators.components import connected_components

#: Cells have sides of 1/20 degree.
CELLS_PER_DEGREE = 20
#: A cell is dense if it holds this many times the mean of all cells that hold rows.
DENSITY = 3


def on_map(silver: DataFrame) -> DataFrame:
    """Rows whose coordinates lie on the globe."""
    return silver.where(F.col("Start_Lat").between(-90, 90) & F.col("Start_Lng").between(-180, 180))


def accident_hotspots(silver: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE, density: int = DENSITY) -> DataFrame:
    """(lat_cell, lng_cell, cells, count, center_lat, center_lng): one row for each hotspot.

    Dense cells that touch at a side or a corner form one hotspot, which is named after
    its southernmost cell, the westernmost of these. Longitudes do not wrap around.
    ``center_lat`` and ``center_lng`` are the means over its rows. Rows without
    coordinates on the globe count nowhere; without any others there is no hotspot.
    """
    south, west, width = 90 * cells_per_degree, 180 * cells_per_degree, 360 * cells_per_degree + 3
    # One number for each cell, rising to the north and then to the east. A column is free
    # at both ends of a row, so cells at the 180th meridian have no neighbours across it.
    row, column = (F.floor(F.col(c) * cells_per_degree) for c in ("Start_Lat", "Start_Lng"))
    cell = (row + south) * width + column + west + 1
    cells = stored(
        on_map(silver)
        .groupBy(cell.alias("cell"))
        .agg(F.count("*").alias("count"), F.sum("Start_Lat").alias("lat"), F.sum("Start_Lng").alias("lng")),
        "map-cells",
    )
    held, rows = cells.agg(F.count("*"), F.sum("count")).first()
    dense = cells.where(F.col("count") >= (-(-density * rows // held) if held else 0))

    onward = F.array(*[F.col("cell") + step for step in (1, width - 1, width, width + 1)])
    near = dense.select(F.col("cell").alias("a"), F.explode(onward).alias("b"))
    groups = connected_components(near.join(dense.select(F.col("cell").alias("b")), "b").select("a", "b"))
    hotspot = F.coalesce("component", "cell").alias("hotspot")
    return (
        dense.join(groups, dense["cell"] == groups["id"], "left")
        .groupBy(hotspot)
        .agg(
            F.count("*").alias("cells"),
            F.sum("count").alias("count"),
            (F.sum("lat") / F.sum("count")).alias("center_lat"),
            (F.sum("lng") / F.sum("count")).alias("center_lng"),
        )
        .select(
            (F.floor(F.col("hotspot") / width) - south).cast("int").alias("lat_cell"),
            (F.col("hotspot") % width - west - 1).cast("int").alias("lng_cell"),
            "cells",
            "count",
            "center_lat",
            "center_lng",
        )
    )
