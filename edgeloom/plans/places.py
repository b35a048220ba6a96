"""Geospatial aggregation of places by grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from edgeloom.functions.geo import is_coordinate, leaf_cell, parent_cell
from edgeloom.operators.dedupe import latest_per_key
from edgeloom.plans.tables import read_table
from edgeloom.runtime.lineage import materialize
from edgeloom.runtime.session import enable_skew_join_optimization


def geo_cell_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each place's latest location, count the other places in the same cell at levels 10, 14 and 18.

    Places are aggregated per cell instead of joined pairwise, so dense cells add no extra cost.
    """
    lat = col("lat")
    lng = col("lng")
    cell = col("cell")
    entries = read_table(spark, tables_dir, "places").filter(
        col("place_id").isNotNull() & is_coordinate(lat, lng)
    )
    latest_entries = latest_per_key(
        entries.select("place_id", "entry_no", lat, lng), ["place_id"], ["entry_no"]
    )
    place_cells = materialize(
        latest_entries.select(
            "place_id", parent_cell(leaf_cell(lat, lng), 18).alias("cell")
        )
    )

    cell_counts = (
        place_cells.groupBy("cell").count().withColumn("region", parent_cell(cell, 10))
    )
    # The windows run over cells, not places, so each level-10 partition has at most 4^8 rows.
    level_10_window = Window.partitionBy("region")
    level_14_window = Window.partitionBy("region", parent_cell(cell, 14))
    counts_by_level = {
        10: F.sum("count").over(level_10_window),
        14: F.sum("count").over(level_14_window),
        18: col("count"),
    }
    neighbour_counts = cell_counts.select(
        "cell",
        *(
            (count - 1).alias(f"near_{level}")
            for level, count in counts_by_level.items()
        ),
    )
    # Spark can split a skewed cell only if both sides are shuffled for the join, so materialize the counts first.
    enable_skew_join_optimization(spark)
    return place_cells.join(materialize(neighbour_counts), "cell").drop("cell")
