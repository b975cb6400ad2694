"""Tiled cogroup of two DataFrames by cell, so that no task has to hold the whole of a large cell."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence

from starlex.functions.sql import constant
from starlex.runtime import TILE_ROWS, get_parallelism


def cogroup_in_tiles(left: DataFrame, right: DataFrame) -> PandasCogroupedOps:
    """Cogroup two DataFrames, unique on ``key`` and ``cell``, so each left-right pair in a cell shares exactly one tile.

    Each cell is split into a grid of tiles. A left row is hashed to one grid row and a right row to one grid column,
    and each is replicated to every tile along it. The grid is sized so that a tile holds at most about ``TILE_ROWS``
    rows per side. Cells are numbered from 0, and there must be few enough to collect their sizes on the driver.
    """
    spark = left.sparkSession
    rows_per_tile = TILE_ROWS.of(spark)
    left_sizes, right_sizes = (
        dict(df.groupBy("cell").count().collect()) for df in (left, right)
    )
    grids, num_tiles, shuffled_rows = [], 0, 0
    for cell in range(max([*left_sizes, *right_sizes], default=0) + 1):
        left_size = left_sizes.get(cell, 1)
        right_size = right_sizes.get(cell, 1)
        grid_rows = math.ceil(left_size / rows_per_tile)
        grid_columns = math.ceil(right_size / rows_per_tile)
        grids.append({"first": num_tiles, "lines": grid_rows, "columns": grid_columns})
        num_tiles += grid_rows * grid_columns
        shuffled_rows += left_size * grid_columns + right_size * grid_rows
    grid = expr(constant(grids, "array<struct<first:int,lines:int,columns:int>>"))[
        col("cell")
    ]
    num_partitions = min(
        num_tiles, max(shuffled_rows // rows_per_tile, get_parallelism(spark))
    )

    def hash_to_bucket(num_buckets: Column) -> Column:
        return pmod(F.hash("key"), num_buckets)

    def explode_buckets(num_buckets: Column) -> Column:
        return explode(sequence(lit(0), num_buckets - 1))

    def group_by_tile(
        df: DataFrame, row_index: Column, column_index: Column
    ) -> GroupedData:
        replicated = df.select(
            "*", row_index.alias("_line"), column_index.alias("_column")
        )
        tile_id = grid["first"] + col("_line") * grid["columns"] + col("_column")
        # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
        aliased_columns = [
            col(name).alias(name) for name in df.columns if name != "cell"
        ]
        return (
            replicated.select(*aliased_columns, tile_id.alias("tile"))
            .repartitionById(num_partitions, "tile")
            .groupBy("tile")
        )

    left_grouped = group_by_tile(
        left, hash_to_bucket(grid["lines"]), explode_buckets(grid["columns"])
    )
    right_grouped = group_by_tile(
        right, explode_buckets(grid["lines"]), hash_to_bucket(grid["columns"])
    )
    return left_grouped.cogroup(right_grouped)
