"""2D (grid) partitioning of arcs, for summing over neighbours in high-degree graphs.

When arcs are partitioned only by sender across many tasks, a task's messages rarely share a receiver,
so an iteration shuffles about one row per arc. Here vertices are hashed into blocks, and each tile
holds the arcs from one block to another. A value is replicated to one row of tiles and its sum is
aggregated from one column, so an iteration shuffles two rows per vertex and block, regardless of degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from edgeloom.algorithms.iteration import GraphRun


class TiledAdjacency:
    """Arcs `(id, to)` cached as one partition per tile, sized for about `rows` arcs and `vertices` vertices.

    A task streams its arcs and holds only one block of senders and one block of receivers in memory.
    The block count is therefore just large enough to occupy the cluster and fit two blocks in a task.
    """

    def __init__(self, run: GraphRun, arcs: DataFrame, rows: float, vertices: float):
        self._blocks = run.blocks_for(rows, vertices)
        # Rows are already co-partitioned by tile, although the join key also includes the sender.
        run.session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", False)
        self.arcs = run.cache(
            self._dealt(arcs, self._block("id") * self._blocks + self._block("to"))
        )

    def _block(self, vertex_column: str) -> Column:
        return pmod(xxhash64(vertex_column), lit(self._blocks)).cast("int")

    def _dealt(self, df: DataFrame, tile: Column) -> DataFrame:
        return df.withColumn("tile", tile).repartitionById(self._blocks**2, "tile")

    def send(self, state: DataFrame) -> DataFrame:
        """Join each arc to the state row of its sender."""
        first_tile = self._block("id") * self._blocks
        replicated_state = self._dealt(
            state, explode(sequence(first_tile, first_tile + self._blocks - 1))
        )
        return self.arcs.join(
            replicated_state.hint("shuffle_hash"), ["tile", "id"]
        ).drop("tile")
