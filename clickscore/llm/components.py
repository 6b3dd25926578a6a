"""Connected components of an edge list, computed without collecting it to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.tables import write_scratch_table
from clickscore.sources.scratch import ScratchTable

_EDGES_PER_FILE = 1_000_000


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest ID in its connected component.

    ``df`` is a materialised edge list with two ID columns. Roots have no output row. Edges point
    from the larger ID to the smaller. In each iteration, a node reattaches its other edges to its
    minimum neighbour, then pointer-jumps to that neighbour's own minimum, until only stars remain.
    Both sides of each join are materialised, which lets Spark split skewed join keys.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_files = max(2 * parallelism, df.count() // _EDGES_PER_FILE)

    def write_table(result_df: DataFrame) -> ScratchTable:
        return write_scratch_table(result_df.coalesce(num_files), "links")

    def write_neighbour_bounds(edges_df: DataFrame) -> ScratchTable:
        bounds = F.min("peer").alias("least"), F.max("peer").alias("greatest")
        return write_table(edges_df.groupBy("node").agg(*bounds))

    edges_df = df.select(F.greatest(*df.columns), F.least(*df.columns)).toDF(
        "node", "peer"
    )
    edges_df = edges_df.where("node > peer")
    tables = [write_neighbour_bounds(edges_df)]
    while not _is_star_forest(neighbours_df := tables[-1].read()):
        contracted = write_table(
            _contract_edges(edges_df, neighbours_df.drop("greatest"))
        )
        for table in tables:
            table.discard()
        edges_df = contracted.read()
        tables = [contracted, write_neighbour_bounds(edges_df)]
    return neighbours_df.select("node", F.col("least").alias("root"))


def _is_star_forest(neighbours_df: DataFrame) -> bool:
    chained_df = neighbours_df.select(F.col("least").alias("node")).join(
        neighbours_df, "node", "left_semi"
    )
    return neighbours_df.where("least < greatest").isEmpty() and chained_df.isEmpty()


def _contract_edges(edges_df: DataFrame, min_neighbour_df: DataFrame) -> DataFrame:
    new_src = F.when(F.col("peer") != F.col("least"), F.col("peer")).otherwise(
        F.col("node")
    )
    relinked_df = (
        edges_df.join(min_neighbour_df, "node")
        .select(new_src, "least")
        .toDF("node", "peer")
    )
    two_hop_df = relinked_df.join(
        min_neighbour_df.toDF("peer", "further"), "peer", "left"
    )
    return two_hop_df.select(
        "node", F.coalesce("further", "peer").alias("peer")
    ).distinct()
