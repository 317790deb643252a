"""Graph reduction by backbone extraction and edge sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.sampling import uniform
from swarmlens.graph.messaging import Graph
from swarmlens.operators.joins import join_vertex_attributes


def backbone(graph: Graph, significance: float = 0.05) -> DataFrame:
    """Return the edges whose weight is statistically significant for at least one endpoint, with their ``alpha``.

    Implements the disparity filter (Serrano et al., PNAS 2009): ``alpha`` is the p-value under the null model
    in which a vertex's strength is split randomly among its edges.
    """

    def compute_p_value(endpoint: str) -> Column:
        return F.pow(
            1 - F.col("weight") / F.col(f"{endpoint}_strength"),
            F.col(f"{endpoint}_degree") - 1,
        )

    return (
        join_vertex_attributes(graph.edges, graph.vertices, "id")
        .select(
            "src",
            "dst",
            "weight",
            F.least(compute_p_value("src"), compute_p_value("dst")).alias("alpha"),
        )
        .filter(F.col("alpha") < significance)
    )


def sparsify(graph: Graph, reduction_factor: float = 5, seed: int = 0) -> DataFrame:
    """Deterministically sample about one in ``reduction_factor`` edges, with probability proportional to weight.

    ``sample_weight`` is the weight divided by the inclusion ``probability``, so its sum over any set of edges
    is an unbiased estimate of that set's total weight.
    """
    mean_weight = graph.edges.select(F.avg("weight")).scalar()
    return (
        graph.edges.withColumn(
            "probability",
            F.least(F.lit(1.0), F.col("weight") / (reduction_factor * mean_weight)),
        )
        .filter(uniform("src", "dst", seed=seed) < F.col("probability"))
        .withColumn("sample_weight", F.col("weight") / F.col("probability"))
    )
