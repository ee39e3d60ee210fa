"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each step draws a new random node order and maps every node to the minimum of its neighbourhood. The graph shrinks by a
constant factor on average, so even a long chain takes only a logarithmic number of steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.operators.joins import lookup_join
from adtrail.sources.scratch import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge ``(one, other)`` in both directions."""
    reversed_edge = F.struct(F.col("other").alias("one"), F.col("one").alias("other"))
    return edges.select(F.inline(F.array(F.struct("one", "other"), reversed_edge)))


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label that two nodes share if and only if edges ``(one, other)`` connect them."""
    mappings = []
    while not edges.isEmpty():
        representative = F.min(
            F.least(
                _hash_priority("one", len(mappings)),
                _hash_priority("other", len(mappings)),
            )
        )["node"]
        mapping = materialize(
            symmetrize_edges(edges)
            .groupBy(F.col("one").alias("origin"))
            .agg(representative.alias("target"))
        )
        mappings.append(mapping)
        contracted = _relabel_endpoint(
            _relabel_endpoint(edges, "one", mapping), "other", mapping
        ).filter(F.col("one") != F.col("other"))
        endpoints = F.least("one", "other").alias("one"), F.greatest(
            "one", "other"
        ).alias("other")
        edges = materialize(contracted.select(*endpoints).distinct())

    # A label consists of the component's last contraction step and the single node that remained after it.
    labels = None
    for step, mapping in reversed(list(enumerate(mappings))):
        labels = _assign_component_labels(mapping, "target", step, labels).select(
            "origin", "component"
        )
    return _assign_component_labels(nodes, node_col, -1, labels)


def _hash_priority(endpoint_col: str, step: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(step), endpoint_col).alias("order"),
        F.col(endpoint_col).alias("node"),
    )


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, mapping: DataFrame
) -> DataFrame:
    joined = lookup_join(
        edges, mapping.withColumnRenamed("origin", endpoint_col), [endpoint_col]
    )
    return joined.drop(endpoint_col).withColumnRenamed("target", endpoint_col)


def _assign_component_labels(
    df: DataFrame, node_col: str, step: int, next_step_labels: DataFrame | None
) -> DataFrame:
    default_label = F.struct(F.lit(step).alias("step"), F.col(node_col).alias("node"))
    if next_step_labels is None:
        return df.withColumn("component", default_label)
    joined = lookup_join(
        df, next_step_labels.withColumnRenamed("origin", node_col), [node_col], "left"
    )
    return joined.withColumn("component", F.coalesce("component", default_label))
