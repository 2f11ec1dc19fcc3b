"""Households: customers linked by being billed for the same animal, grouped
into connected components.

Edges are built without pairing every customer of an animal with every other:
each customer of an animal is linked to that animal's smallest customer (a
star), which keeps the same components with one edge per customer-animal.

Components come from iterative minimum-label propagation with pointer jumping:
every round each customer takes the smallest label among itself and its
neighbours, then the label of its label. Labels only decrease, and pointer
jumping halves path lengths, so the number of rounds grows with the logarithm
of the component diameter. Each round is a distributed join and aggregate; the
driver only reads one count per round to detect convergence. Lineage is cut
by writing the labels to shared storage every round, so a lost executor recomputes at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicscope.session import stored


def customer_links(sales: DataFrame) -> DataFrame:
    """Undirected edges (src, dst) between customers sharing an animal."""
    cp = (sales.where(F.col("customer_tk").isNotNull() & F.col("patient_tk").isNotNull())
          .select("patient_tk", "customer_tk").distinct())
    hub = cp.groupBy("patient_tk").agg(F.min("customer_tk").alias("_hub"))
    star = cp.join(hub, "patient_tk").where(F.col("customer_tk") != F.col("_hub")).select(
        F.col("customer_tk").alias("src"), F.col("_hub").alias("dst"))
    both = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node (column ``node``) with the smallest node of its component.

    ``edges`` holds both directions of every undirected edge (src, dst).
    """
    labels = nodes.select("node", F.col("node").alias("label"))
    edges = edges.select("src", "dst")
    while True:  # labels only decrease, so the rounds end
        # smallest label among the node and its neighbours
        own = labels.select("node", "label", F.col("label").alias("before"))
        via = labels.join(edges, F.col("node") == F.col("src")).select(
            F.col("dst").alias("node"), "label", F.lit(None).alias("before"))
        near = own.unionByName(via).groupBy("node").agg(F.min("label").alias("label"), F.min("before").alias("before"))
        # pointer jumping: adopt the label of the label
        hop = labels.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
        near = stored(near.join(hop, F.col("label") == F.col("_node"), "left").select(
            "node", F.least("label", F.coalesce("_label", "label")).alias("label"), "before"), "components")
        labels = near.select("node", "label")
        if near.where("label != before").isEmpty():
            return labels


def household_components(sales: DataFrame) -> DataFrame:
    """One row per customer with an animal line: household id (smallest
    customer of its group) and household size."""
    nodes = (sales.where(F.col("customer_tk").isNotNull() & F.col("patient_tk").isNotNull())
             .select(F.col("customer_tk").alias("node")).distinct())
    labels = connected_components(nodes, customer_links(sales))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_tk"), F.col("label").alias("household_id"), "household_size")
