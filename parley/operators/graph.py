"""Connected components of the customer-courier graph.

Nodes are customers and couriers (kept apart even when their ids are equal
numbers); every message with a courier links its customer and its courier.
A component is named by its smallest customer id.

Min-label propagation on the bipartite graph: couriers take the smallest
label of their customers, customers the smallest label of their couriers,
and every customer also jumps to its label's own label (pointer jumping,
which shortens long chains quickly). Each round is two joins and two
aggregations over the distinct edges; the loop stops when no label
changes. The label table is checkpointed to the shared checkpoint folder
every round, so lineage stays short and a lost executor costs one round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def links(messages: DataFrame) -> DataFrame:
    """Distinct (customerId, courierId) edges."""
    return messages.where(F.col("courierId").isNotNull()).select("customerId", "courierId").distinct()


def customer_labels(edges: DataFrame) -> DataFrame:
    """Final component label (smallest customer id) of every linked customer."""
    labels = edges.select("customerId").distinct().withColumn("label", F.col("customerId"))
    labels = labels.checkpoint()
    while True:
        courier = edges.join(labels, "customerId").groupBy("courierId").agg(F.min("label").alias("label"))
        pulled = edges.join(courier, "courierId").groupBy("customerId").agg(F.min("label").alias("pulled"))
        step = labels.join(pulled, "customerId", "left").select(
            "customerId", F.least("label", F.coalesce("pulled", "label")).alias("label")
        )
        # Pointer jumping: a customer's label is a customer too; take that one's label if smaller.
        jumped = step.alias("a").join(
            step.select(F.col("customerId").alias("l"), F.col("label").alias("ll")), F.col("a.label") == F.col("l"), "left"
        ).select("customerId", F.least("label", F.coalesce("ll", "label")).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "customerId").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def customer_courier_components(messages: DataFrame) -> DataFrame:
    """Every linked node with its component id and component size."""
    edges = links(messages).checkpoint()  # every round reads them; the messages are read once
    labels = customer_labels(edges)
    customers = labels.select(
        F.lit("customer").alias("node_role"), F.col("customerId").alias("node_id"), F.col("label").alias("component_id")
    )
    couriers = edges.join(labels, "customerId").groupBy("courierId").agg(F.min("label").alias("component_id")).select(
        F.lit("courier").alias("node_role"), F.col("courierId").alias("node_id"), "component_id"
    )
    nodes = customers.unionByName(couriers)
    sizes = nodes.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component_id").select("node_role", "node_id", "component_id", "component_size")
