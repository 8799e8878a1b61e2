"""Connected groups of messenger users, which can cause spillover between experiment arms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.components import symmetrize_edges, connected_components
from metricmill.operators.joins import Lookup
from metricmill.operators.reshape import union_by_name
from metricmill.storage.workspace import materialize


def mutual_contacts(messages: DataFrame) -> DataFrame:
    """Return the distinct pairs ``a < b`` of users who have messaged each other."""
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    return (
        messages.filter(receiver > 0)
        .groupBy(
            F.least(sender, receiver).alias("a"),
            F.greatest(sender, receiver).alias("b"),
        )
        .agg((F.min(sender) < F.max(sender)).alias("both_wrote"))
        .filter("both_wrote")
        .select("a", "b")
    )


def contact_groups(messages: DataFrame) -> DataFrame:
    """Return each sender's direct ``contacts`` count and connected component (min ID and size)."""
    edges = materialize(mutual_contacts(messages))
    node_records = union_by_name(
        messages.select(F.col("user_id").alias("node")),
        symmetrize_edges(edges),
        connected_components(edges),
    )
    users = materialize(
        node_records.groupBy("node").agg(
            F.count("neighbour").alias("contacts"),
            F.max("component").alias("component"),
        )
    )
    groups = (
        users.filter("contacts > 0")
        .groupBy("component")
        .agg(F.min("node").alias("group_id"), F.count("*").alias("group_size"))
    )
    return (
        Lookup(groups, ["component"])
        .attach_to(users, "left")
        .select(
            F.col("node").alias("user_id"),
            "contacts",
            F.coalesce("group_id", "node").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
