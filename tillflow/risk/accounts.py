"""Link customer accounts through shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from tillflow.operators.components import connected_components
from tillflow.operators.skew import join_dimension
from tillflow.storage import materialize


def link_accounts(events: DataFrame) -> DataFrame:
    """Assign each account to a group: its connected component in the shared-device graph.

    The group ID is the group's minimum account ID. Each account on a device is linked only to that device's
    minimum account ID (its anchor), so a public terminal with n accounts produces n edges rather than all pairs.
    """
    device_accounts = materialize(
        events.select("visitor_id", "customer_id").dropna().distinct(), "sign-ins"
    )
    anchors = device_accounts.groupBy("visitor_id").agg(
        F.min("customer_id").alias("anchor")
    )
    edges = join_dimension(device_accounts, anchors, ["visitor_id"])
    components = connected_components(
        edges.select("customer_id", "anchor").toDF("a", "b")
    )

    # Count each device only under its anchor account to avoid double counting within a group.
    accounts = edges.groupBy("customer_id").agg(
        count_if(col("customer_id") == col("anchor")).alias("devices")
    )
    account_components = accounts.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    )
    members = materialize(
        account_components.withColumn(
            "component", coalesce("component", "customer_id")
        ),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_accounts"),
        F.sum("devices").alias("group_devices"),
    )
    return join_dimension(members.drop("devices"), groups, ["component"]).drop(
        "component"
    )
