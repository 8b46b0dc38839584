"""Customer identity: ids that belong to one person through shared emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quibble.functions import normalized_label
from quibble.operators.components import connected_components


def customer_identity_clusters(customer_rows: DataFrame) -> DataFrame:
    """Connected components of customer ids linked by an email that is equal
    after trimming and lower-casing (any landing counts; NULL or empty emails
    link nothing).  cluster_id is the smallest id of the component."""
    ids = customer_rows.where(F.col("customer_id").isNotNull()).select("customer_id")
    email = normalized_label(F.col("email"))
    edges = customer_rows.where(F.col("customer_id").isNotNull() & email.isNotNull() & (email != "")).select(
        "customer_id", email.alias("email_key")
    )
    return connected_components(edges, "customer_id", "email_key", ids)
