"""Customer identity resolution: find accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, sha2, unhex

from tillroll.functions.contacts import normalize_email, normalize_phone
from tillroll.operators.components import connected_components
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize


def resolve_customer_identities(rows: DataFrame) -> DataFrame:
    """Assign each account the smallest linked customer id as ``person_id``, and count the ``accounts`` per person.

    Accounts are linked transitively if any of their raw rows share a valid email or phone. Accounts that share a
    contact each get one edge to the smallest id among them, rather than pairwise edges.
    """
    contacts = materialize(_hash_account_contacts(rows))
    valid_contacts = contacts.filter("contact IS NOT NULL").withColumnRenamed(
        "customer_id", "node"
    )
    per_contact = valid_contacts.groupBy("contact").agg(
        F.min("node").alias("neighbour"), count("*").alias("accounts")
    )
    edges = lookup(
        valid_contacts,
        per_contact.filter("accounts > 1"),
        "contact",
        spread_by="node",
        how="inner",
    )
    components = connected_components(edges).toDF("customer_id", "person_id")

    identities = (
        contacts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("person_id", coalesce("person_id", "customer_id"))
    )
    account_counts = components.groupBy("person_id").agg(
        (count("*") + 1).alias("accounts")
    )
    with_counts = lookup(
        identities,
        account_counts,
        "person_id",
        spread_by="customer_id",
        key_source=components,
    )
    return with_counts.select("customer_id", "person_id", "accounts").fillna(
        {"accounts": 1}
    )


def _hash_account_contacts(rows: DataFrame) -> DataFrame:
    """Return each account's distinct contacts, hashed to avoid storing plaintext. Invalid contacts become null."""
    return (
        rows.filter("customer_id IS NOT NULL")
        .select("customer_id", "email", "phone")
        .distinct()
        .select(
            "customer_id",
            explode(array(normalize_email("email"), normalize_phone("phone"))).alias(
                "contact"
            ),
        )
        .distinct()
        .withColumn("contact", unhex(sha2("contact", 256)))
    )
