"""Identity resolution for customer accounts that share contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import fill_null
from parcelhouse.operators.graphs import connected_components
from parcelhouse.operators.joins import look_up, prepare_for_skew_join

PHONE_DIGITS = 10


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Return each staged customer with the minimum customer id and the size of its group of linked accounts.

    Each account is linked only to the minimum account id with the same contact. This gives the same connected
    components as linking all pairs, with one edge per account and contact, even if a third of the accounts
    share one address.
    """
    email = F.col("email")
    phone = F.col("phone_normalized")
    # Emails contain an @ and phone numbers only digits, so the two cannot collide as join keys.
    valid_contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(
            (F.length(phone) == PHONE_DIGITS) & (phone != "0" * PHONE_DIGITS), phone
        ),
    )
    contacts = customers.select(
        F.col("customer_id").alias("source"), F.explode(valid_contacts).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("source").alias("target"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = contacts.join(prepare_for_skew_join(shared_contacts), "contact")
    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return customers.join(
        look_up(members, groups, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        fill_null("group_size", 1).alias("group_size"),
    )
