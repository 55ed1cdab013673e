"""Entity resolution: find customers duplicated in Gold, using name typos or shared contacts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.columns import column
from cupel.functions.text import normalize, anchor_padded_pattern
from cupel.functions.validation import EMAIL_PATTERN, PHONE_PATTERN
from cupel.operators.components import find_connected_components
from cupel.operators.joins import lookup_join
from cupel.operators.spelling import find_one_edit_pairs
from cupel.storage.scratch import materialize

_PHONE_DIGITS = 10
_PLACEHOLDER_PHONE = "0" * _PHONE_DIGITS


def find_name_variants(df: DataFrame, name_column: str) -> DataFrame:
    """Find all pairs of normalized names one edit apart, with the row count for each name."""
    names = (
        df.groupBy(normalize(column(name_column)).alias("name"))
        .count()
        .filter("name <> ''")
    )
    return find_one_edit_pairs(materialize(names, "names"), "name").selectExpr(
        "a.name AS name_a", "b.name AS name_b", "a.count AS rows_a", "b.count AS rows_b"
    )


def find_identity_clusters(customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Cluster IDs that share a ``phone`` or ``email``, directly or transitively.

    Return each ID with its cluster's minimum ID and size. IDs sharing a contact are linked to their
    minimum rather than pairwise, so the edge count stays linear even if millions share a contact.
    """
    keyed_df = customers.filter(F.isnotnull(key))
    contacts = keyed_df.select(
        key, F.explode(_normalize_contacts()).alias("contact")
    ).dropna()
    contacts = materialize(contacts.distinct(), "contacts")
    min_ids = contacts.groupBy("contact").agg(
        F.min(key).alias("lowest"), F.count("*").alias("ids")
    )
    edges = lookup_join(contacts, min_ids.filter("ids > 1"), ["contact"], key, "inner")

    components = find_connected_components(edges.select(key, "lowest")).toDF(
        key, "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    members = keyed_df.select(key).distinct().join(components, key, "left")
    members = members.withColumn("cluster_id", F.coalesce("cluster_id", key))
    return lookup_join(
        members, cluster_sizes, ["cluster_id"], key, skew_like=components
    ).select(key, "cluster_id", F.expr("nvl(cluster_size, 1) AS cluster_size"))


def _normalize_contacts() -> Column:
    """Return an array of the last ten phone digits and lowercased email, each null if unusable."""
    phone, email = F.col("phone"), F.col("email")
    digits = F.substring(
        F.regexp_replace(phone, "[^0-9]", ""), -_PHONE_DIGITS, _PHONE_DIGITS
    )
    return F.array(
        F.when(
            phone.rlike(anchor_padded_pattern(PHONE_PATTERN)),
            F.nullif(digits, F.lit(_PLACEHOLDER_PHONE)),
        ),
        F.when(email.rlike(anchor_padded_pattern(EMAIL_PATTERN)), normalize(email)),
    )
