"""Merchant entity resolution: near-duplicate names and clusters of ids that share a name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from tillsight.functions.columns import all_not_null
from tillsight.functions.names import normalize_name
from tillsight.operators.merchants import merchant_ids
from tillsight.operators.relational.components import (
    connected_components,
    build_star_edges,
)
from tillsight.operators.relational.one_edit import one_edit_pairs
from tillsight.sources.scratch import materialize

# Normalized names with more spellings than this are salted to spread the self-join across tasks.
SPELLINGS_PER_SLICE = 256


def similar_merchant_names(merchants: DataFrame) -> DataFrame:
    """Return name pairs that differ only in case and spacing (distance 0) or by one more edit (distance 1)."""
    names = merchants.select(col("merchant_name").alias("name")).distinct()
    spellings = materialize(
        names.select(normalize_name("name").alias("text"), "name"), "spellings"
    )
    spelling_counts = spellings.filter(col("text") != "").groupBy("text").count()
    self_pairs = spelling_counts.filter(col("count") > 1).select(
        col("text").alias("text_a"), col("text").alias("text_b")
    )
    slice_counts = spelling_counts.select(
        col("text").alias("text_b"),
        ceil(col("count") / SPELLINGS_PER_SLICE).alias("slices"),
    )
    spellings_with_slices = spellings.toDF("text_b", "name_b").join(
        slice_counts, "text_b"
    )
    texts_differ = col("text_a") != col("text_b")
    return (
        one_edit_pairs(spelling_counts)
        .union(self_pairs)
        .join(slice_counts, "text_b")
        .select(
            "text_a",
            "text_b",
            explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
        )
        .join(spellings.toDF("text_a", "name_a"), "text_a")
        .join(
            spellings_with_slices.select(
                "text_b", "name_b", pmod(F.hash("name_b"), "slices").alias("slice")
            ),
            ["text_b", "slice"],
        )
        .filter(texts_differ | (col("name_a") < col("name_b")))
        .select(
            least("name_a", "name_b").alias("name_a"),
            greatest("name_a", "name_b").alias("name_b"),
            texts_differ.cast("int").alias("distance"),
        )
    )


def merchant_identity_clusters(merchants: DataFrame) -> DataFrame:
    """Cluster merchant ids that are linked by a shared name, directly or transitively."""
    named_merchants = merchants.filter(
        all_not_null("merchant_id") & (col("merchant_name") != "")
    )
    edges = build_star_edges(
        named_merchants.select("merchant_id", "merchant_name"),
        node="merchant_id",
        group="merchant_name",
    )
    clusters = connected_components(edges).withColumnRenamed("node", "merchant_id")
    return (
        merchant_ids(merchants)
        .join(clusters, "merchant_id", "left")
        .select(
            "merchant_id",
            coalesce("component", "merchant_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
