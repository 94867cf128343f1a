"""Deterministic stratified sampling in which every stratum is represented."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tillsight.functions.columns import integer_divide
from tillsight.operators.relational.lookup import lookup_join
from tillsight.operators.relational.ordered import running_totals
from tillsight.sizing import get_shuffle_partitions
from tillsight.sources.scratch import Workspace, materialize

# Each stratum's rows are hashed into this many buckets; the first few buckets supply the candidates.
NUM_HASH_BUCKETS = 256
OVERSAMPLING_FACTOR = 2

# Maximum number of strata for which the quota table is broadcast.
BROADCAST_STRATA = 100_000

# Maximum array length when replicating a row.
COPIES_PER_CHUNK = 100_000


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    *,
    one_in: int = 20,
    seed: int = 0,
    copies_per_chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows from each stratum, rounded up.

    The first scan counts the strata. The second prefilters the rows to a few times the quota, and only
    those are shuffled, with duplicates collapsed into one row and a count. The candidates are ordered by
    hash and sampled systematically, so a heavily duplicated row gets exactly its proportional share.

    Hashes are computed from row content, so the sample depends on neither file layout nor task retries.
    """

    def hash_row(salt: int) -> Column:
        return xxhash64(lit(seed), lit(salt), *rows.columns)

    def count_draws_up_to(position: Column) -> Column:
        return integer_divide(
            position.cast("decimal(19)") * col("_quota"), "total_copies"
        )

    bucketed_df = rows.withColumns(
        {"_stratum": struct(*strata), "_cell": pmod(hash_row(1), NUM_HASH_BUCKETS)}
    )
    with Workspace(rows.sparkSession) as workspace:
        quotas = workspace.keep(_compute_stratum_quotas(bucketed_df, one_in), "quotas")
        if quotas.count() <= BROADCAST_STRATA:
            joined_df = bucketed_df.join(broadcast(quotas), "_stratum")
        else:
            joined_df = lookup_join(bucketed_df, quotas, ["_stratum"])
        filtered_df = joined_df.filter(col("_cell") <= col("_last_cell"))
        row_counts = filtered_df.groupBy(*rows.columns, "_quota").agg(
            F.count("*").alias("_copies")
        )
        candidates = workspace.keep(row_counts, "candidates")
        cumulative_df = running_totals(
            candidates.withColumn("_lot", hash_row(2)),
            {"copies": col("_copies")},
            group=strata,
            order=["_lot", *rows.columns],
            block=shiftright(
                "_lot", 64 - get_shuffle_partitions(rows.sparkSession).bit_length()
            ),
        )
        running_copies = col("running_copies")
        num_draws = count_draws_up_to(running_copies) - count_draws_up_to(
            running_copies - col("_copies")
        )
        sampled_df = cumulative_df.select(
            *rows.columns, num_draws.alias("_draws")
        ).filter(col("_draws") > 0)
        return materialize(
            _replicate_rows(sampled_df, "_draws", copies_per_chunk).select(
                *rows.columns
            ),
            "sample",
        )


def _compute_stratum_quotas(bucketed_df: DataFrame, one_in: int) -> DataFrame:
    """Compute each stratum's ``_quota`` and the last bucket (``_last_cell``) needed for enough candidates.

    Duplicate rows hash to the same bucket, so they are kept or dropped together. They also skew the bucket
    counts, whose variance-to-mean ratio estimates the number of copies of an average row. A stratum's
    candidate count is scaled by that factor, so all its rows are kept if duplicates dominate it.
    """
    count = col("count")
    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum(count).over(stratum_window)
    duplication_factor = (
        F.sum(F.pow(count, 2)).over(stratum_window) / stratum_size
        - stratum_size / NUM_HASH_BUCKETS
    )
    quota = integer_divide(stratum_size + (one_in - 1), lit(one_in))
    target_candidates = (
        quota * OVERSAMPLING_FACTOR * greatest(duplication_factor, lit(1.0))
    )
    is_needed = (
        F.sum(count).over(stratum_window.orderBy("_cell")) - count < target_candidates
    )
    buckets = (
        bucketed_df.groupBy("_stratum", "_cell")
        .count()
        .withColumns({"_quota": quota, "needed": is_needed})
    )
    return (
        buckets.filter("needed")
        .groupBy("_stratum", "_quota")
        .agg(F.max("_cell").alias("_last_cell"))
    )


def _replicate_rows(rows: DataFrame, count_col: str, chunk_size: int) -> DataFrame:
    """Replicate each row ``count_col`` times, repartitioning in chunks to spread large counts across tasks."""
    chunks = rows.withColumn(
        "_first", explode(sequence(lit(1), count_col, lit(chunk_size)))
    )
    chunk_end = least(col("_first") + (chunk_size - 1), count_col)
    return chunks.repartition(*chunks.columns).withColumn(
        "_copy", explode(sequence("_first", chunk_end))
    )
