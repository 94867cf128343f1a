"""A many-to-one lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tillsight.functions.columns import unique_column_name
from tillsight.sizing import fits_broadcast


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per join key. Null keys never match.

    Spark broadcasts a lookup table that is within the session's broadcast threshold. Otherwise,
    adaptive query execution (AQE) splits skewed partitions, including that of the null key. AQE only
    does this if no aggregate or window reuses the join's shuffles, so the join key is wrapped in a
    struct that nothing else partitions by.

    The shuffle hash join streams ``df`` without sorting it, so a hot key needs no extra memory even
    when its partition is too small to split. Unique keys keep the build-side partitions balanced. Their
    hash tables cannot spill, so ``spark.sql.shuffle.partitions`` must scale with the lookup table.

    Disable ``may_broadcast`` for a lookup table that is much larger in memory than on disk.

    The plan is lazy and deterministic, so later filters are still pushed down to the scan of ``df``.
    """
    on = list(on)
    if may_broadcast and fits_broadcast(lookup_df):
        return df.join(lookup_df, on, "left")

    join_key = unique_column_name("_key", df, lookup_df)
    keyed_lookup = (
        lookup_df.dropna(subset=on).withColumn(join_key, struct(*on)).drop(*on)
    )
    joined = df.join(
        keyed_lookup.hint("shuffle_hash"), struct(*on) == col(join_key), "left"
    )
    return joined.select(*on, expr(f"* EXCEPT ({', '.join([join_key, *on])})"))
