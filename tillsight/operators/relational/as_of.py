"""As-of join: match each row to the version of its key that was effective at the row's timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, get, lit, sort_array, struct, when

from tillsight.functions.columns import all_not_null, integer_divide
from tillsight.operators.relational.combining import union_by_name
from tillsight.operators.relational.lookup import lookup_join
from tillsight.operators.relational.ordered import split_skewed_keys, with_position
from tillsight.sources.scratch import materialize

PAGE_SIZE = 31


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    time: str,
    value: str,
    page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add ``value`` from the key's latest version whose ``valid_from`` is at or before ``time``.

    ``versions`` has one row per key and ``valid_from``. A version with a null ``valid_from`` has no
    lower bound, and is the only one that can match a row with a null ``time``.

    Each key's versions are collected into a short sorted array (a *page*), making this a many-to-one
    lookup: ``df`` is not sorted, there is no join fan-out, and hot keys are spread across tasks. A
    history longer than ``page_size`` is split into multiple pages, and a recursive as-of join on the
    pages' start times finds the right one.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two versions")
    short_histories, long_histories = split_skewed_keys(
        materialize(versions.filter(all_not_null(key)), "versions"), key, page_size
    )
    if long_histories is None:
        return _search_pages(df, short_histories, [key], time, value, page_size)

    numbered_versions = with_position(long_histories, order=["valid_from"], group=[key])
    paged_versions = materialize(
        numbered_versions.withColumn(
            "_page", integer_divide(col("position") - 1, lit(page_size))
        ),
        "pages",
    )
    first_on_page = paged_versions.filter(col("position") % page_size == 1)
    page_starts = first_on_page.select(key, "valid_from", col("_page").alias("_goal"))
    df_with_page = join_as_of(
        df, page_starts, key=key, time=time, value="_goal", page_size=page_size
    )
    df_with_page = df_with_page.withColumnRenamed("_goal", "_page").fillna({"_page": 0})
    all_versions = union_by_name([short_histories, paged_versions]).fillna({"_page": 0})
    return _search_pages(
        df_with_page, all_versions, [key, "_page"], time, value, page_size
    ).drop("_page")


def _search_pages(
    df: DataFrame,
    versions: DataFrame,
    page_keys: list[str],
    time: str,
    value: str,
    page_size: int,
) -> DataFrame:
    """Join each row to its page and binary search for the latest version effective at ``time``.

    The search is unrolled into column expressions because Spark compiles those, but interprets lambdas.
    """
    pages = versions.groupBy(*page_keys).agg(
        sort_array(collect_list(struct("valid_from", value))).alias("_entries")
    )
    search_df = lookup_join(df, pages, page_keys).withColumn("_begun", lit(0))
    started_count = col("_begun")
    for bit in reversed(range(page_size.bit_length())):
        entry = get("_entries", started_count + (2**bit - 1))
        has_started = entry.isNotNull() & (
            entry["valid_from"].isNull() | (entry["valid_from"] <= col(time))
        )
        search_df = search_df.withColumn(
            "_begun", when(has_started, started_count + 2**bit).otherwise(started_count)
        )
    return search_df.withColumn(value, get("_entries", started_count - 1)[value]).drop(
        "_entries", "_begun"
    )
