"""Deduplicate merchants to one record per merchant id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last

from tillsight.functions.codes import grade_rank
from tillsight.functions.columns import all_not_null
from tillsight.operators.relational.ranking import top_n_per_group
from tillsight.sources.schemas import MERCHANTS, PURCHASES

# Prefix merchant location columns so they don't collide with the purchase's own after a join.
LOCATION_COLUMN_RENAMES = {
    "city_id": "merchant_city_id",
    "state_id": "merchant_state_id",
}


def record_priority_order(through: str = MERCHANTS.names[-1]) -> list[Column]:
    """Return the sort order for deduplicating merchant records, best sales grade first.

    Ties are broken column by column, ascending with nulls last, up to and including ``through``.
    """
    tiebreak_columns = MERCHANTS.names[1 : MERCHANTS.names.index(through) + 1]
    return [grade_rank().asc(), *map(asc_nulls_last, tiebreak_columns)]


def dedup_merchants(merchants: DataFrame) -> DataFrame:
    """Keep the highest-priority record for each id. All null ids count as one id."""
    return top_n_per_group(merchants, ["merchant_id"], record_priority_order())


def merchant_attributes(merchants: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the highest-priority record for each non-null id.

    Columns after the last requested one are neither read nor shuffled, since they could only break
    ties between records that already match on every requested column.
    """
    priority_order = record_priority_order(
        through=max(columns, key=MERCHANTS.names.index)
    )
    merchants_with_id = merchants.filter(all_not_null("merchant_id"))
    return top_n_per_group(merchants_with_id, ["merchant_id"], priority_order).select(
        "merchant_id", *columns
    )


def merchant_ids(merchants: DataFrame) -> DataFrame:
    """Return the distinct non-null merchant ids."""
    return (
        merchants.filter(all_not_null("merchant_id")).select("merchant_id").distinct()
    )


def merchant_dimension(deduped_merchants: DataFrame, *extra_columns: str) -> DataFrame:
    """Prepare deduplicated merchants for a join to purchases: rename location columns, drop other overlaps."""
    attribute_columns = [
        name
        for name in MERCHANTS.names
        if name in LOCATION_COLUMN_RENAMES or name not in PURCHASES.names
    ]
    return deduped_merchants.select(
        "merchant_id", *attribute_columns, *extra_columns
    ).withColumnsRenamed(LOCATION_COLUMN_RENAMES)
