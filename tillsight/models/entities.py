"""Entity resolution: group the merchant ids that belong to the same business.

A name alone is weak evidence, since unrelated shops share common names. Two ids with identical or
near-identical names are therefore merged only if enough other attributes match. Each attribute has a
weight, longer and rarer names add more weight, and the total must reach a threshold.

There is no pairwise scoring. Each minimal combination of evidence that reaches the threshold is a
*rule*. Ids that match on all of a rule's attributes share a match key, and each is linked to the
smallest id with that key, so a chain with a million outlets needs only a million edges. The
businesses are the connected components of the resulting graph.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    isnull,
    least,
    lit,
    log2,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)

from tillsight.functions.codes import is_known_location
from tillsight.functions.columns import all_not_null
from tillsight.functions.names import normalize_business_name
from tillsight.operators.merchants import merchant_attributes
from tillsight.operators.relational.components import (
    connected_components,
    build_star_edges,
)
from tillsight.operators.relational.lookup import lookup_join
from tillsight.operators.relational.one_edit import one_edit_pairs
from tillsight.operators.reports import top_merchants_by_month_city
from tillsight.operators.sales import aggregate_sales
from tillsight.sources.scratch import Workspace, materialize


@dataclass(frozen=True)
class MatchWeights:
    """Evidence weights for deciding whether two ids with similar names are the same business."""

    # Same merchant group.
    owner: float = 4
    # Same city: from the merchant master, falling back to the city with the most transactions.
    place: float = 2
    # Same merchant category: from the merchant master, falling back to the one with the most transactions.
    trade: float = 2

    # A name's weight rises with log2 of its length and falls with log2 of the number of ids sharing it.
    length: float = 0.8
    namesakes: float = 0.4
    most_for_a_name: float = 3
    # Typo penalty. Short names end up with a negative weight, since one edit more likely gives a different word.
    typing_error: float = 2

    threshold: float = 4

    def rules(self) -> list[tuple[tuple[str, ...], float, float]]:
        """Return each attribute combination with the range of name weights where it is sufficient and minimal."""
        weights = {"owner": self.owner, "place": self.place, "trade": self.trade}
        rules = [
            rule
            for size in range(1, len(weights) + 1)
            for rule in combinations(weights, size)
        ]
        min_name_weights = [
            self.threshold - sum(map(weights.get, rule)) for rule in rules
        ]
        return [
            (
                rule,
                min_weight,
                (
                    min_weight + min(map(weights.get, rule))
                    if len(rule) > 1
                    else float("inf")
                ),
            )
            for rule, min_weight in zip(rules, min_name_weights)
        ]

    def of_name(self, length: Column, id_count: Column) -> Column:
        return least(
            self.length * log2(length) - self.namesakes * log2(id_count),
            lit(self.most_for_a_name),
        )


def resolve_merchant_entities(
    purchases: DataFrame, merchants: DataFrame, weights: MatchWeights = MatchWeights()
) -> DataFrame:
    """Return one row per merchant id in either input, with its resolved business.

    ``entity_id`` and ``entity_name`` come from the business's listed id with the most transactions,
    ``entity_size`` counts its ids, and ``evidence`` lists the rules that matched this id to another.
    Ids that differ only in case or padding are treated as point-of-sale variants of the same id.
    """
    with Workspace(purchases.sparkSession) as workspace:
        profiles = workspace.keep(
            _build_merchant_profiles(purchases, merchants), "merchant-profiles"
        )
        keys = workspace.keep(
            _name_match_keys(merchants, profiles, weights, workspace).union(
                _id_match_keys(profiles)
            ),
            "match-keys",
        )
        edges = workspace.keep(
            build_star_edges(keys, node="merchant_id", group="key"), "matches"
        )
        return materialize(_assign_entities(profiles, edges, workspace), "businesses")


def top_businesses_by_month_city(
    purchases: DataFrame, entities: DataFrame, *, top: int = 5
) -> DataFrame:
    """Return the top-selling resolved businesses per month and city.

    Unrelated merchants with the same name stay separate, and spelling variants are combined.
    """
    business = struct("entity_id", "entity_name").alias("merchant")
    sales = aggregate_sales(purchases, "merchant_id", "month_start", "city_id")
    by_business = sales.join(
        entities.select("merchant_id", business), "merchant_id", "left"
    )
    ranking = top_merchants_by_month_city(by_business, top=top)
    return ranking.select(
        "month", "city", "merchant.*", "purchase_total", "no_of_sales"
    )


def _assign_entities(
    profiles: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    evidence = (
        edges.select(
            explode(array("node", "neighbour")).alias("merchant_id"), "key.rule"
        )
        .groupBy("merchant_id")
        .agg(array_join(sort_array(collect_set("rule")), ",").alias("evidence"))
    )
    components = connected_components(edges).withColumnRenamed("node", "merchant_id")
    members = workspace.keep(
        profiles.join(components, "merchant_id").join(evidence, "merchant_id"),
        "members",
    )
    sort_key = struct(
        ~col("listed"), isnull("merchant_name"), -col("transactions"), "merchant_id"
    )
    id_and_name = struct("merchant_id", "merchant_name")
    canonical_records = members.groupBy("component").agg(
        min_by(id_and_name, sort_key).alias("head")
    )
    merged = lookup_join(members, canonical_records, ["component"]).select(
        "merchant_id", "head", "size", "evidence"
    )

    canonical = coalesce("head", id_and_name)
    return profiles.join(merged, "merchant_id", "left").select(
        "merchant_id",
        "merchant_name",
        canonical["merchant_id"].alias("entity_id"),
        coalesce(canonical["merchant_name"], canonical["merchant_id"]).alias(
            "entity_name"
        ),
        coalesce("size", lit(1)).alias("entity_size"),
        "transactions",
        "evidence",
    )


def _build_merchant_profiles(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build a profile per id from its best master record and its most frequent purchase city and category."""
    known_city = when(is_known_location("city_id"), col("city_id"))
    purchases_with_id = purchases.filter(all_not_null("merchant_id"))
    sales = aggregate_sales(
        purchases_with_id,
        "merchant_id",
        known_city.alias("city"),
        "merchant_category_id",
    )

    def top_by_transactions(column: str) -> Column:
        return min_by(column, struct(isnull(column), -col("transactions"), column))

    observed = sales.groupBy("merchant_id").agg(
        F.sum("transactions").alias("transactions"),
        top_by_transactions("city").alias("observed_place"),
        top_by_transactions("merchant_category_id").alias("observed_trade"),
    )
    records = merchant_attributes(
        merchants,
        "merchant_name",
        "city_id",
        "merchant_category_id",
        "merchant_group_id",
    )
    return (
        records.withColumn("listed", lit(True))
        .join(observed, "merchant_id", "full")
        .fillna({"listed": False, "transactions": 0})
        .select(
            "merchant_id",
            "merchant_name",
            "listed",
            "transactions",
            col("merchant_group_id").alias("owner"),
            coalesce(known_city, "observed_place").alias("place"),
            coalesce("merchant_category_id", "observed_trade").alias("trade"),
        )
    )


def _name_match_keys(
    merchants: DataFrame,
    profiles: DataFrame,
    weights: MatchWeights,
    workspace: Workspace,
) -> DataFrame:
    """Build a match key per id and applicable rule, for each of the id's names in the merchant master."""
    normalized = merchants.select(
        "merchant_id", normalize_business_name().alias("text")
    ).distinct()
    aliases = workspace.keep(normalized, "aliases").filter(
        all_not_null("merchant_id", "text")
    )
    names = workspace.keep(
        aliases.groupBy("text").agg(count("*").alias("ids")), "names"
    )
    blocking_keys = workspace.keep(_name_blocking_keys(names, weights), "anchors")
    candidates = lookup_join(aliases, blocking_keys, ["text"]).select(
        "merchant_id", inline("anchors")
    )

    weight = col("weight")
    keys = [
        when(
            all_not_null(*rule) & (lower <= weight) & (weight < upper),
            _match_key("+".join(rule), "anchor", *rule),
        )
        for rule, lower, upper in weights.rules()
    ]
    return lookup_join(candidates, profiles, ["merchant_id"]).select(
        "merchant_id", explode(array_compact(array(*keys))).alias("key")
    )


def _name_blocking_keys(names: DataFrame, weights: MatchWeights) -> DataFrame:
    """Return each name's blocking keys (``anchor``), with the name's ``weight`` for each key.

    A key is the name itself or a pair of names one edit apart. Different digits indicate a different branch.
    """
    same_digits = regexp_replace("text_a", r"\D", "") == regexp_replace(
        "text_b", r"\D", ""
    )
    pairs = one_edit_pairs(names).filter(same_digits)
    pair_counts = pairs.join(names.toDF("text_a", "ids_a"), "text_a").join(
        names.toDF("text_b", "ids_b"), "text_b"
    )
    pair_weight = weights.of_name(
        least(F.length("text_a"), F.length("text_b")), col("ids_a") + col("ids_b")
    )
    fuzzy = pair_counts.select(
        explode(array("text_a", "text_b")).alias("text"),
        concat_ws("|", "text_a", "text_b").alias("anchor"),
        (pair_weight - weights.typing_error).alias("weight"),
    )
    exact = names.filter(col("ids") > 1).select(
        "text", "text", weights.of_name(F.length("text"), col("ids"))
    )
    return (
        fuzzy.union(exact)
        .groupBy("text")
        .agg(collect_list(struct("anchor", "weight")).alias("anchors"))
    )


def _id_match_keys(profiles: DataFrame) -> DataFrame:
    clean_id = F.upper(trim("merchant_id"))
    return profiles.filter(clean_id != "").select(
        "merchant_id", _match_key("id_spelling", clean_id).alias("key")
    )


def _match_key(rule: str, *values: Column | str) -> Column:
    return struct(lit(rule).alias("rule"), concat_ws("|", *values).alias("value"))
