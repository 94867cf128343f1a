"""Anomaly scoring of purchases against their merchant's baseline.

A purchase has four facets: amount, payment type given that amount, hour and city. A facet's
*surprisal* is -log2 of the probability of observing a value at least as extreme. This puts the
facets on a common scale, so they can be summed into a score (Fisher's method), and a merchant
that sells all over the country is not flagged for selling in yet another city.

Amounts are scored by their log-scale distance from the merchant's median. The other facets are
scored by rarity, with hourly counts smoothed over the two adjacent hours.

Probabilities are leave-one-out estimates from the merchant's *other* purchases, so an outlier cannot
mask itself. Estimates are shrunk toward the merchant's subsector to compensate for short histories.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    log,
    log2,
    map_from_entries,
    map_values,
    percentile,
    pmod,
    rint,
    struct,
    when,
    xxhash64,
)

from tillsight.functions.credit import MAX_INSTALLMENTS
from tillsight.functions.dates import parse_purchase_time
from tillsight.functions.money import amount_bucket
from tillsight.operators.merchants import merchant_attributes
from tillsight.operators.relational.lookup import lookup_join
from tillsight.operators.trends import HOURS_PER_DAY
from tillsight.sizing import estimate_num_partitions
from tillsight.sources.scratch import Workspace, materialize

FACETS = ("amount", "installments", "hour", "city")

# Weight of the subsector prior, as an equivalent number of the merchant's own purchases.
PEER_WEIGHT = 20

# Pseudocount for a value never observed in the subsector.
NOVELTY_WEIGHT = 0.1

# Share of a purchase's count assigned to each of the two adjacent hours.
ADJACENT_HOUR_WEIGHT = 0.25

# Amount bins per factor of e, and a floor on the spread that applies even to fixed prices.
AMOUNT_STEPS = 8
MIN_SPREAD = 0.25 * AMOUNT_STEPS

# Extreme amounts count as normal only beyond this share of a merchant's sales, so errors do not mask each other.
OUTLIER_FRACTION = 0.02

# Interquartile range of a normal distribution, in standard deviations.
STANDARD_NORMAL_IQR = 1.349

# Degrees of freedom of the distribution that maps a distance to a probability; fewer give heavier tails.
TAIL_DEGREES_OF_FREEDOM = 30

# Maximum cities packed into a merchant's surprisal map. Above this, they are joined separately, one row per city.
PACKED_CITIES = 512

# Merchants with more purchases than this are hot keys, pre-aggregated map-side to avoid skewing one task.
HOT_MERCHANT_PURCHASES = 20_000

# Target bytes of stored purchases per task when computing baselines.
BASELINE_TASK_BYTES = 8 * 2**20


def score_unusual_purchases(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add each facet's surprisal, their sum ``score``, the ``main_reason`` and a rank to every purchase.

    ``review_rank`` is 1 plus the number of purchases with a higher score. Purchases without a
    merchant id are compared with each other. A missing, zero or negative amount cannot be
    scored: it is reported as the reason and adds nothing to the score.
    """
    facets = _facet_observations(_facet_values())
    num_partitions = estimate_num_partitions(purchases, BASELINE_TASK_BYTES)
    with Workspace(purchases.sparkSession) as workspace:
        baselines = workspace.keep(
            _build_merchant_baselines(purchases, merchants, num_partitions, workspace),
            "habits",
        )
        amounts = baselines.filter(_is_facet("amount"))
        categoricals = baselines.filter(~_is_facet("amount"))
        surprisals = _distance_surprisals(amounts, num_partitions, workspace).union(
            _rarity_surprisals(categoricals, num_partitions, workspace)
        )
        surprisal_maps, overflow_cities = _packed(surprisals, workspace)

        # Disable broadcast: Spark would size it from the files, but the maps are many times larger in memory.
        joined = lookup_join(
            purchases.withColumn("_seller", _merchant_key()),
            surprisal_maps,
            ["_seller"],
            may_broadcast=False,
        )
        lookups = {
            name: col("_habits")[xxhash64(observation)]
            for name, observation in facets.items()
        }
        if not overflow_cities.isEmpty():
            joined = joined.withColumns(
                {f"_{name}": surprisal for name, surprisal in lookups.items()}
            )
            joined = lookup_join(
                joined.withColumn("_outlet", facets["city"]),
                overflow_cities,
                ["_seller", "_outlet"],
            )
            lookups = {name: col(f"_{name}") for name in FACETS} | {
                "city": coalesce("_city", "_at_outlet")
            }
        joined = joined.withColumns(
            {f"{name}_surprise": coalesce(lookups[name], lit(0.0)) for name in FACETS}
        )

        facet_scores = [col(f"{name}_surprise") for name in FACETS]
        score = _round_to_hundredths(sum(facet_scores)).alias("score")
        reason = _main_reason(facet_scores).alias("main_reason")
        scored = joined.select(*purchases.columns, *facet_scores, score, reason)
        return _with_review_rank(
            materialize(scored, "unusual-purchases", compression="zstd")
        )


def _facet_values() -> dict[str, Column]:
    """Return a column expression for each facet of a purchase, plus its amount ``band``."""
    amount = col("purchase_amount")
    installments = col("installments")
    # 0 = single payment, 1 = short plan, 2 = long plan, 3 = invalid value.
    payment_type = (
        when(installments.between(0, 1), 0)
        .when(installments.between(2, 5), 1)
        .when(installments.between(6, MAX_INSTALLMENTS), 2)
        .otherwise(3)
    )
    return {
        "amount": when(amount > 0, rint(log(amount) * AMOUNT_STEPS)),
        "installments": payment_type,
        "hour": hour(parse_purchase_time()),
        "city": col("city_id"),
        "band": amount_bucket(resolution=2),
    }


def _facet_observations(facet_values: dict[str, Column]) -> dict[str, Column]:
    """Build a struct per facet with its index, its ``value`` and the ``context`` it is conditioned on."""
    contexts = {"installments": facet_values["band"]}
    return {
        name: struct(
            lit(index).alias("facet"),
            contexts.get(name, lit(0)).cast("long").alias("context"),
            facet_values[name].cast("long").alias("value"),
        )
        for index, name in enumerate(FACETS)
    }


def _build_merchant_baselines(
    purchases: DataFrame,
    merchants: DataFrame,
    num_partitions: int,
    workspace: Workspace,
) -> DataFrame:
    """Count each observation (``seen``) per merchant and attach the merchant's peer group key (``peers``).

    Map-side aggregation barely reduces a small merchant's rows and would shuffle one row per facet
    per purchase, so its purchases are repartitioned first, as one narrow row each.
    """
    facet_values = _facet_values()
    observation = explode(
        array(*_facet_observations({name: col(name) for name in facet_values}).values())
    ).alias("seen")

    def count_observations(df: DataFrame) -> DataFrame:
        return df.select("_seller", observation).groupBy("_seller", "seen").count()

    features = purchases.select(
        _merchant_key().alias("_seller"),
        *[value.alias(name) for name, value in facet_values.items()],
    )
    hot_keys = workspace.keep(
        features.groupBy("_seller")
        .count()
        .filter(col("count") > HOT_MERCHANT_PURCHASES),
        "busy-sellers",
    )
    flagged = lookup_join(features, hot_keys, ["_seller"])
    cold_counts = count_observations(
        flagged.filter(isnull("count")).repartition(num_partitions, "_seller")
    )
    hot_counts = count_observations(flagged.filter(isnotnull("count"))).repartition(
        num_partitions, "_seller"
    )
    subsectors = merchant_attributes(merchants, "subsector_id").select(
        _merchant_key().alias("_seller"), "subsector_id"
    )
    counts = cold_counts.union(hot_counts).join(subsectors, "_seller", "left")
    return counts.select(
        "_seller", xxhash64("subsector_id").alias("peers"), "seen", "count"
    )


def _distance_surprisals(
    baselines: DataFrame, num_partitions: int, workspace: Workspace
) -> DataFrame:
    amount_bin = col("seen.value")
    count = col("count")
    baselines = baselines.filter(amount_bin.isNotNull())
    quartiles = percentile(amount_bin, [0.25, 0.5, 0.75], count)
    spread = (quartiles[2] - quartiles[0]) / STANDARD_NORMAL_IQR
    stats = struct(quartiles[1].alias("centre"), spread.alias("spread"))
    peer_stats = workspace.keep(
        baselines.groupBy("peers").agg(stats.alias("usual")), "usual-amounts"
    )
    baselines = baselines.repartition(num_partitions, "_seller")
    merchant_stats = baselines.groupBy("_seller", "peers").agg(
        stats.alias("own"), F.sum(count).alias("sales")
    )
    joined_stats = lookup_join(merchant_stats, peer_stats, ["peers"])
    num_others = col("sales") - 1

    def shrink_to_peers(stat: str) -> Column:
        return (num_others * col("own")[stat] + PEER_WEIGHT * col("usual")[stat]) / (
            num_others + PEER_WEIGHT
        )

    z_score = F.abs(amount_bin - shrink_to_peers("centre")) / greatest(
        shrink_to_peers("spread"), lit(MIN_SPREAD)
    )
    distance = col("distance")
    # Approximates the two-tailed probability under Student's t-distribution.
    prior_probability = F.pow(
        1 + distance * distance / TAIL_DEGREES_OF_FREEDOM, -TAIL_DEGREES_OF_FREEDOM / 2
    ) / (1 + distance)
    tail_count = (
        F.sum(count).over(Window.partitionBy("_seller").orderBy(distance.desc())) - 1
    )
    trimmed_tail_count = greatest(tail_count - OUTLIER_FRACTION * num_others, lit(0.0))
    probability = (trimmed_tail_count + PEER_WEIGHT * prior_probability) / (
        num_others + PEER_WEIGHT
    )
    return _compute_surprisals(
        baselines.join(joined_stats, "_seller").withColumn("distance", z_score),
        probability,
        apart=lit(False),
    )


def _smooth_counts(baselines: DataFrame, *group_keys: str) -> DataFrame:
    """Sum observation counts per group, smoothing each hour's count over its adjacent hours."""
    shift, is_hour = col("shift"), _is_facet("hour")
    exploded = baselines.withColumn(
        "shift", explode(when(is_hour, lit([-1, 0, 1])).otherwise(lit([0])))
    )
    shifted = col("seen").withField(
        "value", pmod(col("seen.value") + shift, HOURS_PER_DAY)
    )
    observation = when(is_hour, shifted).otherwise(col("seen"))
    weight = (
        when(~is_hour, 1.0)
        .when(shift == 0, 1 - 2 * ADJACENT_HOUR_WEIGHT)
        .otherwise(ADJACENT_HOUR_WEIGHT)
    )
    return exploded.groupBy(*group_keys, observation.alias("seen")).agg(
        F.sum(col("count") * weight).alias("count")
    )


def _rarity_surprisals(
    baselines: DataFrame, num_partitions: int, workspace: Workspace
) -> DataFrame:
    count = col("count")

    def leave_one_out(total: Column) -> Column:
        return greatest(total - 1, lit(0.0))

    def count_others(group_key: str, *, up_to: Column | None = None) -> Column:
        """Count the group's other purchases in the same context; with ``up_to``, only those at least as rare."""
        window = Window.partitionBy(group_key, "seen.facet", "seen.context")
        return leave_one_out(
            F.sum(count).over(window if up_to is None else window.orderBy(up_to))
        )

    def peer_probability(match_count: Column) -> Column:
        return (match_count + NOVELTY_WEIGHT) / (count_others("peers") + NOVELTY_WEIGHT)

    def merchant_probability(match_count: Column, prior_column: str) -> Column:
        return (match_count + PEER_WEIGHT * col(prior_column)) / (
            count_others("_seller") + PEER_WEIGHT
        )

    peer_shares = _smooth_counts(baselines, "peers").select(
        "peers",
        "seen",
        peer_probability(leave_one_out(count)).alias("peers_same"),
        peer_probability(count_others("peers", up_to=count)).alias("peers_as_rare"),
    )
    baselines = _smooth_counts(
        baselines.repartition(num_partitions, "_seller"), "_seller", "peers"
    )
    # Materialize the peer shares so they are known to be small, which avoids shuffling the merchant rows.
    joined = lookup_join(
        baselines, workspace.keep(peer_shares, "peer-shares"), ["peers", "seen"]
    )
    cardinality = F.count("*").over(
        Window.partitionBy("_seller", "seen.facet", "seen.context")
    )
    return _compute_surprisals(
        joined.withColumn(
            "same", merchant_probability(leave_one_out(count), "peers_same")
        ),
        merchant_probability(
            count_others("_seller", up_to=col("same")), "peers_as_rare"
        ),
        apart=_is_facet("city") & (cardinality > PACKED_CITIES),
    )


def _compute_surprisals(
    df: DataFrame, probability: Column, *, apart: Column
) -> DataFrame:
    return df.select(
        "_seller",
        "seen",
        _round_to_hundredths(log2(1 / probability)).alias("surprise"),
        apart.alias("apart"),
    )


def _packed(surprisals: DataFrame, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return one surprisal map per merchant, for lookup in a single join, and a table of overflow cities."""
    overflow_key = when(col("apart"), col("seen")).alias("_outlet")
    surprisal_map = map_from_entries(collect_list(struct(xxhash64("seen"), "surprise")))
    packed = workspace.keep(
        surprisals.groupBy("_seller", overflow_key).agg(surprisal_map.alias("_habits")),
        "surprises",
    )
    city_surprisal = map_values("_habits")[0].alias("_at_outlet")
    overflow_cities = packed.filter(isnotnull("_outlet")).select(
        "_seller", "_outlet", city_surprisal
    )
    return packed.filter(isnull("_outlet")).drop("_outlet"), workspace.keep(
        overflow_cities, "outlets"
    )


def _main_reason(facet_scores: list[Column]) -> Column:
    amount = col("purchase_amount")
    max_score = greatest(*facet_scores)
    amount_error = (
        when(amount.isNull(), "missing_amount")
        .when(amount == 0, "zero_amount")
        .when(amount < 0, "negative_amount")
    )
    return coalesce(
        amount_error,
        *[when(score == max_score, name) for name, score in zip(FACETS, facet_scores)],
    )


def _with_review_rank(scored: DataFrame) -> DataFrame:
    """Add ``review_rank`` from a score histogram to avoid a global sort; rounded scores take a few thousand values."""
    higher_scores = Window.orderBy(desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(higher_scores), lit(0)) + 1
    ranks = materialize(
        scored.groupBy("score").count().select("score", rank.alias("review_rank")),
        "ranks",
    )
    return lookup_join(scored, ranks, ["score"]).select(*scored.columns, "review_rank")


def _is_facet(name: str) -> Column:
    return col("seen.facet") == FACETS.index(name)


def _merchant_key() -> Column:
    """Hash the merchant id into a compact join key. A null id also gets a non-null key."""
    return xxhash64("merchant_id")


def _round_to_hundredths(bits: Column) -> Column:
    return rint(bits * 100) / 100
