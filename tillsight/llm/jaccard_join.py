"""Exact Jaccard similarity self-join of documents, and near-duplicate grouping based on it.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document becomes a set of distinct hashed
shingles. A document shorter than one shingle uses its whole token sequence as its only shingle.

1. Shingles are sorted by ascending frequency, and identical sets are deduplicated to one *representative*.
2. Two similar sets must share a shingle in their *prefixes*, roughly the first fifth. Each set is assigned
   to the smallest set id that it shares a prefix shingle with. These neighbourhoods are partitioned into
   *blocks* of bounded size, and each block is self-joined using a `PrefixTree`.
3. A set that shares a prefix shingle with another block probes that block's tree.

When grouping, step 3 skips sets that step 2 has already connected. The cost of a million near duplicates
of one text is then linear in their number, and the connected components are unchanged.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tillsight.functions.columns import unique_column_name, integer_divide
from tillsight.llm.prefix_tree import PrefixTree
from tillsight.llm.ragged import unpack_list_array, lengths_to_offsets, run_sums
from tillsight.llm.shingle_sets import SimilaritySettings, build_shingle_sets
from tillsight.operators.relational.components import connected_components
from tillsight.operators.relational.lookup import lookup_join
from tillsight.sources.scratch import Workspace, materialize

# One in this many sets also probes an earlier block of its neighbourhood, to connect the blocks of a large group.
PROBE_SIZE_DIVISOR = 8

EDGES_SCHEMA = "node long, neighbour long, jaccard double"


@dataclass(frozen=True)
class BlockSize:
    """Approximate size limits for each prefix tree and each batch of probes. Does not affect results."""

    sets: int = 1000
    shingles: int = 500_000


class SimilarPairs(NamedTuple):
    # ``left_id``, a larger ``right_id`` and their ``jaccard`` similarity, for each pair of similar representatives.
    pairs: DataFrame
    # Each row's ``doc_id``, ``n_shingles`` and ``representative_id``: the smallest id with the same non-empty set.
    membership: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A row whose text is null or has no tokens matches nothing and forms its own component. So does a row
    with a null id, whose component is null. Rows with duplicate ids are all returned and share a component.
    """
    with Workspace(docs.sparkSession) as workspace:
        tables = _JoinTables(docs, similarity, block_size, workspace)
        duplicate_edges = tables.membership().select(
            col("doc_id").alias("node"), col("representative_id").alias("neighbour")
        )
        components = connected_components(
            duplicate_edges.union(
                tables.links_within_blocks(spanning=True).drop("jaccard")
            )
        )

        cross_block_edges = tables.links_between_blocks(components)
        if not cross_block_edges.isEmpty():
            components = connected_components(
                cross_block_edges.drop("jaccard").union(
                    components.select("node", "component")
                )
            )

        labelled = lookup_join(
            tables.documents,
            components.select(col("node").alias("doc_id"), "component"),
            ["doc_id"],
        )
        component_id = coalesce("component", "doc_id").alias("component_id")
        return materialize(
            labelled.select("doc_id", col("size").alias("n_shingles"), component_id),
            "near-duplicates",
        )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_size: BlockSize = BlockSize(),
) -> SimilarPairs:
    """Return all similar pairs of distinct sets. The output can be quadratic; grouping does not need every pair."""
    with Workspace(docs.sparkSession) as workspace:
        tables = _JoinTables(docs, similarity, block_size, workspace)
        edges = tables.links_within_blocks(spanning=False).union(
            tables.links_between_blocks(None)
        )
        id_columns = least("node", "neighbour").alias("left_id"), greatest(
            "node", "neighbour"
        ).alias("right_id")
        pairs = (
            edges.filter(col("node") != col("neighbour"))
            .select(*id_columns, "jaccard")
            .distinct()
        )
        return SimilarPairs(
            materialize(pairs, "similar-pairs"),
            materialize(tables.membership(), "representatives"),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Ties on id are broken by the text that sorts first. All rows with a null id are kept.
    """
    components = near_duplicate_groups(docs, similarity)
    canonical_ids = components.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    row_number_col = unique_column_name("_turn", docs)
    ranked = docs.join(canonical_ids, "doc_id", "left_semi").withColumn(
        row_number_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return docs.filter(isnull("doc_id")).unionByName(
        ranked.filter(col(row_number_col) == 1).drop(row_number_col)
    )


class _JoinTables:
    """Materialized intermediate tables shared by the within-block and cross-block joins."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilaritySettings,
        block_size: BlockSize,
        workspace: Workspace,
    ) -> None:
        self._percent = similarity.percent
        self._block_size = block_size
        self._work = workspace
        self.documents = build_shingle_sets(docs, similarity, workspace)
        by_digest = self.documents.filter("linkable").groupBy("digest", "size")
        self._sets = workspace.keep(
            by_digest.agg(
                F.min("doc_id").alias("set_id"), first("shared").alias("shared")
            ),
            "sets",
        )
        self._prefixes = workspace.keep(
            _build_prefix_postings(self._sets, similarity.percent), "prefixes"
        )

        set_hubs = self._prefixes.groupBy("set_id").agg(
            F.min("hub").alias("hub"), F.max("size").alias("size")
        )
        set_blocks = self._in_parts(set_hubs, "hub").select(
            "set_id", struct("hub", "part").alias("block")
        )
        self._homes = workspace.keep(set_blocks, "homes")

    def membership(self) -> DataFrame:
        with_set_ids = lookup_join(
            self.documents, self._sets.select("digest", "set_id"), ["digest"]
        )
        representative = when(col("linkable"), col("set_id")).otherwise(col("doc_id"))
        return with_set_ids.select(
            "doc_id",
            col("size").alias("n_shingles"),
            representative.alias("representative_id"),
        )

    def links_within_blocks(self, *, spanning: bool) -> DataFrame:
        assignments = self._homes.select("set_id", "block", lit(True).alias("stored"))
        if spanning:
            is_sampled = (col("block.part") > 0) & (
                pmod(F.hash("set_id"), PROBE_SIZE_DIVISOR) == 0
            )
            earlier_block = col("block").withField("part", shiftright("block.part", 3))
            assignments = assignments.union(
                self._homes.filter(is_sampled).select(
                    "set_id", earlier_block, lit(False)
                )
            )
        return self._search(
            assignments.withColumn("probes", lit(True)), ["block"], spanning
        )

    def links_between_blocks(self, components: DataFrame | None) -> DataFrame:
        """Return the cross-block edges. Given ``components``, return only enough to merge those that are connected."""
        if components is None:
            ranked = self._homes.withColumn("rank", col("block"))
        else:
            ranks = components.select(
                col("node").alias("set_id"), struct("size", "component").alias("rank")
            )
            singleton_rank = struct(
                lit(1).cast("long").alias("size"), col("set_id").alias("component")
            )
            ranked = lookup_join(self._homes, ranks, ["set_id"]).withColumn(
                "rank", coalesce("rank", singleton_rank)
            )
        postings = self._work.keep(
            _cross_block_postings(self._prefixes.drop("hub").join(ranked, "set_id")),
            "unsettled",
        )
        if postings.isEmpty():
            return postings.sparkSession.createDataFrame([], EDGES_SCHEMA).limit(0)

        probe_side = self._work.keep(
            self._in_parts(_assign_probes(postings), "block"), "visitors"
        )
        build_side = self._homes.join(
            probe_side.select("block", "part").distinct(), "block"
        )
        assignments = [
            df.select(
                "set_id",
                "block",
                "part",
                lit(is_indexed).alias("stored"),
                lit(not is_indexed).alias("probes"),
            )
            for df, is_indexed in ((build_side, True), (probe_side, False))
        ]
        return self._work.keep(
            self._search(
                assignments[0].union(assignments[1]),
                ["block", "part"],
                components is not None,
            ),
            "links",
        )

    def _in_parts(self, sets: DataFrame, group_col: str) -> DataFrame:
        """Hash-partition each group's sets into enough numbered parts to meet the target block size."""
        load_factor = greatest(
            count("*") / self._block_size.sets,
            F.sum("size") / self._block_size.shingles,
        )
        with_part_counts = lookup_join(
            sets,
            sets.groupBy(group_col).agg(ceil(load_factor).alias("parts")),
            [group_col],
        )
        return with_part_counts.withColumn(
            "part", pmod(xxhash64("set_id", group_col), col("parts"))
        ).drop("parts")

    def _search(
        self, seats: DataFrame, group_cols: list[str], spanning: bool
    ) -> DataFrame:
        search = partial(_probe_block, self._percent, spanning)
        with_shingles = seats.join(self._sets.drop("digest"), "set_id")
        return with_shingles.groupBy(*group_cols).applyInArrow(
            lambda block: search(block), EDGES_SCHEMA
        )


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return a posting for each prefix shingle of a set that could yield a match, with the shingle's ``hub``.

    If this is the first shingle that two sets share, only shingles from this position on can overlap.
    That gives ``largest_partner``, the maximum size of a set that could still meet the similarity threshold.
    """
    min_overlap = integer_divide(col("size") * percent + 99, lit(100))
    prefix = F.slice(
        "shared", 1, greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")
    )
    exploded = sets.withColumn("listed", size("shared")).select(
        "*", posexplode(prefix).alias("place", "shingle")
    )
    max_overlap = (col("listed") - col("place")).cast("long")
    max_candidate_size = integer_divide(
        max_overlap * (100 + percent), lit(percent)
    ) - col("size")
    postings = exploded.select(
        "shingle", "set_id", "size", max_candidate_size.alias("largest_partner")
    )

    # The smaller set of a similar pair always has a size bound of at least its own size.
    hub = F.min(when(col("size") <= col("largest_partner"), col("set_id")))
    shingle_stats = postings.groupBy("shingle").agg(
        hub.alias("hub"), count("*").alias("sets"), *_size_bound_aggregates()
    )
    candidates = lookup_join(
        postings,
        shingle_stats.filter((col("sets") > 1) & isnotnull("hub")),
        ["shingle"],
    )
    return candidates.filter(_passes_size_filter()).select(*postings.columns, "hub")


def _size_bound_aggregates() -> list[Column]:
    return [
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("most_allowed"),
    ]


def _passes_size_filter() -> Column:
    return (col("size") <= col("most_allowed")) & (
        col("smallest") <= col("largest_partner")
    )


def _cross_block_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of shingles that span multiple blocks and multiple ranks, with their ``top_rank``."""
    is_unresolved = (F.min("rank") != F.max("rank")) & (
        F.min("block") != F.max("block")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.max("rank").alias("top_rank"), is_unresolved.alias("is_open")
    )
    return (
        lookup_join(postings, shingle_stats.filter("is_open"), ["shingle"])
        .filter("is_open")
        .drop("is_open")
    )


def _assign_probes(postings: DataFrame) -> DataFrame:
    """Assign sets to the other blocks they must probe. Lower ranks probe higher ones, so the largest component never probes."""
    target_blocks = postings.groupBy("shingle", "block").agg(
        F.max("rank").alias("host_rank"), *_size_bound_aggregates()
    )
    probes = postings.filter(col("rank") < col("top_rank")).withColumnRenamed(
        "block", "home"
    )
    should_probe = (
        (col("home") != col("block"))
        & (col("rank") < col("host_rank"))
        & _passes_size_filter()
    )
    return (
        probes.join(target_blocks, "shingle")
        .filter(should_probe)
        .groupBy("set_id", "block")
        .agg(F.max("size").alias("size"))
    )


def _probe_block(percent: int, spanning: bool, seats: pa.Table) -> pa.Table:
    """Build and probe a prefix tree for one block. If ``spanning``, return only edges that merge components.

    ``seats`` holds the sets assigned to the block, flagged as build side (``stored``), probe side (``probes``) or both.
    """
    shingles, offsets = unpack_list_array(seats["shared"])
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    shared_mask = is_shared[shingle_ids]
    sets = np.split(
        (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]],
        lengths_to_offsets(run_sums(shared_mask, offsets))[1:-1],
    )

    ids = seats["set_id"].to_numpy()
    sizes = seats["size"].to_numpy()
    build_rows, probe_rows = (
        np.flatnonzero(seats[flag_col].to_numpy()) for flag_col in ("stored", "probes")
    )
    tree = PrefixTree(
        [sets[row] for row in build_rows], sizes[build_rows], int(is_shared.sum())
    )

    components, edges = np.arange(len(ids)), []
    for build_index, probe_indices, overlaps in tree.matches(
        [sets[row] for row in probe_rows], sizes[probe_rows], percent
    ):
        row, matched_rows = build_rows[build_index], probe_rows[probe_indices]
        selected = np.flatnonzero(components[matched_rows] != components[row])
        if spanning and len(selected):
            merged_components, first_indices = np.unique(
                components[matched_rows[selected]], return_index=True
            )
            components[np.isin(components, merged_components)] = components[row]
            selected = selected[first_indices]
        for matched_row, overlap in zip(matched_rows[selected], overlaps[selected]):
            edges.append(
                (
                    ids[row],
                    ids[matched_row],
                    overlap / (sizes[row] + sizes[matched_row] - overlap),
                )
            )
    columns = np.array(
        edges, [("node", np.int64), ("neighbour", np.int64), ("jaccard", np.float64)]
    )
    return pa.table({name: columns[name].copy() for name in columns.dtype.names})
