"""Main content extraction from web pages, using per-host voting on content paths.

Single-page heuristics are unreliable: a long comment thread can outscore a short article. Pages on
the same host share templates, so each page votes for the generalised path of its highest-scoring
container. A second pass then extracts each page's text from the paths selected for its host.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from tillsight.llm.page_outline import parse_outline
from tillsight.llm.tasks import make_text_udf
from tillsight.operators.relational.lookup import lookup_join
from tillsight.sources.scratch import materialize, working_table

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]+)"
)


@dataclass(frozen=True)
class VoteThresholds:
    """Minimum vote count and share for selecting a path. ``min_share`` also bounds the number of paths per host."""

    min_votes: int = 2
    min_share: float = 0.2

    def __post_init__(self) -> None:
        if not 0 < self.min_share <= 1:
            raise ValueError("min_share must be above 0 and at most 1")


def select_content_paths(
    pages: DataFrame, thresholds: VoteThresholds = VoteThresholds()
) -> DataFrame:
    """Return the ``paths`` that meet the thresholds for each ``host``, by descending votes and then alphabetically.

    Hosts with no qualifying path are omitted. Pages without a host or without text do not vote.
    Votes are pre-aggregated before the shuffle.
    """
    best_path = make_text_udf(pages.sparkSession, _find_best_paths, "string")("html")
    page_votes = pages.select(_extract_host().alias("host"), best_path.alias("path"))
    with working_table(
        page_votes.groupBy("host", "path").agg(count("*").alias("votes")), "votes"
    ) as vote_counts:
        votes = vote_counts.dropna()
        with_totals = lookup_join(
            votes, votes.groupBy("host").agg(F.sum("votes").alias("turnout")), ["host"]
        )
        is_selected = (col("votes") >= thresholds.min_votes) & (
            col("votes") / col("turnout") >= thresholds.min_share
        )
        ranking = sort_array(
            collect_list(struct((-col("votes")).alias("place"), "path"))
        )
        return materialize(
            with_totals.filter(is_selected)
            .groupBy("host")
            .agg(ranking["path"].alias("paths")),
            "winning-paths",
        )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``paths`` is the output of `select_content_paths`, computed from ``pages`` by default. Menus, headers,
    footers, sidebars, notices, ads, forms, scripts, styles and comments are removed. Character references
    are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.

    A page with no host, or with none of its host's paths, falls back to its own highest-scoring container.
    Null, empty or boilerplate-only HTML produces an empty string. Duplicate rows each vote and are
    each returned.
    """
    paths = select_content_paths(pages) if paths is None else paths
    with_paths = lookup_join(
        pages.select("page_id", "url", "html", _extract_host().alias("host")),
        paths,
        ["host"],
    )
    text = make_text_udf(pages.sparkSession, _extract_main_texts, "string")(
        "html", "paths"
    )
    return with_paths.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))


def _find_best_paths(pages: pa.Array) -> pa.Array:
    best_containers = (parse_outline(html).best() for html in pages.to_pylist())
    return pa.array(
        [container and container.path for container in best_containers], pa.string()
    )


def _extract_main_texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    texts = [
        parse_outline(html).text(host_paths or [])
        for html, host_paths in zip(pages.to_pylist(), paths.to_pylist())
    ]
    return pa.array(texts, pa.string())
