"""Predefined reports, each running one operator with default parameters on the tables in a corpus directory.

Large outputs are reduced to checksums, which can be used to compare runs.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillsight.llm.decontamination import find_contamination
from tillsight.llm.html_extraction import extract_main_text
from tillsight.llm.jaccard_join import near_duplicate_groups
from tillsight.llm.language_model import score_documents
from tillsight.llm.packing import split_into_pieces, assign_to_sequences
from tillsight.llm.ragged import unpack_list_array
from tillsight.llm.secret_scan import BASE_DETECTION_RULES, scan_secrets
from tillsight.llm.tables import (
    read_corpus_table,
    documents,
    in_fold,
    label_is_held_out,
    read_training_labels,
)
from tillsight.llm.token_files import read_tokens, write_tokens
from tillsight.llm.tokenizing import ID_TYPE
from tillsight.llm.toxicity import fit_toxicity, score_toxicity
from tillsight.plans.folders import resolve_output_path


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, with a digest of the matched items."""
    contamination_df = find_contamination(
        documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces_df = split_into_pieces(documents(spark, data_dir))
    return assign_to_sequences(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts and a digest for the base rules, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.name for rule in BASE_DETECTION_RULES]
    return scan_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's position, length and checksum."""
    path = resolve_output_path(spark, output_dir, "token_files")
    write_tokens(documents(spark, data_dir), path)
    checksum = arrow_udf(_checksums, "long")("token_ids")
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, identified by the group's smallest id."""
    return near_duplicate_groups(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from model training."""
    docs = documents(spark, data_dir)
    scores_df = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scores_df.select(
        "doc_id", label_is_held_out().alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained with one of ten folds held out."""
    return score_documents(
        documents(spark, data_dir), held_out=in_fold(0, 10)
    ).documents


def _checksums(lists: pa.Array) -> pa.Array:
    token_ids, offsets = unpack_list_array(lists)
    return pa.array(
        [
            zlib.crc32(token_ids[start:end].astype(ID_TYPE))
            for start, end in pairwise(offsets)
        ],
        pa.int64(),
    )
