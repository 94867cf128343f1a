"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the previous stage's output and the directory containing the corpus tables.
Its result is materialized as Parquet and read back, so no stage is recomputed.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.decontamination import drop_contaminated
from tillsight.llm.jaccard_join import drop_near_duplicates
from tillsight.llm.packing import pack_documents
from tillsight.llm.secret_scan import redact_secrets
from tillsight.llm.tables import read_corpus_table, documents, read_training_labels
from tillsight.llm.toxicity import drop_toxic, fit_toxicity
from tillsight.plans.folders import resolve_output_path
from tillsight.sources.scratch import Workspace, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, sequence id and offset in the sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order, write the final table to ``output_dir`` and return it."""
    docs = documents(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in cleaning_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir), name)
        return write_table(
            last_stage(spark, docs, sf_dir),
            resolve_output_path(spark, output_dir),
            last_name,
        )
