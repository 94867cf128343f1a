"""Train a toxicity classifier on labelled documents and score a corpus with it.

A few abusive words make a long document toxic, but averaging over all its words would dilute them.
Only subwords that discriminate between the labels are therefore embedded and averaged. Spark counts
and selects them. The model is then fitted on the subword bags of a bounded sample and broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, log, when, xxhash64

from tillsight.llm.ragged import (
    change_mask,
    list_array,
    unpack_list_array,
    offsets_to_run_ids,
    sort_runs,
)
from tillsight.llm.subword_model import SubwordModel, Vocabulary, subwords, train
from tillsight.llm.tasks import (
    select_id_and_text,
    distribute_package,
    make_text_udf,
    iter_text_slices,
)
from tillsight.llm.words import PUNCTUATION_TRANSLATION
from tillsight.sources.scratch import working_table

THRESHOLD = 0.3

COUNTING_SLICE_BYTES = 2 * 2**20

# An example adds one vote to a subword per distinct word containing it, up to this cap.
# A stem with several suffixes in one text therefore outweighs a single word repeated many times.
VOTES_PER_EXAMPLE = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits, model size limits and training hyperparameters."""

    # The sample is the first max_examples labelled documents, ordered by id hash.
    # Fitting uses the longest prefix with at most max_bag_entries in-vocabulary subwords in total.
    max_examples: int = 40_000
    max_bag_entries: int = 5_000_000
    max_vocabulary: int = 50_000
    # A subword is embedded if the G statistic of its votes against the label is at least min_evidence
    # and it is at least min_ratio times as frequent in one class as in the other.
    min_evidence: float = 24.0
    min_ratio: float = 10.0
    dimensions: int = 16
    epochs: int = 150
    learning_rate: float = 0.1
    weight_decay: float = 0.01
    dropout: float = 0.3


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Labels that are null, have no id or match no document are ignored. Duplicate texts become one example,
    which is toxic if any copy is labelled toxic. The empty text is always added as a non-toxic example,
    so a model trained without toxic documents rejects nothing.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    with working_table(
        _sample_training_examples(docs, labels, config.max_examples), "examples"
    ) as examples:
        vocabulary = Vocabulary(_select_informative_subwords(examples, config))
        bag = make_text_udf(
            spark, lambda texts: list_array(*vocabulary.bags(texts)), "array<int>"
        )("text")
        bags = examples.select("lot", "toxic", bag.alias("bag"))
        # This unpartitioned window covers only the bounded sample, not the corpus.
        running_total = F.sum(F.size("bag")).over(Window.orderBy("lot"))
        sample = (
            bags.withColumn("entries", running_total)
            .filter(col("entries") <= config.max_bag_entries)
            .toArrow()
        )

    subword_ids, offsets = unpack_list_array(sample["bag"])
    return train(
        vocabulary,
        subword_ids.astype(np.intp),
        np.append(offsets, offsets[-1]),
        np.append(sample["toxic"].to_numpy(), 0),
        dimensions=config.dimensions,
        epochs=config.epochs,
        learning_rate=config.learning_rate,
        weight_decay=config.weight_decay,
        dropout=config.dropout,
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold, else 0).

    The score depends only on the text. Null, empty and wordless texts all get the baseline score.
    """
    scored = docs.select(
        "doc_id", _toxicity_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(_toxicity_score(docs.sparkSession, model) < threshold)


def _toxicity_score(spark: SparkSession, model: SubwordModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark,
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
        "double",
    )("text")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample examples as ``text``, ``toxic`` and ``lot`` (the id hash). Only ids are shuffled to select them."""
    doc_texts = select_id_and_text(docs)
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int")
    )
    labelled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(doc_texts, "doc_id", "left_semi")
    )
    sampled_labels = (
        labelled.withColumn("lot", xxhash64("doc_id")).orderBy("lot").limit(size)
    )
    sampled_docs = doc_texts.join(broadcast(sampled_labels), "doc_id")
    return sampled_docs.groupBy("text").agg(
        F.max("toxic").alias("toxic"), F.min("lot").alias("lot")
    )


def _select_informative_subwords(
    examples: DataFrame, config: TrainingConfig
) -> np.ndarray:
    max_votes = {
        label: VOTES_PER_EXAMPLE * count
        for label, count in examples.groupBy("toxic").count().collect()
    }
    if len(max_votes) < 2:
        return np.empty(0, np.uint64)
    counts = (
        examples.select("text", "toxic")
        .mapInArrow(_count_subwords, "subword long, toxic long, votes long")
        .groupBy("subword")
        .agg(
            F.sum("votes").alias("all"),
            F.sum(col("votes") * col("toxic")).alias("toxic"),
        )
    )
    total = sum(max_votes.values())
    votes = {1: col("toxic"), 0: col("all") - col("toxic")}
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed * total / (margin * max_votes[label]))
        ).otherwise(0.0)
        for label in (0, 1)
        for observed, margin in (
            (votes[label], col("all")),
            (max_votes[label] - votes[label], total - col("all")),
        )
    )
    rates = [votes[label] / max_votes[label] for label in (0, 1)]
    meets_min_ratio = greatest(*rates) >= config.min_ratio * least(*rates)
    informative = counts.filter((g_statistic >= config.min_evidence) & meets_min_ratio)
    top_subwords = (
        informative.orderBy(g_statistic.desc(), "subword")
        .limit(config.max_vocabulary)
        .select("subword")
    )
    return np.sort(top_subwords.toArrow()["subword"].to_numpy().view(np.uint64))


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial vote counts per subword and label."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            for text_slice in iter_text_slices(texts, COUNTING_SLICE_BYTES):
                for values, offsets in subwords(_distinct_words(texts[text_slice])):
                    ordered = sort_runs(values.view(np.int64), offsets)
                    within_cap = change_mask(ordered, VOTES_PER_EXAMPLE) | change_mask(
                        offsets_to_run_ids(offsets), VOTES_PER_EXAMPLE
                    )
                    subword, votes = np.unique(ordered[within_cap], return_counts=True)
                    yield pa.record_batch(
                        {
                            "subword": subword,
                            "toxic": np.full(len(votes), label),
                            "votes": votes,
                        }
                    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [
            b" ".join(set(text.translate(PUNCTUATION_TRANSLATION).split()))
            for text in encoded
        ],
        pa.binary(),
    )
