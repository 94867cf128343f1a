"""An exact self-join of strings at Levenshtein distance 1.

Each string is expanded into wildcard patterns by replacing one character with a wildcard or inserting
one. Two strings share a pattern if and only if they are one edit apart, so joining on the pattern
produces only true matches, and the number of strings per join key is bounded by the alphabet size.

A string has two patterns per character, and nearly all of them have no match. To prune them, strings
are first split into a few chunks, and patterns are generated for a chunk only if another string has
the same prefix and suffix around it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnotnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from tillsight.operators.relational.lookup import lookup_join
from tillsight.sources.scratch import materialize

# Target number of chunks per string. More are used if a chunk would exceed ``CHUNK_SIZE``.
CHUNKS_PER_TEXT = 3
CHUNK_SIZE = 64


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return the unique ``text_a``, ``text_b`` pairs that are one insertion, deletion or substitution apart.

    ``texts`` must have a ``text`` column with no nulls or duplicates.
    """
    # Carry hashes instead of full strings through the explode, then verify the strings at the end.
    hashed_texts = texts.select(xxhash64("text").alias("id"), "text")
    patterns = _hash_wildcard_patterns(_filter_candidate_chunks(_chunks(hashed_texts)))
    candidates = (
        patterns.toDF("pattern", "id_a")
        # Force a sort-merge join: Spark underestimates the exploded patterns and might broadcast them.
        .join(patterns.toDF("pattern", "id_b").hint("merge"), "pattern")
        .filter(col("id_a") < col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )
    return (
        candidates.join(hashed_texts.toDF("id_a", "text_a"), "id_a")
        .join(hashed_texts.toDF("id_b", "text_b"), "id_b")
        .filter(levenshtein("text_a", "text_b", 1) == 1)
        .select("text_a", "text_b")
    )


def _chunks(texts: DataFrame) -> DataFrame:
    """Split strings into one row per ``chunk``, with a hash of its prefix and suffix in ``surroundings``.

    Chunk boundaries are based on the pattern length. A chunk that will get an ``inserted`` wildcard
    therefore holds one character fewer, and aligns with the chunk of a string one character longer.
    """
    text, inserted, start, width = map(col, ("text", "inserted", "start", "width"))
    pattern_length = length(text) + inserted
    prefix = left(text, start)
    suffix = substr(text, start + width - inserted + 1)
    return (
        texts.withColumn("inserted", explode(lit([0, 1])))
        .filter(pattern_length > 0)
        .withColumn(
            "width",
            least(ceil(pattern_length / CHUNKS_PER_TEXT).cast("int"), lit(CHUNK_SIZE)),
        )
        .withColumn("start", explode(sequence(lit(0), pattern_length - 1, width)))
        .select(
            "id",
            "inserted",
            substr(text, start + 1, width - inserted).alias("chunk"),
            xxhash64(pattern_length, start, prefix, suffix).alias("surroundings"),
        )
    )


def _filter_candidate_chunks(chunks: DataFrame) -> DataFrame:
    shared_keys = materialize(
        chunks.groupBy("surroundings").count().filter(col("count") > 1), "surroundings"
    )
    return lookup_join(chunks, shared_keys, ["surroundings"]).filter(isnotnull("count"))


def _hash_wildcard_patterns(chunks: DataFrame) -> DataFrame:
    """Return the ``pattern`` hash for each wildcard position, with the ``id`` of the source string."""
    chunk, inserted, position = map(col, ("chunk", "inserted", "at"))
    prefix = left(chunk, position)
    suffix = substr(chunk, position - inserted + 2)
    exploded = chunks.withColumn(
        "at", explode(sequence(lit(0), length(chunk) + inserted - 1))
    )
    return exploded.select(
        xxhash64("surroundings", position, prefix, suffix).alias("pattern"), "id"
    )
