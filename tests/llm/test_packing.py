"""Test run-based sequence packing against a per-piece reference, and that packed documents round-trip."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    reference_token_ids,
    random_words,
    read_parquet_rows,
)
from tests.observing import SMALL_PARTITIONS_CONF, largest_task_share
from tillsight import settings as session
from tillsight.llm import queries
from tillsight.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_to_sequences,
)
from tillsight.llm.packing_plan import plan_packing


def reference_sequence_lengths(lengths, capacity):
    """Pack pieces one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if candidates := [
            length
            for length in large_lengths
            if sequence_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            sequence_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            n_tokens for n_tokens in sequence_lengths if n_tokens + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from ``(sequence_id, offset, length)`` triples, asserting they are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, struct.pack(
                f"<{end - start}I", *ids[start:end]
            )


@settings(max_examples=400, deadline=None, database=None)
@given(st.data(), st.integers(1, 40))
def test_plan_matches_per_piece_reference(data, capacity):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 25)))
    runs = plan_packing(counts, capacity)
    run_positions = [(run, position) for run in runs for position in range(run.pieces)]
    placements = [
        (
            run.first_sequence + position // run.per_sequence,
            run.first_offset + position % run.per_sequence * run.length,
            run.length,
        )
        for run, position in run_positions
    ]
    assert get_sequence_lengths(placements) == reference_sequence_lengths(
        list(Counter(counts).elements()), capacity
    )
    ranks = [
        (length, rank) for length, count in counts.items() for rank in range(count)
    ]
    assert sorted(
        (run.length, run.first_rank + position) for run, position in run_positions
    ) == sorted(ranks)


def test_plan_for_trillion_pieces_has_few_runs_and_high_utilization():
    rng = random.Random(0)
    counts = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    runs = plan_packing(counts, 1024)
    n_sequences = max(
        run.first_sequence + run.pieces // run.per_sequence for run in runs
    )
    assert len(runs) < 10_000
    assert (
        sum(length * count for length, count in counts.items())
        > 0.98 * 1024 * n_sequences
    )


def test_edge_cases_round_trip_through_packing(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (21, " a" * 15),
        (22, " a" * 16),
    ]
    rows.append((23, " ".join(random_words(random.Random(0), 20_000))))
    packed = pack_documents(create_docs_df(spark, rows, clashing=True), capacity=16)
    pieces = packed.collect()
    assert_same_rows([row[:5] for row in pieces], expected_pieces(rows, 16))
    assert (
        max(
            get_sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in pieces
            )
        )
        == 16
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_empty_table(spark):
    assert pack_documents(create_docs_df(spark, [])).collect() == []


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        assign_to_sequences(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        )


def test_skewed_lengths_are_distributed_across_tasks(spark, without_broadcasts):
    length = when(col("id") % 2 == 0, 1024).otherwise(col("id") % 1000 + 1)
    pieces = spark.range(40_000).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), length.alias("length")
    )
    with session.settings(spark, SMALL_PARTITIONS_CONF):
        assert largest_task_share(assign_to_sequences(pieces)) < 0.2


def test_query_matches_reference_on_sample_corpus(spark, small_data):
    expected = list(
        expected_pieces(
            read_parquet_rows(small_data, "documents", "doc_id", "text"), 1024
        )
    )
    result = queries.packed_pieces(spark, small_data)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    pieces = result.collect()
    assert_same_rows(
        [row[:5] for row in pieces],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in pieces
    )
    assert sequence_lengths == reference_sequence_lengths(
        [row.length for row in pieces], 1024
    )
