"""Test incrementally updated token counts against a full re-encoding of the edited text."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    reference_token_ids,
    random_words,
    tokenizer_path,
)
from tillsight.llm import token_counts
from tillsight.llm.segment_tree import SegmentTree
from tillsight.llm.token_counts import apply_edits, attach_edits, index_tokens
from tillsight.llm.tokenizing import encoder_for

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        " the",
        "re",
        "'",
        "ll",
        "s",
        ",",
        ".",
        "1",
        "\xe9",
        "\xa0",
        "\U0001f6d2",
        "<|endoftext|>",
    ]
)
EDIT_SCHEMA = "doc_id long, start long, end long, replacement string"


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.lists(TEXT_FRAGMENTS, max_size=60).map("".join))
def test_counts_stay_exact_across_successive_edits(data, text):
    encoder = encoder_for(Path(tokenizer_path()).read_text(encoding="utf-8"))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(token_counts, "LEAF_SEGMENTS", 1)
        trees = token_counts._index(encoder, pa.array([text])).field("tree")
        for _ in range(3):
            offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
            edits = [
                {
                    "start": start,
                    "end": end,
                    "replacement": "".join(
                        data.draw(st.lists(TEXT_FRAGMENTS, max_size=8))
                    ),
                }
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            result = token_counts._apply_edits_to_batch(
                encoder, pa.array([text]), trees, pa.array([edits])
            )
            for edit in reversed(edits):
                text = text[: edit["start"]] + edit["replacement"] + text[edit["end"] :]
            trees, row = result.field("tree"), result[0].as_py()
            assert (row["text"], row["n_tokens"], row["tree"]["chars"][1]) == (
                text,
                len(reference_token_ids(text)),
                len(text),
            )
            assert SegmentTree(**row["tree"]) == SegmentTree.over(
                *(
                    node_sums[len(node_sums) // 2 :]
                    for node_sums in row["tree"].values()
                )
            )


def test_persisted_index_handles_edge_case_rows_and_edits(spark, tmp_path):
    long_text = " ".join(random_words(random.Random(0), 60_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(20, "abcdef")] * 2,
        (21, "abcdef"),
        (22, long_text),
        (23, "lost tree"),
    ]
    edits = [
        (0, 5, 9, "from nothing"),
        (4, -3, 99, None),
        (20, 1, 4, "X"),
        (20, 2, 5, "Y"),
        (20, 1, 4, "X"),
        (21, None, 2, "Z"),
    ]
    edits += [
        (21, 4, 2, " "),
        (22, 10, 20, ""),
        (22, 200_000, 200_000, " new words"),
        (23, 0, 4, "new"),
        (None, 0, 1, ""),
        (99, 0, 1, ""),
    ]
    edited_texts = {0: "from nothing", 4: "", 20: "aXYf", 21: "abcd ef", 23: "new tree"}
    edited_texts[22] = (
        long_text[:10] + long_text[20:200_000] + " new words" + long_text[200_000:]
    )

    index_tokens(create_docs_df(spark, rows, clashing=True)).write.parquet(
        path := str(tmp_path / "index")
    )
    indexed_df = spark.read.parquet(path)
    assert_same_rows(
        indexed_df.select("doc_id", "n_tokens"),
        [(doc_id, len(reference_token_ids(text))) for doc_id, text in rows],
    )

    indexed_df = indexed_df.withColumn(
        "tree", when(~col("doc_id").eqNullSafe(23), col("tree"))
    )
    edited_rows = (
        apply_edits(attach_edits(indexed_df, spark.createDataFrame(edits, EDIT_SCHEMA)))
        .drop("tree")
        .collect()
    )
    expected_texts = [
        (doc_id, edited_texts.get(doc_id, text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_tokens, row.key) for row in edited_rows],
        [
            (doc_id, text, len(reference_token_ids(text)), "extra")
            for doc_id, text in expected_texts
        ],
    )
    reencoded_chars = {row.doc_id: row.reencoded_chars for row in edited_rows}
    assert 0 < reencoded_chars[22] < 1000 and reencoded_chars[5] == 0


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_edits(
            attach_edits(
                index_tokens(create_docs_df(spark, [])),
                spark.createDataFrame([], EDIT_SCHEMA),
            )
        ).collect()
        == []
    )
