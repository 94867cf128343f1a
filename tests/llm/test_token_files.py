"""Test that token files round-trip exactly, and verify their Parquet layout with PyArrow."""

import random
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    reference_token_ids,
    random_words,
    read_parquet_rows,
)
from tillsight.llm import queries
from tillsight.llm.token_files import (
    TokenLayout,
    read_shards,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tillsight.settings import settings

RNG = random.Random(0)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (-5, "twice"),
    (-5, "twice"),
    (-5, "another text"),
]
ROWS += [
    (RNG.randrange(100, 2**40), " ".join(random_words(RNG, size)))
    for size in [*range(300), 30_000]
]


def expected_rows(rows):
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        token_ids = [*reference_token_ids(text), 0]
        yield doc_id, start, len(token_ids), token_ids
        start += len(token_ids)


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def dataset(spark, tmp_path_factory, request):
    path = tmp_path_factory.mktemp("tokens") / request.param
    layout = TokenLayout(request.param, row_group_bytes=16_384, page_bytes=2048)
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        write_tokens(
            create_docs_df(spark, ROWS, clashing=True), str(path), layout=layout
        )
    return path


def test_edge_case_rows_round_trip_exactly(spark, dataset):
    assert_same_rows(read_tokens(spark, str(dataset)), expected_rows(ROWS))


def test_files_have_expected_order_encoding_row_groups_and_page_indexes(dataset):
    files = [pq.ParquetFile(file) for file in sorted(dataset.glob("tokens/*.parquet"))]
    assert len(files) == 3
    stored_token_ids = [
        token_ids
        for file in files
        for token_ids in file.read()["token_ids"].to_pylist()
    ]
    assert stored_token_ids == [row[3] for row in expected_rows(ROWS)]

    row_groups = [
        file.metadata.row_group(index)
        for file in files
        for index in range(file.num_row_groups)
    ]
    assert len(row_groups) > 2 * len(files)
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )
    assert any(
        "RLE_DICTIONARY" in group.column(4).encodings for group in row_groups
    ) == (dataset.name == "dictionary")
    assert dataset.name == "dictionary" or all(
        "DELTA_BINARY_PACKED" in group.column(4).encodings for group in row_groups
    )


@pytest.mark.parametrize(
    "start, end", [(0, 1), (1000, 150_000), (7, 7), (200_000, 10**9), (10**9, 10**10)]
)
def test_read_token_range_returns_requested_slice(spark, dataset, start, end):
    all_token_ids = [token_id for row in expected_rows(ROWS) for token_id in row[3]]
    actual = sorted(
        read_token_range(spark, str(dataset), start, end)
        .select("start", "token_ids")
        .collect()
    )
    assert [
        token_id for _, token_ids in actual for token_id in token_ids
    ] == all_token_ids[start:end]


def test_metadata_read_uses_predicate_pushdown_and_column_pruning(
    spark, dataset, capsys
):
    read_tokens(spark, str(dataset)).filter("doc_id = 4").select("start").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,4)" in plan and "token_ids" not in plan


def test_empty_input_writes_empty_dataset_that_is_not_overwritten(spark, tmp_path):
    write_tokens(create_docs_df(spark, []), str(tmp_path))
    assert (
        read_tokens(spark, str(tmp_path)).collect()
        == read_shards(spark, str(tmp_path)).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(create_docs_df(spark, ROWS[:1]), str(tmp_path))


def test_token_file_contents_query_matches_reference_on_sample_corpus(
    spark, small_data
):
    expected = [
        (doc_id, start, count, zlib.crc32(struct.pack(f"<{count}I", *token_ids)))
        for doc_id, start, count, token_ids in expected_rows(
            read_parquet_rows(small_data, "documents", "doc_id", "text")
        )
    ]
    assert_same_rows(queries.token_file_contents(spark, small_data), expected)
