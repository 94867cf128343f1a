"""End-to-end pipeline tests on a corpus seeded with known cases. The toxic text and the credential are synthetic."""

import random
import struct
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_words,
)

RNG = random.Random(0)
PASSAGE, ITEM = (" ".join(random_words(RNG, n_words)) for n_words in (60, 30))


def prose(n_words):
    return " ".join(random_words(RNG, n_words))


CLEAN = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (10, prose(30_000)),
    (11, f"{prose(2000)} {ITEM}"),
]
CLEAN += [(n, f"{prose(80)} {PASSAGE}") for n in range(20, 80)]
TOXIC = [(n, f"{prose(50)} nincompoop {prose(20)}") for n in range(100, 130)]
DUPLICATES = [CLEAN[-1], (200, CLEAN[-1][1]), (201, f"Preface {CLEAN[-2][1]}")]
CONTAMINATED = [(300, f"{prose(100)} {ITEM.upper()}!")]
SECRET = (400, "Log in with password=madeup123 today")
REDACTED = (400, "Log in with [REDACTED] today")


def write_corpus(data_dir, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_columns = dict.fromkeys(
        ["lang", *CONFLICTING_COLUMNS], pa.array(["extra"] * len(rows), pa.string())
    )
    labelled_ids = [doc_id for doc_id, _ in rows if doc_id in range(125)]
    tables = {
        "documents": {"doc_id": ids, "text": texts, **extra_columns},
        "labels": {
            "doc_id": pa.array(labelled_ids, pa.int64()),
            "toxic": pa.array([n // 100 for n in labelled_ids], pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input columns and rows, keyed by stage name."""
    captured_inputs = {}

    def wrap_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            captured_inputs[name] = (
                docs.columns,
                docs.select("doc_id", "text").collect(),
            )
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return captured_inputs


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, stage_inputs):
    data_dir = write_corpus(
        tmp_path, [*CLEAN, *TOXIC, *DUPLICATES, *CONTAMINATED, SECRET]
    )
    pieces = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
        .orderBy("piece")
        .collect()
    )

    assert all(
        columns == stage_inputs["toxicity"][0] for columns, _ in stage_inputs.values()
    )
    assert_same_rows(
        stage_inputs["near_duplicates"][1], [*CLEAN, *DUPLICATES, *CONTAMINATED, SECRET]
    )
    assert_same_rows(
        stage_inputs["decontamination"][1], [*CLEAN, *CONTAMINATED, SECRET]
    )
    assert_same_rows(stage_inputs["secret_scan"][1], [*CLEAN, SECRET])
    assert_same_rows(stage_inputs["packing"][1], [*CLEAN, REDACTED])

    token_ids_by_doc = defaultdict(list)
    for piece in pieces:
        token_ids_by_doc[piece.doc_id] += struct.unpack(f"<{piece.length}I", piece.ids)
        assert piece.offset + piece.length <= 1024
    assert token_ids_by_doc == {
        doc_id: [*reference_token_ids(text), 2] for doc_id, text in [*CLEAN, REDACTED]
    }


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
