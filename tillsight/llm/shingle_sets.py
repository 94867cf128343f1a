"""Represent documents as sets of word shingles, ordered rarest first."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.ngram_counts import CorpusCounts, NgramOccurrences
from tillsight.llm.ragged import (
    binary_array,
    distinct_per_run,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from tillsight.llm.tasks import select_id_and_text, shuffle_file_cleanup
from tillsight.llm.words import WHITESPACE_TRANSLATION, GOLDEN_RATIO_64, Words, mix64
from tillsight.sources.scratch import Workspace

# Frequencies are only used to sort shingles and drop singletons, so an occasional overestimate is harmless.
FREQUENCY_KEY_BYTES = 4

# A shingle's sort key is the log2 of its frequency, followed by this many bits of its hash.
HASH_BITS = 57


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents are linked if their sets of ``width``-word shingles are at least ``percent`` similar."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")


def build_shingle_sets(
    docs: DataFrame, similarity: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size``, 128-bit set ``digest`` and sorted ``shared`` shingles.

    Shingles unique to a row count only towards its size. If they make the similarity threshold unreachable,
    the row is not ``linkable`` and ``shared`` is empty. This is the case for most rows in most corpora.
    """
    counts = CorpusCounts(
        select_id_and_text(docs),
        partial(_extract_shingles, similarity.width),
        [FREQUENCY_KEY_BYTES],
        workspace,
    )
    schema = (
        "doc_id long, size long, linkable boolean, digest binary, shared array<long>"
    )
    with shuffle_file_cleanup(docs.sparkSession):
        return workspace.keep(
            counts.map(partial(_summarize_shingle_sets, similarity.percent), schema),
            "shingle-sets",
        )


def _extract_shingles(width: int, docs: pa.Table) -> NgramOccurrences:
    words = Words.split(docs["text"], WHITESPACE_TRANSLATION)
    # Zero-pad each text so that one with fewer than ``width`` words still yields a single shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[position : position + len(window_hashes)]
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(
        lengths_to_offsets(words.counts + width - 1)[:-1], shingle_counts
    )
    hashes, offsets = distinct_per_run(
        mix64(window_hashes[starts]), lengths_to_offsets(shingle_counts)
    )
    return NgramOccurrences([hashes], np.ones(len(hashes), bool), offsets)


def _summarize_shingle_sets(
    percent: int, docs: pa.Table, shingles: NgramOccurrences, counts: list[np.ndarray]
) -> pa.Table:
    (hashes,), (frequency,), offsets = shingles.hashes, counts, shingles.offsets
    sizes = np.diff(offsets)
    n_shared = run_sums(frequency > 1, offsets)
    linkable = (
        (sizes > 0)
        & (100 * n_shared >= percent * sizes)
        & docs["doc_id"].is_valid().to_numpy()
    )

    shared_mask = np.repeat(linkable, sizes) & (frequency > 1)
    log_frequency = np.frexp(frequency[shared_mask])[1].astype(np.int64)
    sort_keys = log_frequency << HASH_BITS | (
        hashes[shared_mask] >> 64 - HASH_BITS
    ).view(np.int64)
    digests = np.stack(
        [run_sums(hashes, offsets), run_sums(mix64(hashes), offsets)], axis=1
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "linkable": linkable,
            "digest": binary_array(digests.ravel(), 2 * np.arange(len(offsets))),
            "shared": list_array(
                *distinct_per_run(sort_keys, lengths_to_offsets(n_shared * linkable))
            ),
        }
    )
