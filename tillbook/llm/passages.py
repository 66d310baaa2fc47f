"""Remove passages that occur more than once in a corpus, detected with difference-cover anchors.

A difference cover modulo a period contains a pair of residues for every difference. So any two identical
windows reach a cover position at a common offset smaller than the period, and the shorter windows that
start there (the anchors) are also identical (Burkhardt and Karkkainen, 2003).

Only anchors are hashed and counted across the whole corpus. Each repeated anchor is then extended in both
directions to the full windows containing it, which are counted in turn. All occurrences of an anchor are
extended at once rather than pairwise, so one passage in a million documents costs the same as a million
distinct passages.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from tillbook.llm.documents import read_corpus
from tillbook.llm.shards import SHARD_BYTES, ShardedCorpus, occurrences
from tillbook.llm.words import Words, sequence_hashes

WINDOW_WORDS = 35

# Perfect difference sets by period: minimal covers in which each nonzero difference occurs exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def _window_coverage_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions covered by windows of length `width` starting where `start_mask` is set."""
    prefix_sums = np.cumsum(
        np.concatenate((np.zeros(width, bool), start_mask)), dtype=np.int32
    )
    return prefix_sums[width:] > prefix_sums[:-width]


def _remove_marked_words(
    words: Words, removal_mask: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Remove the words flagged in `removal_mask` and return the output columns."""
    span_continues = removal_mask & np.roll(removal_mask, -1) & words.fits(2)
    first_words = np.flatnonzero(removal_mask & ~np.roll(span_continues, 1))
    last_words = np.flatnonzero(removal_mask & ~span_continues)
    buffer = bytearray(words.data)
    for start, end in zip(
        words.starts[first_words].tolist(), words.ends[last_words].tolist()
    ):
        buffer[start:end] = b" " * (end - start)
    data = bytes(buffer)
    offsets = np.append(words.starts, len(buffer))[words.bounds].tolist()
    positions = words.positions()
    spans = pa.StructArray.from_arrays(
        [positions[first_words], positions[last_words] + 1], ["start", "end"]
    )
    return {
        "text": pa.array(
            [
                b" ".join(data[start:end].split())
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.utf8(),
        ),
        "n_words": words.counts,
        "n_removed": np.diff(
            np.searchsorted(np.flatnonzero(removal_mask), words.bounds)
        ),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.bounds).astype(np.int32), spans
        ),
    }


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-shard processing steps for windows of `window` words, with anchors from the cover for `period`."""

    window: int
    period: int

    def _anchors(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        anchor_starts = np.flatnonzero(
            in_cover[words.positions() % self.period] & words.fits(width)
        )
        return anchor_starts, sequence_hashes(hashes, width)[anchor_starts]

    def _extensions(
        self, words: Words, anchor_totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.hashes()
        anchor_starts, anchors = self._anchors(words, hashes)
        is_repeated = np.zeros(len(hashes), bool)
        is_repeated[anchor_starts] = occurrences(anchors, anchor_totals) > 1
        starts = np.flatnonzero(
            _window_coverage_mask(is_repeated[::-1], self.period)[::-1]
            & words.fits(self.window)
        )
        return starts, sequence_hashes(hashes, self.window)[starts]

    def anchor(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint the anchors. A 32-bit checksum suffices, as a collision only costs an extra extension."""
        words = Words(shard["text"])
        _, anchors = self._anchors(words, words.hashes())
        return anchors, anchors.astype(np.uint32)

    def extend(
        self, shard: pa.Table, anchor_totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint the windows that contain a repeated anchor, using two independent hashes."""
        words = Words(shard["text"])
        starts, windows = self._extensions(words, anchor_totals)
        return windows, sequence_hashes(words.hashes(seed=1), self.window)[starts]

    def remove(
        self, shard: pa.Table, anchor_totals: np.ndarray, window_totals: np.ndarray
    ) -> pa.Table:
        """Return the shard's documents with all words in repeated windows removed."""
        words = Words(shard["text"])
        starts, windows = self._extensions(words, anchor_totals)
        is_repeated = np.zeros(len(words.starts), bool)
        is_repeated[starts] = occurrences(windows, window_totals) > 1
        doc_ids = shard.flatten()["key.doc_id"]
        return pa.table(
            {
                "doc_id": doc_ids,
                **_remove_marked_words(
                    words, _window_coverage_mask(is_repeated, self.window)
                ),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in `docs`.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the
    original input, and all occurrences are removed, including repeats within a document. Windows are compared
    by fingerprint: see `ShardedCorpus.count`.

    Returns one row per input row: `doc_id`, the remaining words joined by single spaces as `text`, the input's
    `n_words`, `n_removed`, and the `removed` spans as zero-based, end-exclusive word offsets.
    Null text is treated as empty, and no words are removed from texts shorter than the window. Matching ignores
    ids, so duplicate rows count as repeats. Other columns are dropped, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    # A longer period gives fewer anchors, but they are shorter and more likely to repeat by chance.
    period = max(
        period for period in DIFFERENCE_COVERS if period <= math.ceil(window * 2 / 3)
    )
    processor = _ShardProcessor(window, period)
    shards = ShardedCorpus(docs, shard_bytes)
    anchor_totals = shards.count(processor.anchor)
    window_totals = shards.count(processor.extend, anchor_totals)
    return shards.apply(processor.remove, _RESULT_SCHEMA, anchor_totals, window_totals)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and remaining-text digest."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
