"""Exact deduplication using content-defined chunking.

Text is split where a rolling hash falls below a threshold, as in Gear chunking (Xia et al., 2016). Chunks
are deduplicated by byte comparison, which is the only step that shuffles text, and its rows are of bounded
size. Each document is then represented by its recipe: the ordered list of its chunk IDs. Documents are
equal if and only if their recipes are, regardless of hash collisions.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    length,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.arrays import split_batches, concat_ranges
from tillbook.llm.documents import (
    document_key,
    explode_repeats,
    read_corpus,
    select_documents,
    sanitise_text,
)
from tillbook.llm.words import WHITE_SPACE, mix
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize, short_lived

CHUNK_BYTES = 2048

_GEAR_TABLE = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_CHUNK_SCHEMA = "key struct<doc_id:long,text_hash:long>, length int, text_sha256 string, position long, chunk binary"


def chunk_by_content(data: bytes, target_size: int = CHUNK_BYTES) -> list[bytes]:
    """Split `data` into content-defined chunks of 0.25 to 4 times `target_size`. The last may be smaller."""
    min_size = max(target_size // 4, 1)
    max_size = 4 * target_size
    if len(data) <= min_size:
        return [data]
    rolling_hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8, 16):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    boundaries = [0]
    for candidate in [
        *np.flatnonzero(rolling_hashes < 2**32 // target_size).tolist(),
        len(data),
    ]:
        boundaries.extend(range(boundaries[-1] + max_size, candidate, max_size))
        if candidate - boundaries[-1] >= min_size or candidate == len(data):
            boundaries.append(candidate)
    return [data[start:end] for start, end in zip(boundaries, boundaries[1:])]


def _chunk_documents(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Remove whitespace from each text and return one row per chunk. Empty text yields one empty chunk."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts = [
                text.translate(None, WHITE_SPACE) for text in batch["text"].to_pylist()
            ]
            digests = pa.array([hashlib.sha256(text).hexdigest() for text in texts])
            chunks = pa.array(
                [chunk_by_content(text, chunk_bytes) for text in texts],
                pa.list_(pa.binary()),
            )
            doc_metadata = batch.drop_columns("text").append_column(
                "text_sha256", digests
            )
            positions = pa.array(concat_ranges(0, chunks.value_lengths().to_numpy()))
            chunk_metadata = doc_metadata.take(
                chunks.value_parent_indices()
            ).append_column("position", positions)
            yield chunk_metadata.append_column("chunk", chunks.flatten())

    text = sanitise_text()
    texts = docs.select(
        document_key().alias("key"),
        length(text).alias("length"),
        text.cast("binary").alias("text"),
    )
    return texts.mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def build_chunk_recipes(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, fingerprint_bits: int = 64
) -> DataFrame:
    """Return the `recipe`, `length` in code points, `text_sha256` and number of `rows` per document `key`.

    A chunk's ID is its fingerprint, after checking for collisions with the other distinct chunks in `docs`.
    On a collision, the ID also includes the chunk's bytes.
    """
    fingerprint = shiftrightunsigned(xxhash64("chunk"), 64 - fingerprint_bits).alias(
        "fingerprint"
    )
    chunks = _chunk_documents(docs, chunk_bytes)
    with short_lived(docs.sparkSession) as materialize_temp:
        chunk_counts = (
            chunks.select("chunk")
            .distinct()
            .groupBy(fingerprint)
            .agg(count("*").alias("contents"))
        )
        collisions = materialize_temp(chunk_counts.filter(col("contents") > 1))
        chunk_id = struct(
            "fingerprint", when(col("contents") > 1, col("chunk")).alias("chunk")
        )
        sorted_chunks = sort_array(
            collect_set(struct("position", chunk_id.alias("identifier")))
        )
        recipes = (
            lookup(chunks.select("*", fingerprint), collisions, ["fingerprint"])
            .groupBy("key", "length", "text_sha256")
            .agg(
                sorted_chunks["identifier"].alias("recipe"),
                count_if(col("position") == 0).alias("rows"),
            )
        )
        return materialize(recipes)


def _with_canonical_keys(recipes: DataFrame) -> DataFrame:
    """Add the canonical document key (`winner`) and `group_size` of each document's duplicate group."""
    sort_key = struct(-col("length"), col("key.doc_id").isNull(), "key")
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key)["key"].alias("winner"), F.sum("rows").alias("group_size")
    )
    return lookup(recipes, groups, ["recipe"])


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, fingerprint_bits: int = 64
) -> DataFrame:
    """Group documents whose text is identical after removing ASCII whitespace.

    Each group's canonical row is the one with the most code points, with ties broken by smallest ID, nulls
    last. Returns one row per input row: `doc_id`, `keep_id` (the canonical row's ID), `group_size`, `kept`
    and `text_sha256` of the text without whitespace. Null text is treated as empty, so null, empty and blank
    texts form one group. Repeated rows each count towards `group_size`, but at most one is kept. Other
    columns are dropped, and empty input returns an empty result.
    """
    with_canonical = _with_canonical_keys(
        build_chunk_recipes(docs, chunk_bytes, fingerprint_bits)
    )
    return explode_repeats(with_canonical).select(
        "key.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        ((col("key") == col("winner")) & (col("repeat") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` marks as kept, preserving all columns."""
    with_canonical = _with_canonical_keys(build_chunk_recipes(docs))
    return select_documents(docs, with_canonical.filter(col("key") == col("winner")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, data_dir))
