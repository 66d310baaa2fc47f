"""Byte-level BPE tokenisation from a token rank file, backed by SentencePiece.

SentencePiece merges the adjacent pair with the highest score, while byte-level BPE merges the one with the lowest
rank. A model can therefore be built directly from the ranks without training: each token becomes a piece with one
character per byte, scored by its negative rank, and normalisation is disabled.
"""

import base64
import os
import struct
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2
from sentencepiece import SentencePieceProcessor

from tillbook.llm.arrays import split_batches, pack, unpack
from tillbook.llm.documents import select_id_and_text, read_corpus

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern for the rank files. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. tiktoken doesn't recognise them, so it splits them as symbols.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_PATTERN = "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _NEWER_CHARACTERS) + "]"

# Map bytes to the characters starting at U+0100, none of which SentencePiece treats specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

_MAX_CACHED_PRE_TOKENS = 300_000
_MAX_CACHED_LENGTH = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a local file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model whose piece ids are the `ranks`, which must cover all 256 single bytes.

    Field numbers and constants come from the public `sentencepiece_model.proto`.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("the vocabulary lacks a token for some byte")
    normal, unknown, control, bpe = 1, 2, 3, 2

    def encode_piece(text: str, rank: int, piece_type: int) -> bytes:
        return _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, text.encode())
            + _encode_protobuf_field(2, -float(rank))
            + _encode_protobuf_field(3, piece_type),
        )

    tokens = {rank: token for token, rank in ranks.items() if token}
    vocab_size = max(tokens) + 1
    pieces = (
        (
            encode_piece(_to_piece(tokens[rank]), rank, normal)
            if rank in tokens
            else encode_piece(f"<{rank}>", rank, control)
        )
        for rank in range(vocab_size)
    )
    # Disable the dummy prefix, whitespace collapsing and whitespace escaping.
    normaliser = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return b"".join(
        [
            *pieces,
            encode_piece("<unk>", vocab_size, unknown),
            _encode_protobuf_field(2, _encode_protobuf_field(3, bpe)),
            _encode_protobuf_field(3, normaliser),
        ]
    )


class _Codec(dict):
    """A loaded SentencePiece model that also acts as a bounded cache from pre-tokens to packed token ids."""

    def __init__(self, model: bytes, pattern: str):
        super().__init__()
        self.processor = SentencePieceProcessor(model_proto=model)
        self.pattern = regex.compile(pattern)
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        tokens = [
            None if text.isascii() else text.translate(_CHAR_TO_BYTE).encode("latin-1")
            for text in pieces
        ]
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.tokens = pa.array(tokens, pa.large_binary())

    def __missing__(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        # A pre-token that is in the vocabulary is encoded as that token, even if no merge sequence produces it.
        ids = (
            [self.ranks[data]]
            if data in self.ranks
            else self.processor.encode(_to_piece(data))
        )
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(data) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed_ids
        return packed_ids

    def _pre_tokens(self, text: str, masked: str) -> list[str]:
        if masked == text:
            return self.pattern.findall(text)
        return [
            text[match.start() : match.end()] for match in self.pattern.finditer(masked)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        masked = pc.replace_substring_regex(
            texts, _NEWER_PATTERN, "\N{REPLACEMENT CHARACTER}"
        )
        pre_tokenised = map(self._pre_tokens, texts.to_pylist(), masked.to_pylist())
        return pa.array(
            [
                b"".join(map(self.__getitem__, pre_tokens))
                for pre_tokens in pre_tokenised
            ],
            pa.binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, row_offsets = unpack(packed_ids, "<u4")
        tokens = self.tokens.take(np.minimum(ids, len(self.tokens) - 1))
        if tokens.null_count:
            raise ValueError("an id has no token in the vocabulary")
        data, token_offsets = unpack(tokens, np.uint8)
        return pack(data, token_offsets[row_offsets])


class ByteLevelBpe:
    """Encodes and decodes DataFrames of text using token `ranks` and a split `pattern` with no capture groups.

    `token_ids` is a binary column of little-endian unsigned 32-bit integers, the format training loaders read. There
    are no special tokens. Every method returns one row per input row, regardless of its id, and drops other
    columns. Nulls are treated as empty and yield no tokens. The model scales with the vocabulary and is broadcast.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.model = serialise_model(ranks)
        self.pattern = pattern

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "ByteLevelBpe":
        """Load the rank file at `path`, which defaults to `RANK_FILE` in $TOKENIZER_DIR."""
        return cls(
            read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)),
            pattern,
        )

    def _apply(
        self,
        df: DataFrame,
        codec_fn: Callable[[_Codec, pa.Array], list],
        *output_cols: str,
    ) -> DataFrame:
        broadcast_model = df.sparkSession.sparkContext.broadcast(self.model)
        pattern = self.pattern
        input_col = df.columns[1]

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = _Codec(broadcast_model.value, pattern)
            for batch in split_batches(batches, input_col):
                yield pa.record_batch(
                    [batch["doc_id"], *codec_fn(codec, batch[input_col])],
                    ["doc_id", *output_cols],
                )

        return df.mapInArrow(
            process_batches,
            ", ".join(["doc_id long", *(f"{name} binary" for name in output_cols)]),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with the `token_ids` of its full text."""
        return self._apply(
            select_id_and_text(docs),
            lambda codec, texts: [codec.encode(texts)],
            "token_ids",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return each `doc_id` with the `decoded` bytes of its `token_ids`. Out-of-vocabulary ids raise an error."""
        ids_df = encoded.select(col("doc_id").cast("long"), "token_ids")
        return self._apply(ids_df, lambda codec, ids: [codec.decode(ids)], "decoded")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning each `doc_id` with its `token_ids` and `decoded` bytes."""

        def encode_and_decode(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)]

        return self._apply(
            select_id_and_text(docs), encode_and_decode, "token_ids", "decoded"
        )


def token_digests(round_trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row's token count and SHA-256 digests of its token ids and decoded bytes, plus any `extra_cols`."""
    return round_trips.select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return token_digests(ByteLevelBpe.load().round_trip(read_corpus(spark, data_dir)))
