"""The words of many texts at once, and 64-bit hashes of words and word sequences, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

_ASCII_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN\p{So}]"
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def pair_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hashes of ordered pairs of hashes."""
    return mix(first * _GOLDEN_RATIO + second)


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` items from each position on, for as long as that many are left."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = pair_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


class Words:
    """The words of a column of texts, numbered through all of them.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` has the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8])
        inside = np.frombuffer(
            self.data.translate(bytes(b not in separators for b in range(256))), bool
        )
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.bounds)

    @classmethod
    def bare(cls, texts: pa.Array) -> "Words":
        """The words of `texts` in lower case, with punctuation taken for white space."""
        return cls(
            pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "),
            _ASCII_PUNCTUATION,
        )

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """How many words precede each word in its text."""
        return concat_ranges(0, self.counts)

    def fits(self, width: int) -> np.ndarray:
        """Whether the `width` words from each word on lie in one text."""
        return np.arange(len(self.starts)) + width <= np.repeat(
            self.bounds[1:], self.counts
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A hash of each whole word. Different seeds give independent hashes."""
        lengths = self.ends - self.starts
        hashes = self.octet_hashes(self.starts, lengths, seed)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        offset = 8 * concat_ranges(1, further)
        np.add.at(
            hashes,
            word,
            self.octet_hashes(self.starts[word] + offset, lengths[word] - offset, seed),
        )
        return hashes

    def octet_hashes(
        self, starts: np.ndarray, lengths: np.ndarray, seed: int
    ) -> np.ndarray:
        """A hash of the length and the first eight bytes of each given stretch of `data`."""
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        salt = mix(np.array([seed + 1], np.uint64)) | 1
        return mix(
            (octets[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * salt
        )
