"""Per-task logic of the Jaccard join: generate, filter and verify candidate pairs in a bounded tile of sets.

Uses the PPJoin+ filters (Xiao et al., 2008). Each set is represented by its `size` and its `tokens`, rarest first.
Tokens unique to one set are omitted: they would sort first, and only count towards the size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges, unpack

LINK_SCHEMA = "node binary, other binary, shared long, united long"

_SUFFIX_PIVOTS = np.arange(7)


class _Tile:
    """Token sets with an inverted index of their prefixes. Positions are offsets into the flattened token array."""

    def __init__(self, sets: pa.Table, threshold: Fraction):
        self.threshold = threshold
        self.sizes = sets["size"].to_numpy()
        self.tokens, offsets = unpack(sets["tokens"], np.int64)
        self.starts, self.ends = offsets[:-1], offsets[1:]
        # A match shares at least threshold * size tokens, so that many must remain from the first shared token on.
        self.prefix_ends = (
            self.ends + 1 + -self.sizes * threshold.numerator // threshold.denominator
        )
        self.owners = np.repeat(np.arange(len(sets)), np.diff(offsets))
        self.ranks = np.unique(self.tokens, return_inverse=True)[1]
        self.by_set = self.owners * len(self.tokens) + self.ranks
        prefix_positions = concat_ranges(self.starts, self.prefix_ends - self.starts)
        self.postings = prefix_positions[
            np.argsort(self.ranks[prefix_positions], kind="stable")
        ]
        self.by_token = (
            self.ranks[self.postings] * len(sets) + self.owners[self.postings]
        )
        self.marks = np.zeros(len(self.tokens), bool)

    def first_meetings(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """For each earlier set whose prefix overlaps the probe's, locate the rarest shared token in both sets."""
        probe_pos = np.arange(self.starts[probe], self.prefix_ends[probe])
        posting_keys = self.ranks[probe_pos] * len(self.sizes)
        starts, ends = np.searchsorted(
            self.by_token, [posting_keys, posting_keys + probe]
        )
        candidate_pos = self.postings[concat_ranges(starts, ends - starts)]
        first_matches = np.unique(self.owners[candidate_pos], return_index=True)[1]
        return (
            np.repeat(probe_pos, ends - starts)[first_matches],
            candidate_pos[first_matches],
        )

    def needed(self, probe: int, candidate_pos: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each candidate needs to reach the Jaccard threshold."""
        num, denom = self.threshold.as_integer_ratio()
        return -(
            -num
            * (self.sizes[probe] + self.sizes[self.owners[candidate_pos]])
            // (num + denom)
        )

    def length_bound(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by the size of the smaller set."""
        return np.minimum(self.sizes[probe], self.sizes[self.owners[candidate_pos]])

    def position_bound(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by the number of tokens remaining from the first shared token on."""
        return np.minimum(
            self.ends[probe] - probe_pos,
            self.ends[self.owners[candidate_pos]] - candidate_pos,
        )

    def suffix_bound(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the same pivots and summing the shorter segment lengths."""
        candidates = self.owners[candidate_pos]
        start = self.prefix_ends[probe] - 1
        end = self.ends[probe]
        pivots = start + (end - start) * _SUFFIX_PIVOTS // len(_SUFFIX_PIVOTS)
        candidate_pivots = np.searchsorted(
            self.by_set, candidates[:, None] * len(self.tokens) + self.ranks[pivots]
        )
        probe_splits = np.column_stack(
            (probe_pos, np.tile(np.append(pivots, end), (len(probe_pos), 1)))
        )
        candidate_splits = np.column_stack(
            (candidate_pos, candidate_pivots, self.ends[candidates])
        )
        return np.minimum(np.diff(probe_splits), np.diff(candidate_splits)).sum(axis=1)

    def overlap(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Return the exact number of tokens each candidate shares with the probe."""
        probe_ranks = self.ranks[probe_pos.min() : self.ends[probe]]
        lengths = self.ends[self.owners[candidate_pos]] - candidate_pos
        self.marks[probe_ranks] = True
        is_shared = self.marks[self.ranks[concat_ranges(candidate_pos, lengths)]]
        self.marks[probe_ranks] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )

    def similar(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return (set index, overlap) for each candidate whose similarity to the probe reaches the threshold."""
        for bound_fn in (
            self.length_bound,
            self.position_bound,
            self.suffix_bound,
            self.overlap,
        ):
            if len(probe_pos) == 0:
                return []
            max_overlap = bound_fn(probe, probe_pos, candidate_pos)
            passes_filter = max_overlap >= self.needed(probe, candidate_pos)
            probe_pos = probe_pos[passes_filter]
            candidate_pos = candidate_pos[passes_filter]
        return list(
            zip(
                self.owners[candidate_pos].tolist(), max_overlap[passes_filter].tolist()
            )
        )


def _factorise(column: pa.ChunkedArray) -> np.ndarray:
    """Encode values as integer codes. Equal values share a code, and each null gets a unique one."""
    codes = column.combine_chunks().dictionary_encode().indices.cast(pa.int64())
    return pc.coalesce(codes, pa.array(-1 - np.arange(len(column)))).to_numpy().copy()


def find_tile_links(sets: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Return `LINK_SCHEMA` rows for the similar pairs of `sets` assigned to this tile.

    A pair is compared if its rarest shared token is `owned` by the tile and the two sets differ in each of `side`,
    `first_block` and `component`. With `spanning`, every link found also merges two components.
    """
    tile, links = _Tile(sets, threshold), []
    is_owned = np.isin(tile.tokens, pc.list_flatten(sets["owned"]).to_numpy())
    labels = np.array(
        [_factorise(sets[name]) for name in ("side", "first_block", "component")]
    )
    components = labels[-1]
    for probe in range(1, len(sets)):
        probe_pos, candidate_pos = tile.first_meetings(probe)
        is_eligible = is_owned[probe_pos] & (
            labels[:, tile.owners[candidate_pos]] != labels[:, [probe]]
        ).all(axis=0)
        for other, overlap in tile.similar(
            probe, probe_pos[is_eligible], candidate_pos[is_eligible]
        ):
            if components[other] != components[probe]:
                links.append(
                    (
                        probe,
                        other,
                        overlap,
                        tile.sizes[probe] + tile.sizes[other] - overlap,
                    )
                )
                if spanning:
                    components[components == components[probe]] = components[other]
    probes, others, overlap, union_size = np.array(links, np.int64).reshape(-1, 4).T
    nodes = sets["node"]
    return pa.table(
        {
            "node": nodes.take(probes),
            "other": nodes.take(others),
            "shared": overlap,
            "united": union_size,
        }
    )
