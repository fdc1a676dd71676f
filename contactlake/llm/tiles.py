"""Verify the candidate pairs in one tile of the similarity join against their actual shingles.

A tile has one row per member: its `owner`, its `text`, the inverted lists it is indexed in (`posts`) and the lists it
probes (`probes`). Sets of members are represented as bitmasks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from contactlake.llm.shingles import Similarity

SPANNING_LINKS_SCHEMA = "node bigint, component bigint"
ALL_LINKS_SCHEMA = "owner bigint, other bigint, n_shared bigint, n_union bigint"


def spanning_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return a spanning forest connecting all similar pairs that share a list, given each member's `component`."""
    tile = tile.sort_by("owner")
    verifier = _PairVerifier(tile, similarity)
    components = tile["component"].to_pylist()
    component_masks = _group_members_by_key([component] for component in components)
    parents, links = {}, []

    def find_root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    for member, candidates in enumerate(_iter_candidates(tile)):
        candidates &= ~component_masks[find_root(components[member])]
        while candidates:
            other = candidates.bit_length() - 1
            candidates ^= 1 << other
            if verifier.overlap(member, other):
                low, high = sorted(
                    (find_root(components[member]), find_root(components[other]))
                )
                parents[high] = low
                component_masks[low] |= component_masks.pop(high)
                candidates &= ~component_masks[low]
                links.append((high, low))
    return _table(links, ["node", "component"])


def all_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return all similar pairs that share a list, where one member's `partner` equals the other's `block`."""
    tile = tile.sort_by("owner")
    verifier = _PairVerifier(tile, similarity)
    owners = tile["owner"].to_pylist()
    partner_blocks = tile["partner"].to_pylist()
    block_masks = _group_members_by_key([block] for block in tile["block"].to_pylist())
    links = []
    for member, candidates in enumerate(_iter_candidates(tile)):
        candidates &= block_masks[partner_blocks[member]]
        while candidates:
            other = candidates.bit_length() - 1
            candidates ^= 1 << other
            if overlap := verifier.overlap(member, other):
                links.append((owners[member], owners[other], *overlap))
    return _table(links, ["owner", "other", "n_shared", "n_union"])


class _PairVerifier:
    """Compares the members of a tile, lazily computing and caching each text's shingles."""

    def __init__(self, tile: pa.Table, similarity: Similarity):
        self._similarity = similarity
        self._texts = tile["text"].cast(pa.large_binary()).to_pylist()
        self._sketch_bits = max(64, sum(map(len, self._texts)) // len(self._texts))
        self._shingled: dict[int, tuple[set[bytes], int]] = {}

    def overlap(self, member: int, other: int) -> tuple[int, int] | None:
        """Return the intersection and union sizes of two members' shingle sets, or None if they are not similar."""
        (left, left_sketch), (right, right_sketch) = self._shingles(
            member
        ), self._shingles(other)
        max_distance = self._similarity.max_distance(len(left), len(right))
        if (left_sketch ^ right_sketch).bit_count() > max_distance:
            return None
        n_shared = len(left & right)
        n_union = len(left) + len(right) - n_shared
        return (n_shared, n_union) if n_union - n_shared <= max_distance else None

    def _shingles(self, member: int) -> tuple[set[bytes], int]:
        """Return a member's shingles and their bit sketch.

        The Hamming distance between two sketches is a lower bound on the size of their sets' symmetric difference.
        """
        if member not in self._shingled:
            shingles = self._similarity.shingles(self._texts[member])
            bits = np.zeros(self._sketch_bits, bool)
            bits[np.fromiter(map(hash, shingles), np.int64) % self._sketch_bits] = True
            self._shingled[member] = shingles, int.from_bytes(
                np.packbits(bits).tobytes()
            )
        return self._shingled[member]


def _iter_candidates(tile: pa.Table) -> Iterator[int]:
    """Yield a bitmask of the candidates in each member's probed lists.

    Both sides of a similar pair find each other, so only earlier members need to be included.
    """
    list_masks = _group_members_by_key(
        postings.tolist() for postings in tile["posts"].to_numpy()
    )
    for member, probes in enumerate(tile["probes"].to_numpy()):
        candidates = 0
        for list_id in probes.tolist():
            candidates |= list_masks.get(list_id, 0)
        yield candidates & ((1 << member) - 1)


def _group_members_by_key(
    keys_per_member: Iterable[Iterable[int]],
) -> defaultdict[int, int]:
    masks = defaultdict(int)
    for member, keys in enumerate(keys_per_member):
        for key in keys:
            masks[key] |= 1 << member
    return masks


def _table(rows: list[tuple[int, ...]], column_names: list[str]) -> pa.Table:
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
