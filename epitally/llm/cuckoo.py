"""A vectorized cuckoo filter (Fan et al., 2014) that operates on arrays of 64-bit hashes."""

from typing import Self

import numpy as np

from epitally.llm.text import splitmix64

_SLOTS = 4
_MAX_KICKS = 200
_MAX_LOAD = 0.9
_EMPTY = 0


class CuckooFilter:
    """An approximate membership filter that supports deletion.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Each key is
    stored as a 16-bit fingerprint in one of two buckets. Callers must insert only absent keys and
    delete only present keys; the filter cannot enforce this.
    """

    def __init__(self, table: np.ndarray):
        self._table = table

    @classmethod
    def sized_for(cls, n_keys: int) -> Self:
        """Create an empty filter that holds ``n_keys`` at a load factor of at most 0.5."""
        return cls(np.zeros((1 << (2 * n_keys // _SLOTS).bit_length(), _SLOTS), "<u2"))

    @classmethod
    def from_bytes(cls, data: bytes, n_buckets: int) -> Self:
        return cls(np.frombuffer(data, "<u2").reshape(n_buckets, -1).copy())

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    @property
    def n_buckets(self) -> int:
        return len(self._table)

    def __len__(self) -> int:
        return int(np.count_nonzero(self._table))

    def has_room_for(self, n_keys: int) -> bool:
        return len(self) + n_keys <= _MAX_LOAD * self._table.size

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        candidate_slots = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys. At the eviction limit, add a slot to every bucket so that no key is lost."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        n_kicks = 0
        while len(fingerprints):
            pending = self._swap(buckets, np.zeros_like(fingerprints), fingerprints)
            fingerprints = fingerprints[pending]
            buckets = buckets[pending]
            full_buckets, first_idx = np.unique(buckets, return_index=True)
            slots = rng.integers(self._table.shape[1], size=len(full_buckets))
            fingerprints[first_idx], self._table[full_buckets, slots] = (
                self._table[full_buckets, slots],
                fingerprints[first_idx],
            )
            buckets = self._other(buckets, fingerprints)
            n_kicks += 1
            if n_kicks % _MAX_KICKS == 0:
                self._table = np.pad(
                    self._table, ((0, 0), (0, 1)), constant_values=_EMPTY
                )

    def delete(self, keys: np.ndarray) -> None:
        fingerprints, buckets = self._locate(keys)
        pending = self._swap(buckets, fingerprints, np.zeros_like(fingerprints))
        fingerprints = fingerprints[pending]
        buckets = buckets[pending]
        if len(
            self._swap(
                self._other(buckets, fingerprints),
                fingerprints,
                np.zeros_like(fingerprints),
            )
        ):
            raise KeyError("Cannot delete a key that was never inserted")

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(keys.astype(np.uint64))
        fingerprints = ((hashes >> 40) % 0xFFFF + 1).astype("<u2")
        return fingerprints, (hashes & (self.n_buckets - 1)).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            splitmix64(fingerprints.astype(np.uint64)) & (self.n_buckets - 1)
        ).astype(np.int64)

    def _swap(
        self, buckets: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace one ``old`` with ``new`` in each bucket; return the unmatched input indices."""
        pending = np.arange(len(buckets))
        for slot in self._table.T:
            matches = np.flatnonzero(slot[buckets[pending]] == old[pending])
            selected = matches[
                np.unique(buckets[pending[matches]], return_index=True)[1]
            ]
            slot[buckets[pending[selected]]] = new[pending[selected]]
            pending = np.delete(pending, selected)
        return pending
