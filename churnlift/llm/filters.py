"""Compact exact counters that travel between tasks, and the packing of whole numbers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE = pa.struct([("slice", pa.int32()), ("start", pa.int32()), ("quotients", pa.binary()),
                   ("remainders", pa.binary()), ("counts", pa.binary())])
# Shorter data does not gain from a compressor's frame.
LEAST_BYTES = 64


def squeeze(data: bytes) -> bytes:
    """The data after its length, compressed by how often its bytes occur, which Spark's own codecs do not do."""
    size = len(data)
    return size.to_bytes(4, "little") + (data if size < LEAST_BYTES else pa.compress(data, "zstd", asbytes=True))


def unsqueeze(data: bytes) -> bytes:
    size = int.from_bytes(data[:4], "little")
    return data[4:] if size < LEAST_BYTES else pa.decompress(data[4:], size, "zstd", asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs, byte by byte, which compresses well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + squeeze(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(unsqueeze(data[1:]), np.uint8).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :data[0]] = planes.T
    return values.view("<i8").ravel()


def slice_bits_for(items: int, slice_items: int) -> int:
    """So many leading bits cut a table of items into slices of about slice_items."""
    return max(0, (max(1, int(items)) - 1).bit_length() - slice_items.bit_length() + 1)


class QuotientFilter(NamedTuple):
    """Exact counts of pairs, sorted by quotient and then by remainder."""
    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    def pack(self) -> dict[str, bytes]:
        steps = np.diff(self.quotients, prepend=0)
        # Remainders grow under one quotient, so their steps are smaller numbers than they are.
        gaps = np.where(steps == 0, np.diff(self.remainders, prepend=0), self.remainders)
        return {"quotients": pack(steps), "remainders": pack(gaps), "counts": pack(self.counts)}

    @classmethod
    def unpack(cls, quotients: bytes, remainders: bytes, counts: bytes) -> QuotientFilter:
        steps, gaps = unpack(quotients), unpack(remainders)
        sums = np.cumsum(gaps)
        starts = np.maximum.accumulate(np.where(steps > 0, np.arange(len(steps)), 0))
        return cls(np.cumsum(steps), sums - (sums - gaps)[starts], unpack(counts))

    @classmethod
    def merge(cls, filters: list[QuotientFilter]) -> tuple[QuotientFilter, np.ndarray]:
        """The filter of all counts together, and where each entry of the given ones went."""
        joined = cls(*(np.concatenate(column) for column in zip(*filters)))
        order = np.lexsort((joined.remainders, joined.quotients))   # a merge, as its input consists of sorted runs
        quotients, remainders = joined.quotients[order], joined.remainders[order]
        new = np.ones(len(order), bool)
        new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
        places = np.empty(len(order), np.int64)
        places[order] = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        return cls(quotients[starts], remainders[starts], np.add.reduceat(joined.counts[order], starts)), places

    def slices(self, bits: int, slice_bits: int) -> list[dict]:
        """The packed filter in slices by the leading bits of its quotients, which have so many bits."""
        homes = self.quotients >> (bits - slice_bits)
        starts = np.flatnonzero(np.diff(homes, prepend=-1)).tolist()
        return [{"slice": int(homes[a]), "start": a, **QuotientFilter(*(c[a:b] for c in self)).pack()}
                for a, b in zip(starts, [*starts[1:], len(homes)])]
