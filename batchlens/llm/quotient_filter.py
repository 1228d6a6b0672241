"""A counting quotient filter (Pandey et al., 2017) that is built, read and merged in bulk.

The high bits of a fingerprint (its quotient) select its home slot, and only the remainder is
stored. Remainders with the same quotient form a sorted run, which starts at the home slot or right
after the previous run. Three metadata bits per slot mark occupied quotients, run ends and counter
slots, which hold a digit of the preceding remainder's count. A count of one needs no counter slot.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from batchlens.llm.batches import lengths_to_offsets, segment_positions, run_starts

# Quotient bits, remainder bits and slot count. The last runs may overflow 2^quotient_bits slots.
_HEADER = struct.Struct("<BBI")


@dataclass(frozen=True, eq=False)
class CountingQuotientFilter:
    quotient_bits: int
    remainder_bits: int
    occupieds: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, bits: int, counts: np.ndarray | None = None
    ) -> Self:
        """Build a filter from fingerprints of 1 to 63 ``bits``, possibly unsorted or duplicated."""
        counts = np.ones(len(fingerprints), np.int64) if counts is None else counts
        # A stable sort merges presorted runs, such as the contents of other filters.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(run_starts(fingerprints[order]))
        distinct = fingerprints[order[group_starts]]
        extra_counts = np.add.reduceat(counts[order], group_starts) - 1

        quotient_bits = min(
            int(len(distinct) + np.count_nonzero(extra_counts)).bit_length(), bits - 1
        )
        remainder_bits = bits - quotient_bits
        quotients = distinct >> remainder_bits
        remainder_mask = (1 << remainder_bits) - 1
        n_digits = -(-np.frexp(extra_counts)[1].astype(np.int64) // remainder_bits)
        # An entry is stored in its home slot unless earlier entries have shifted it right.
        packed_offsets = lengths_to_offsets(1 + n_digits)[:-1]
        entry_slots = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        last_slots = entry_slots + n_digits
        digit_indices = segment_positions(n_digits)
        digit_slots = np.repeat(entry_slots + 1, n_digits) + digit_indices

        slots = np.zeros(
            max(1 << quotient_bits, last_slots.max(initial=0) + 1), np.int64
        )
        slots[entry_slots] = distinct & remainder_mask
        slots[digit_slots] = (
            np.repeat(extra_counts, n_digits) >> digit_indices * remainder_bits
        ) & remainder_mask
        occupieds, run_ends, counters = np.zeros((3, len(slots)), bool)
        occupieds[quotients] = True
        run_ends[last_slots[np.roll(run_starts(quotients), -1)]] = True
        counters[digit_slots] = True
        return cls(quotient_bits, remainder_bits, occupieds, run_ends, counters, slots)

    @classmethod
    def merge(cls, filters: Iterable[Self], bits: int) -> Self:
        """Merge filters losslessly, summing their counts and sizing the result to fit."""
        fingerprints, counts = zip(*(cqf.items() for cqf in filters))
        return cls.build(np.concatenate(fingerprints), bits, np.concatenate(counts))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupieds)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends])[:-1])
        used_slots = np.repeat(starts, ends - starts) + segment_positions(ends - starts)
        entry_starts = np.flatnonzero(~self.counters[used_slots])
        high_bits = (
            np.repeat(quotients, ends - starts)[entry_starts] << self.remainder_bits
        )
        digit_indices = (
            segment_positions(np.diff(entry_starts, append=len(used_slots))) - 1
        )
        count_terms = np.where(
            digit_indices < 0,
            1,
            self.slots[used_slots] << digit_indices.clip(0) * self.remainder_bits,
        )
        return high_bits | self.slots[used_slots[entry_starts]], np.add.reduceat(
            count_terms, entry_starts
        )

    def to_bytes(self) -> bytes:
        """Serialize as consecutive bit planes, using ``remainder_bits + 3`` bits per slot."""
        planes = [self.occupieds, self.run_ends, self.counters]
        planes += [
            (self.slots >> bit & 1).astype(bool) for bit in range(self.remainder_bits)
        ]
        header = _HEADER.pack(self.quotient_bits, self.remainder_bits, len(self.slots))
        return b"".join([header, *map(np.packbits, planes)])

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        quotient_bits, remainder_bits, n_slots = _HEADER.unpack_from(data)
        packed = np.frombuffer(data, np.uint8, offset=_HEADER.size).reshape(
            remainder_bits + 3, -1
        )
        planes = np.unpackbits(packed, axis=1, count=n_slots)
        slots = np.einsum("b,bs->s", 1 << np.arange(remainder_bits), planes[3:])
        return cls(quotient_bits, remainder_bits, *planes[:3].astype(bool), slots)
