"""Wavelet matrix files: token ids as compressed bit planes that answer queries in place.

A plane holds one bit of every id, the highest bit first; after each plane the
ids are parted by that bit, zeros before ones, in their old order. Planes are
cut into blocks, each compressed alone and listed with the number of ones
before it. So reading one id, counting an id or finding where it stands needs
one or two blocks of each plane, at any place in the file.

Layout: magic bytes, length of the header, header (JSON), number of each
document and where it ends (64-bit), ends of the compressed blocks and ones
before each block (64-bit, plane by plane), blocks.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable

import numpy as np
import zstandard

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 18
Read = Callable[[int, int], bytes]


def pack(ids: np.ndarray, documents: np.ndarray, ends: np.ndarray) -> bytes:
    """A file with ``ids``; ``ends`` says where each of the ``documents`` ends among them."""
    bits = max(1, int(ids.max(initial=0)).bit_length())
    ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
    packer, blocks, ones_before, zeros = zstandard.ZstdCompressor(level=1), [], [], []
    for level in reversed(range(bits)):
        below, seen = np.empty_like(ids), 0
        last = len(ids)  # ones are filled in from the end, then turned round
        for i in range(0, len(ids), BLOCK_BITS):
            part = ids[i:i + BLOCK_BITS]
            ones = (part & ids.dtype.type(1 << level)).astype(bool)
            blocks.append(packer.compress(np.packbits(ones)))
            ones_before.append(seen)
            high = part[np.flatnonzero(ones)]
            below[i - seen:i - seen + len(part) - len(high)] = part[np.flatnonzero(~ones)]
            seen += len(high)
            below[last - seen:last - seen + len(high)] = high[::-1]
        below[last - seen:] = below[last - seen:][::-1].copy()
        zeros.append(last - seen)
        ids = below
    header = json.dumps({"ids": len(ids), "bits": bits, "zeros": zeros, "documents": len(documents)}).encode()
    tables = [documents.astype("<i8"), ends.astype("<i8"), np.cumsum([len(b) for b in blocks], dtype="<i8"),
              np.array(ones_before, dtype="<i8")]
    return b"".join((MAGIC, struct.pack("<I", len(header)), header, *(t.tobytes() for t in tables), *blocks))


class WaveletFile:
    """Queries on one file; ``read(offset, length)`` returns a range of it."""

    def __init__(self, read: Read) -> None:
        start = read(0, len(MAGIC) + 4)
        if start[:len(MAGIC)] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        at, length = len(start), struct.unpack("<I", start[len(MAGIC):])[0]
        header = json.loads(read(at, length))
        self.size, self.bits, self.zeros = header["ids"], header["bits"], header["zeros"]
        self.per_plane = -(-self.size // BLOCK_BITS)
        counts = [header["documents"]] * 2 + [self.per_plane * self.bits] * 2
        tables = np.frombuffer(read(at + length, 8 * sum(counts)), dtype="<i8")
        self.documents, self.ends, block_ends, self.ones_before = np.split(tables, np.cumsum(counts)[:-1])
        self.block_at = np.concatenate(([0], block_ends)) + at + length + 8 * sum(counts)
        self.read, self.unpacker, self.held = read, zstandard.ZstdDecompressor(), (-1, b"")

    def _block(self, plane: int, block: int) -> np.ndarray:
        """The bits of a block; the last one is kept, as neighbouring places are often asked for in turn."""
        number = plane * self.per_plane + block
        if self.held[0] != number:
            start, end = self.block_at[number:number + 2].tolist()
            self.held = (number, self.unpacker.decompress(self.read(start, end - start)))
        left = min(BLOCK_BITS, self.size - block * BLOCK_BITS)
        return np.unpackbits(np.frombuffer(self.held[1], dtype=np.uint8), count=left)

    def _ones(self, plane: int, place: int) -> int:
        """Number of ones before ``place``."""
        if place == self.size:
            return self.size - self.zeros[plane]
        block, within = divmod(place, BLOCK_BITS)
        return int(self.ones_before[plane * self.per_plane + block]) + int(self._block(plane, block)[:within].sum())

    def access(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        found = 0
        for plane in range(self.bits):
            bit = int(self._block(plane, place // BLOCK_BITS)[place % BLOCK_BITS])
            ones = self._ones(plane, place)
            place = self.zeros[plane] + ones if bit else place - ones
            found = found << 1 | bit
        return found

    def _span(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` between two places stand after the last plane."""
        if token >> self.bits:
            return 0, 0
        for plane in range(self.bits):
            ones = self._ones(plane, start), self._ones(plane, end)
            if token >> (self.bits - 1 - plane) & 1:
                start, end = (self.zeros[plane] + n for n in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands between two places."""
        first, last = self._span(token, start, self.size if end is None else end)
        return last - first

    def places(self, token: int) -> np.ndarray:
        """All places of ``token``, in order."""
        found = np.arange(*self._span(token, 0, self.size))
        for plane in reversed(range(self.bits)):
            bit = token >> (self.bits - 1 - plane) & 1
            if len(found):
                found = self._select(plane, bit, found - self.zeros[plane] * bit)
        return found

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Places of the ones (or zeros) with the given numbers, which must be in order."""
        first = np.arange(self.per_plane) * BLOCK_BITS
        before = self.ones_before[plane * self.per_plane:(plane + 1) * self.per_plane]
        before = before if bit else first - before
        block = np.searchsorted(before, ranks, side="right") - 1
        return np.concatenate([first[b] + np.flatnonzero(self._block(plane, b) == bit)[ranks[block == b] - before[b]]
                               for b in np.unique(block).tolist()])

    def ids(self) -> np.ndarray:
        """All ids, from the last plane back to the first."""
        ids = np.zeros(self.size, dtype=np.uint16 if self.bits <= 16 else np.uint32)
        for plane in reversed(range(self.bits)):
            above, zero, one = np.empty_like(ids), 0, self.zeros[plane]
            ids[one:] |= ids.dtype.type(1 << (self.bits - 1 - plane))
            for b in range(self.per_plane):
                ones = self._block(plane, b).view(bool)
                part, n = above[b * BLOCK_BITS:(b + 1) * BLOCK_BITS], np.count_nonzero(ones)
                part[np.flatnonzero(ones)] = ids[one:one + n]
                part[np.flatnonzero(~ones)] = ids[zero:zero + len(ones) - n]
                zero, one = zero + len(ones) - n, one + n
            ids = above
        return ids
