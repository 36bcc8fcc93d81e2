"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed from left to right into phrases, each the shortest run of
bytes that the parse has not met before.  Texts that would compress well
together have many phrases in common.  The phrases are hashed, the hashes are
dealt into slots, and the smallest hash of each slot makes the signature.  The
share of equal slots estimates the share of common phrases.

Equal texts have equal fingerprints.  NULL and empty texts have no phrases:
their slots are all empty, and they are fully alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

SLOTS = 128


def phrase_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each distinct phrase; it depends only on the phrase's bytes.

    Phrases form a tree, as each extends an earlier one by a byte.  Nodes are
    multiples of 256, so that a node plus a byte is a branch.
    """
    branches: dict[int, int] = {}
    follow = branches.get
    node = count = 0
    for byte in data:
        branch = node + byte
        node = follow(branch, 0)
        if not node:
            count += 256
            branches[branch] = count
    taken = np.fromiter(branches, np.int64, len(branches))
    parents, last = (taken >> 8).tolist(), (taken & 255).tolist()
    hashes = [0]
    for parent, byte in zip(parents, last):
        hashes.append((hashes[parent] * 0x100000001B3 + byte + 1) & 0xFFFFFFFFFFFFFFFF)
    h = np.array(hashes[1:], np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def fingerprint(text: str | None) -> bytes:
    """Signature of ``SLOTS`` two-byte numbers; zero marks a slot without phrases."""
    hashes = np.sort(phrase_hashes((text or "").encode()))
    slots = (hashes >> np.uint64(57)).astype(int)
    least = np.flatnonzero(np.diff(slots, prepend=-1))
    signature = np.zeros(SLOTS, ">u2")
    signature[slots[least]] = np.maximum(hashes[least] & np.uint64(0xFFFF), 1)
    return signature.tobytes()


@F.arrow_udf(BinaryType())
def fingerprint_column(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text."""
    return pa.array((fingerprint(t.as_py()) for t in texts), pa.binary())


def _signatures(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(fingerprints.to_pylist()), ">u2").reshape(-1, SLOTS)


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of common phrases of two fingerprints, 0 to 1."""
    a, b = _signatures(left), _signatures(right)
    used = np.maximum(a, b) > 0
    alike = ((a == b) & used).sum(1)
    return pa.array(np.where(used.any(1), alike / np.maximum(used.sum(1), 1), 1.0))
