"""Words, word codes and hashes of word windows for the Arrow-batched operators.

Words are runs of characters other than the six ASCII white-space characters,
which is what ``bytes.split()`` yields.  A word's code is a 64-bit digest of its
bytes, so every task on every machine gives the same code.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from hashlib import blake2b
from typing import Any

import numpy as np

WORD_SEPARATORS = r"[\x20\x09-\x0D]"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def kept_by_worker(name: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this Python worker first asked for ``name``.

    Spark uses a worker for many tasks but sends it their functions anew, so what
    is to last is kept with the process itself.  A worker keeps one thing: what an
    earlier job left goes as soon as another name is asked for.
    """
    held = threading.main_thread().__dict__.setdefault("kept_by_worker", {})
    if name not in held:
        held.clear()
        held[name] = make()
    return held[name]


class WordCodes(dict):
    """Word to 64-bit code; computed on first use and forgotten beyond ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        self[word] = code
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all bits given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive codes (none if there are fewer)."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = codes[:n].copy()
    for i in range(1, width):
        total *= _STEP
        total += codes[i:i + n]
    return mix(total)
