"""Byte-level BPE tokens of whole texts, from a tokenizer file in the Hugging Face JSON format."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE cuts a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte that each character of the vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the others count up from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """Gives the same ids as the ``tokenizers`` library does for the file, several times faster."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte, special = _byte_of(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.n_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.n_bytes[i] = len(token)

    def ids(self, text: str | None) -> np.ndarray:
        return self._encoding.encode_to_numpy(text or "", allowed_special="all").astype(np.int64)


@lru_cache(maxsize=4)
def load(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    return ByteTokenizer(path)
