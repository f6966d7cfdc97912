"""The byte-level tokenizer that the corpus operators share."""

from __future__ import annotations

import base64
import re

import numpy as np

#: How the byte-level vocabulary splits a text before merging bytes (possessive, so it never backtracks).
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
_WHITE = r"[\t-\r \x85\xa0  -     　]"
_LONG_RUN = re.compile(rf"(?<!{_WHITE}){_WHITE}{{10000,}}")


class ByteTokenizer:
    """Ids of texts for a rank file; each name in ``added`` is one id wherever it stands in a text."""

    def __init__(self, rank_file: str, added: dict[str, int] | None = None):
        import tiktoken

        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=added or {})

    def __call__(self, text: str) -> np.ndarray:
        """Ids of ``text``, cut inside its long runs of white space, where the split above would use up its stack.

        A run's last character may belong to the word behind it, so the cut is before that one.
        """
        encode = lambda part: self._encoding.encode_to_numpy(part, allowed_special="all")
        cuts = [0, *(m.end() - 1 for m in _LONG_RUN.finditer(text) if m.end() < len(text)), len(text)]
        if len(cuts) == 2:
            return encode(text)
        return np.concatenate([encode(text[i:j]) for i, j in zip(cuts, cuts[1:])])
