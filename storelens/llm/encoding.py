"""Byte-level BPE encoding by tiktoken, for jobs that need token ids and little time.

tiktoken merges by a token's rank alone.  That gives the vocabulary's own result
where ids were given in the order of the merges, which is checked.
"""

from __future__ import annotations

import numpy as np
import tiktoken

from storelens.llm import bpe


class QuickEncoder:
    """Encodes texts to little-endian 32-bit ids.  With ``special``, special tokens in
    a text become their own id; else they are plain text."""

    def __init__(self, vocabulary: bpe.Vocabulary, special: bool = True):
        if not special:
            vocabulary.special = {}
        self.exact = bpe.Encoder(vocabulary)
        self.quick = None
        if (np.diff(vocabulary.merged) > 0).all():
            ids = {*vocabulary.byte_ids.tolist(), *vocabulary.merged.tolist()}
            self.quick = tiktoken.Encoding(
                "vocabulary", pat_str=bpe.PRE_TOKEN, special_tokens=vocabulary.special,
                mergeable_ranks={vocabulary.bytes[k]: k for k in sorted(ids)})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [self._ids(t) if t else b"" for t in texts]

    def _ids(self, text: str) -> bytes:
        if self.quick:
            try:
                return self.quick.encode_to_numpy(
                    text, allowed_special="all", disallowed_special=()).astype("<u4", copy=False).tobytes()
            except ValueError:  # a run of white space too long for its patterns
                pass
        return self.exact.encode([text])[0]
