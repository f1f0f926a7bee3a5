"""Token ids of whole texts by a public byte-level tokenizer."""

from __future__ import annotations

import base64
import os
from array import array

#: How the tokenizer cuts a text into stretches before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Encodes whole texts as 32-bit ids.

    Texts are encoded from the vocabulary's rank file, which gives the
    tokenizer's own ids several times faster. Texts that hold one of its special
    tokens are left to the tokenizer.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> array:
        if any(s in text for s in self._special):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids)
        return array("I", self._ranks.encode_ordinary(text))
