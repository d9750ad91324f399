"""Token ids of whole texts, with a tokenizer whose words never depend on their neighbours."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

#: Bytes of cached words and ids after which a worker starts its cache anew.
CACHE_BYTES = 200_000_000

#: A text in lower case that needs no normalising: Latin letters, digits, white space and
#: marks other than the apostrophe and `<`, which may begin a contraction or special token.
_PLAIN = re.compile(r"[a-zß-öø-ÿ0-9\t\n\r !-&(-;=-@\[-`{-~]*")
_PIECE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")
#: Characters that stand for the bytes without a printable Latin-1 character in byte-level vocabularies.
_STAND_IN = {b: 162 + b for b in range(127, 161)} | {173: 323}


class WordIds(dict):
    """The ids of each piece of text met so far, as little-endian unsigned 32-bit integers.

    It needs a lower-casing tokenizer that parts letters, digits and marks and drops white
    space before it merges bytes, as word-level BPE does: a text's ids are then those of its
    pieces, one after another. Plain pieces go straight to the tokenizer's merging model.
    A text with any other character goes word by word through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.held = 0

    def __missing__(self, piece: str) -> bytes:
        plain = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_STAND_IN)
        return self._keep(piece, [t.id for t in self.merge(plain)])

    def _keep(self, piece: str, ids: list[int]) -> bytes:
        self[piece] = packed = pack(f"<{len(ids)}I", *ids)
        self.held += len(piece) + len(packed) + 180
        return packed

    def _word(self, word: str) -> bytes:
        # The leading space keeps these entries apart from those of plain pieces.
        known = self.get(key := f" {word}")
        return self._keep(key, self.tokenizer.encode(word, add_special_tokens=False).ids) if known is None else known

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0
        low = (text or "").lower()
        if _PLAIN.fullmatch(low):
            return b"".join(map(self.__getitem__, _PIECE.findall(low)))
        return b"".join(map(self._word, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One encoder for each worker process and tokenizer file."""
    return WordIds(path)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
