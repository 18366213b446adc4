"""Fast, exact text-to-id encoding with a byte-level BPE of the tokenizers library.

Byte-level BPE first cuts a text into pieces and never merges across a change
from a visible character to white space. So a text's ids are the ids of its
"white space + word" pieces in a row, and each worker encodes a distinct piece
once and looks it up afterwards. The few texts that spell out a special token, whose
string the library turns into that token's id, are encoded as a whole.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"

# A worker remembers this many pieces (about 150 bytes each), then
# forgets the later half: common pieces come early.
REMEMBERED = 800_000
# Longer pieces are rarely seen twice and are not remembered.
LONGEST_REMEMBERED = 48

# White space as the tokenizer sees it: Python also counts \x1c-\x1f.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


# A word of Latin letters, perhaps after a line break or with stops or symbols. Letters
# are never merged with any of them.
_PLAIN = re.compile("(\n?)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,!?;:#*$%&|<>]*)")

# The vocabulary spells a byte as its Latin-1 character if that is visible, and
# the others, in order, as the characters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_SPELLING = {byte: 256 + k for k, byte in enumerate(_HIDDEN)}


def _spelled(word: str) -> str:
    """A word as the vocabulary spells its UTF-8 bytes."""
    return word.encode().decode("latin-1").translate(_SPELLING)


class _Unsafe(Exception):
    """A piece that ends in white space: the text needs the general cut."""


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Pieces(dict):
    """Piece -> its ids as little-endian 32-bit integers, filled on demand."""

    def __init__(self, tokenizer: Tokenizer, prefix: str):
        super().__init__()
        self.tokenizer, self.prefix = tokenizer, prefix
        self.merge = tokenizer.model.tokenize
        self.marks = lru_cache(maxsize=4096)(lambda text: _bytes(tokenizer.encode(text, add_special_tokens=False).ids))
        self.line_break = self.marks("\n")

    def __missing__(self, piece: str) -> bytes:
        text = piece
        if self.prefix:
            if not piece or piece[-1].isspace():
                raise _Unsafe
            if piece[0] != "\n":
                text = self.prefix + piece
        plain = self.prefix and _PLAIN.fullmatch(piece)
        if not plain:
            found = _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif plain[3]:
            found = self[piece[:plain.start(3)]] + self.marks(plain[3])
        elif plain[1]:
            found = self.line_break + _bytes([token.id for token in self.merge(_spelled(plain[2]))])
        else:  # the library's merges without its set-up for whole texts
            found = _bytes([token.id for token in self.merge(_spelled(text))])
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                for late in list(self)[REMEMBERED // 2:]:
                    del self[late]
            self[piece] = found
        return found


class Encoder:
    """Encodes whole texts; equal to ``Tokenizer.encode`` (tested)."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._whole = tokenizer
        self._special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._after_space = _Pieces(tokenizer, " ")
        self._as_is = _Pieces(tokenizer, "")

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit integers; null is empty."""
        if not text:
            return b""
        if any(token in text for token in self._special):
            return _bytes(self._whole.encode(text, add_special_tokens=False).ids)
        # The common case, single spaces and line breaks between words, needs
        # no pattern matching: a word stands for " word", "\nword" for itself.
        words = text.replace("\n", " \n").split(" ")
        first = words[0]
        if not first[-1:].isspace():
            words[0] = ""
            try:
                head = self._as_is[first] if first else b""
                return head + b"".join(map(self._after_space.__getitem__, words[1:]))
            except _Unsafe:
                pass
        return b"".join(map(self._as_is.__getitem__, _PIECE.findall(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)
