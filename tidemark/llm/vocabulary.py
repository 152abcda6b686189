"""Memoised tokenisation of white-space-delimited chunks.

The word-level vocabularies used here drop white space before they merge, so the
tokens of a text are the tokens of its chunks, one after the other.  A task
therefore tokenises each distinct chunk once and looks the rest up.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# Chunks a worker remembers before it starts afresh, and the longest one it keeps.
REMEMBERED_CHUNKS = 1_000_000
LONGEST_REMEMBERED = 64

WORD_VOCABULARY = "word_bpe_49k.json"


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word-level vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def _byte_letters() -> dict[int, str]:
    # Byte-level vocabularies write a byte as the character of the same number if
    # that is printable in Latin-1, and the others, in order, from U+0100 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = _byte_letters()


def chunks(text: bytes) -> list[bytes]:
    """The chunks of a UTF-8 text between ASCII white space.

    ASCII capitals are lowered first, as the vocabulary does anyway, unless the
    text holds combining marks (their composition depends on case) or what could
    be a special token.
    """
    if b"<|" in text or b"\xcc" in text or b"\xcd" in text:
        return text.split()
    return text.lower().split()


class ChunkMemo(dict):
    """Maps a chunk to its tokens in some form that ``+`` concatenates."""

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()

    def __missing__(self, chunk: bytes):
        text = chunk.decode("utf-8", "replace")
        word = text.rstrip(".,")
        if word.isalpha() and max(word) < "İ":
            if len(word) < len(text):
                value = self[word.encode()] + self[text[len(word):].encode()]
            else:  # one piece, in the byte letters of the vocabulary
                value = self.of_piece(word.lower().encode().decode("latin-1").translate(BYTE_LETTERS))
        else:
            value = self.of_text(text)
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = value
        return value


class TokenIds(ChunkMemo):
    """Chunk to token ids, as little-endian unsigned 32-bit integers."""

    def of_piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.library.model.tokenize(piece)]).tobytes()

    def of_text(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, chunks(text or b"")))


class MergeRanks:
    """Merge ranks and special tokens of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The worker's id memo for a vocabulary file, kept across tasks."""
    return TokenIds(path)
