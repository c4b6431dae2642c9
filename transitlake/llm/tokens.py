"""Token ids of whole texts from a tokenizer file, encoding each distinct piece of text once.

The tokenizer must be of a kind whose tokens never cross from a word into the
white space after it, or from a letter into a sign or digit: byte-level
and word-level BPE models with a splitting pattern are. The pieces cut there
have the same ids wherever they stand, so a worker keeps the ids of the pieces
that it has seen.
"""

from __future__ import annotations

import os
import re
import struct

LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
# A plain word and one space before it, up to an ASCII character that is no letter; a line end before a word; else up to plain white space.
BORDER = r"(?=[\x00-@\[-`{-~])"
PIECE = re.compile(rf" ?{LETTERS}++{BORDER}|\n(?={LETTERS})|\s*\S+(?:(?![\t-\r ])\s+\S*)*|\s+")
WORD = re.compile(f" ?{LETTERS}+")
KEPT_PIECES = 700_000


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Letters(dict):
    """What the model sees for a character, by its code point, as the tokenizer's own steps before the model give it."""

    def __init__(self, tokenizer):
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        text = self.normalizer.normalize_str(chr(code)) if self.normalizer else chr(code)
        self[code] = "".join(part for part, _ in self.splitter.pre_tokenize_str(text))
        return self[code]


class PieceEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, without begin or end tokens.

    As a dictionary it holds the ids of the pieces seen so far, up to a bound.
    """

    _open: dict[str, PieceEncoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, _Letters(self.tokenizer)

    @classmethod
    def open(cls, path: str) -> PieceEncoder:
        """The worker process's encoder for this file, which later tasks use again."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def __missing__(self, piece: str) -> bytes:
        if WORD.fullmatch(piece):
            # A plain word is one input of the model, so the steps that look for borders can be left out.
            ids = [token.id for token in self.model.tokenize(piece.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        data = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < KEPT_PIECES:
            self[piece] = data
        return data

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        return [b"".join(map(self.__getitem__, PIECE.findall(t))) if t else b"" for t in texts]
