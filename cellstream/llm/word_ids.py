"""Token ids of whole texts, computed once per distinct chunk of text.

Both supported vocabularies split a text before they look up merges, and never
merge across white space.  A text's ids are therefore the ids of its chunks in
order, and chunks repeat often enough for a bounded cache to save most of the
work.  Results equal those of encoding the whole text at once.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

from cellstream.llm.shared import WordCache

SPACE = "\t-\r \x85\xa0  -     　"
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
SHORT_FORMS = "'s|'t|'re|'ve|'m|'ll|'d"
# Chunks of these characters are split here; all others go through the tokenizer's own splitting.
PLAIN = re.compile(rf" ?[!-~{LETTER}]+")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TextIds(WordCache):
    """Maps a chunk to its ids as little-endian unsigned 32-bit integers; call it with a text for all of its ids."""

    def __init__(self, path: str, most: int = 1_200_000):
        super().__init__(most)
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.bytes = self.tokenizer.model, byte_characters()
        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        self.word_ends = bool(known["model"].get("end_of_word_suffix"))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in known["added_tokens"]) or "(?!)").search
        if self.word_ends:
            self.chunks = re.compile(rf"[^{SPACE}]+").findall
            self.parts = re.compile(rf"{SHORT_FORMS}|[{LETTER}]+|[0-9]|[^{LETTER}0-9]+").findall
        else:
            self.chunks = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
            self.parts = re.compile(rf"{SHORT_FORMS}| ?[{LETTER}]+| ?[0-9]+| ?[^ {LETTER}0-9]+").findall

    def __missing__(self, chunk: str) -> bytes:
        parts = self.parts(chunk.lower() if self.word_ends else chunk) if PLAIN.fullmatch(chunk) else []
        if not parts:
            out = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        elif parts == [chunk]:
            out = array("I", [t.id for t in self.model.tokenize(
                chunk.encode().decode("latin-1").translate(self.bytes))]).tobytes()
        else:
            out = b"".join([self[part] for part in parts])
        return self.keep(chunk, out)

    def __call__(self, text: str | None) -> bytes:
        if text and self.special(text):  # such a token may stand inside a chunk
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, self.chunks(text or "")))


@lru_cache(maxsize=2)
def text_ids(path: str) -> TextIds:
    """The encoder of a vocabulary file, kept while the worker process lives."""
    return TextIds(path)
