"""Token ids of texts, through the tokenizers library, with a cache of words.

A token never spans the space before a word, so a text can be cut there and
each piece encoded on its own. Words repeat, so most pieces come from a cache;
the ids are those of the whole text. Longer runs of white space, where a cut
could fall inside a token, are encoded together with what stands around them. A
new word of letters alone goes straight to the vocabulary's merges, and a mark
after it is a token run of its own, so that "word", "word," and "word." are merged
once.

A text that holds one of the vocabulary's control tokens, such as an end mark, is
encoded whole, and the mark becomes that token, as in a plain call of the library.
With ``plain_marks`` it stays ordinary text, so that no text can smuggle one in.
"""

from __future__ import annotations

import os
import re
from array import array

CACHED_BYTES = 112 << 20  # of each generation, with Python's own overhead
ENTRY_BYTES = 200  # overhead of a cached word
PART_CHARS = 1 << 16  # long texts are encoded part by part
GROUP_WORDS = 1 << 10  # new words handed to the library at once
_RUN_OF_SPACE = re.compile(r"\s (?:\s|\Z)")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_MARKS = ".,;:!?"


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


_LETTERS = _byte_letters()


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. One instance serves one Python worker."""

    _open: dict[tuple[str, bool], TokenEncoder] = {}

    def __init__(self, path: str, plain_marks: bool = False, cached_bytes: int = CACHED_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_marks
        marks = [] if plain_marks else [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = re.compile("|".join(marks)) if marks else None
        self.merges = self.tokenizer.model
        self.cached_bytes, self.held_bytes = cached_bytes, 0
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # the generation before; words still in use move on from it

    @classmethod
    def at(cls, path: str, plain_marks: bool = False) -> TokenEncoder:
        """The worker's encoder for a tokenizer file, loaded once."""
        if (path, plain_marks) not in cls._open:
            cls._open[path, plain_marks] = cls(path, plain_marks)
        return cls._open[path, plain_marks]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, run: str) -> bytes:
        """Ids of one run that the tokenizer would not cut before merging."""
        tokens = self.merges.tokenize(run.encode().decode("latin-1").translate(_LETTERS))
        return array("I", [t.id for t in tokens]).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Put words, as they stand after a space, into the cache."""
        cache, others = self.cache, []
        for word in words:
            if word in self.older:
                cache[word] = self.older[word]
                continue
            stem = word.rstrip(_MARKS)
            if not stem.isalpha():
                others.append(word)
                continue
            ids = cache.get(stem) or self.older.get(stem)
            cache[stem] = ids = ids or self._merge(" " + stem)
            if len(stem) < len(word):
                cache[word] = ids + self._merge(word[len(stem) :])
        if others:
            cache.update(zip(others, self._encode([" " + w for w in others]), strict=True))
        self.held_bytes += ENTRY_BYTES * len(words) + 6 * sum(map(len, words))

    def _encode_part(self, text: str) -> bytes:
        if _RUN_OF_SPACE.search(text):
            return self._encode([text])[0]
        head, *rest = text.split(" ")
        if self.held_bytes > self.cached_bytes:
            self.older, self.cache, self.held_bytes = self.cache, {}, 0
        cache = self.cache
        new = [w for w in set(rest) if w not in cache]
        for k in range(0, len(new), GROUP_WORDS):
            self._learn(new[k : k + GROUP_WORDS])
        return (self._encode([head])[0] if head else b"") + b"".join(map(cache.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.marks and self.marks.search(text):
            return self._encode([text])[0]
        ids, start = [], 0
        while start < len(text):
            cut = _SAFE_CUT.search(text, start + PART_CHARS)
            end = cut.start() if cut else len(text)
            ids.append(self._encode_part(text[start:end]))
            start = end
        return b"".join(ids)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
