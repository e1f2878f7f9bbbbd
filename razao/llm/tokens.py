"""Fast token ids for a byte-level BPE vocabulary in the format of the ``tokenizers`` library.

Words repeat, and the vocabulary never joins text across a space that stands
before a visible character. So a text is split at its spaces, and the ids of each
different word are remembered. Words that are new are encoded by ``tiktoken`` with
the merges of the same vocabulary file, which gives the same ids in less time.
Special tokens that stand literally in a text get their own ids, as in that library.
"""

from __future__ import annotations

import re
from array import array

import tiktoken
from tokenizers import Tokenizer

#: How a text is split before merging: contractions, letters, numbers, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte that each character of a stored token stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in ascending
    order for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary file's merges, without its special tokens."""
    tokenizer, byte_of = Tokenizer.from_file(path), _byte_of()
    special = tokenizer.get_added_tokens_decoder()
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in tokenizer.get_vocab().items() if i not in special}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class _Spaced(ValueError):
    """A part without a visible first character, which can't be encoded by itself."""


class _Remembered(dict):
    """Ids by word, each found once; ``before`` is what stood before the word."""

    def __init__(self, encoding: tiktoken.Encoding, before: str):
        super().__init__()
        self.encoding, self.before = encoding, before

    def __missing__(self, word: str) -> bytes:
        if self.before and (not word or word[0].isspace() or word[0] == "᠎"):
            raise _Spaced
        if word.isalpha():
            ids = self.encoding._encode_single_piece(self.before + word)
        elif word[:-1].isalpha() and word[-1] in ".,":
            found = self[word[:-1]] + array("I", self.encoding._encode_single_piece(word[-1])).tobytes()
            self[word] = found
            return found
        else:
            ids = self.encoding.encode_ordinary(self.before + word)
        found = self[word] = array("I", ids).tobytes()
        return found


class CachedEncoder:
    """Token ids of whole texts, as unsigned 32-bit numbers."""

    def __init__(self, path: str, remember: int = 500_000):
        self.encoding, self.remember = load_encoding(path), remember
        special = Tokenizer.from_file(path).get_added_tokens_decoder()
        self.special = {token.content: array("I", [i]).tobytes() for i, token in special.items()}
        # Longer ones come first, where one token begins with another.
        self.literal = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.first, self.later = _Remembered(self.encoding, ""), _Remembered(self.encoding, " ")

    def encode(self, text: str) -> bytes:
        if not any(token in text for token in self.special):
            return self._encode_plain(text)
        ids, end = [], 0
        for found in self.literal.finditer(text):
            ids += [self._encode_plain(text[end : found.start()]), self.special[found[0]]]
            end = found.end()
        return b"".join([*ids, self._encode_plain(text[end:])])

    def _encode_plain(self, text: str) -> bytes:
        for known in (self.first, self.later):
            if len(known) > self.remember:
                known.clear()
        first, *later = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except _Spaced:  # several spaces in a row, or a space beside other white space
            return array("I", self.encoding.encode_ordinary(text)).tobytes()


_encoders: dict[str, CachedEncoder] = {}


def encoder(path: str) -> CachedEncoder:
    """One encoder for each Python worker, which lives through many tasks."""
    if path not in _encoders:
        _encoders[path] = CachedEncoder(path)
    return _encoders[path]
