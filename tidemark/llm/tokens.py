"""Token ids of whole texts by a tokenizer file, word by word with a bounded memo.

The vocabulary drops white space and never joins letters across it, so a text's ids are
those of its words in turn. Words repeat, so most of them need one look-up each.
"""

from __future__ import annotations

import functools
import os
import string
import unicodedata
from struct import pack

#: Words in each half of the memo; about 110 MB in all.
MEMO_WORDS = 400_000
#: The first character after the Latin letters whose lower case doesn't depend on their neighbours.
LATIN_END = "\u0250"
#: Byte-level vocabularies write a byte as the character of that number, and the 68 bytes that
#: have no visible character as the characters from 256 on, in order.
BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
ALNUM = frozenset((string.ascii_letters + string.digits).encode())
#: Signs that may be cut from a word's ends. The apostrophe starts suffixes such as ``'s``, and
#: ``<``, ``|`` and ``>`` belong to special tokens, so words that end in those stay whole.
EDGES = b"!\"#$%&()*+,-./:;=?@[]^_{}~"


class WordIds(dict):
    """word -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.older = Tokenizer.from_file(path), {}
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= MEMO_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        core = word.strip(EDGES)
        if core and len(core) < len(word) and core[0] in ALNUM and core[-1] in ALNUM:
            at = word.index(core)
            before, after = word[:at], word[at + len(core):]
            return (self[before] if before else b"") + self[core] + (self[after] if after else b"")
        text = word.decode("utf-8", "replace")
        if text.isalpha() and max(text) < LATIN_END and "\u0130" not in text:
            # One run of Latin letters is one unit to the vocabulary's merges, so they are asked directly.
            text = unicodedata.normalize("NFC", text).lower().encode().decode("latin-1").translate(BYTE_SIGNS)
            ids = [token.id for token in self.model.tokenize(text)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text, packed like the values."""
        return b"".join(map(self.__getitem__, text.split()))


@functools.cache
def word_ids(path: str) -> WordIds:
    """One memo for each Python worker and tokenizer file."""
    return WordIds(path)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
