"""Token ids of whole texts, with every common word encoded once per worker.

Tokenizers that part texts at white space and punctuation before anything else give
a word the same ids wherever it stands. So a text is cut into words (one space before
a word belongs to it) and what lies between, only new parts go through the tokenizer,
and the ids of a text are the joined ids of its parts.
"""

from __future__ import annotations

from functools import lru_cache
import os
import re
from struct import pack

_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"

# A word before white space or punctuation, other visible text, white space up to the
# space that belongs to the next word. The separators 0x1C to 0x1F are white space to
# Python, not to tokenizers.
_PARTS = re.compile(
    rf" ?[{_LETTER}]+(?=[ .,;:!?\n])"
    r"| ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"
)
_PLAIN = re.compile(f" ?[{_LETTER}]+")

#: A worker remembers between one and two times so many parts, of at most so many characters.
REMEMBERED = 1 << 18
LONGEST = 40


class WordEncoder(dict):
    """Encodes texts with the ``tokenizers`` file at ``path``, adding no special tokens.

    As a dictionary it holds the ids of the parts met lately; others are encoded when asked for.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or r"(?!)")
        self._remembered = remembered
        self._older: dict[str, bytes] = {}
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        # In plain words, what comes before the merges turns every character into others by itself.
        self._merge = self._tokenizer.model.tokenize
        self._characters = {i: self._prepared(chr(i)) for i in range(256) if chr(i) == " " or _PLAIN.fullmatch(chr(i))}

    def _prepared(self, character: str) -> str:
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(character) if normalizer else character
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for a null text."""
        text = text or ""
        if self._special.search(text):  # these cut a text before its white space does
            return self._whole(text)
        return b"".join(map(self.__getitem__, _PARTS.findall(text)))

    def __missing__(self, part: str) -> bytes:
        if len(part) > LONGEST:
            return self._whole(part)
        ids = self._older.get(part)
        if ids is None:
            if _PLAIN.fullmatch(part):
                tokens = [t.id for t in self._merge(part.translate(self._characters))]
                ids = pack(f"<{len(tokens)}I", *tokens)
            else:
                ids = self._whole(part)
        if len(self) >= self._remembered:  # parts met since the last time stay, the others go
            self._older = dict(self)
            self.clear()
        self[part] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(path)
