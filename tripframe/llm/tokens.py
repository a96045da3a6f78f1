"""Fast encoding of many texts with a public tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

#: Texts of these characters are split here: no combining marks, one way to write each letter.
_PLAIN = re.compile(r"[^\x00-\x1b\x20-ȳ]")
_LETTER, _DIGIT = r"a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ʯ", r"0-9\xb2\xb3\xb9\xbc-\xbe"
_ENDINGS = r"'s|'t|'re|'ve|'m|'ll|'d"
#: How the two kinds of tokenizer files split a text into words before merging.
_BYTE_LEVEL = re.compile(rf"{_ENDINGS}| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^\s{_LETTER}{_DIGIT}]+|\s+(?!\S)|\s+")
_WORD_LEVEL = re.compile(rf"{_ENDINGS}|[{_LETTER}]+|[{_DIGIT}]|[^\s{_LETTER}{_DIGIT}]+")
#: Byte-level vocabularies write each byte as a printable character.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_AS_CHARACTER = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_AS_CHARACTER[32])


class Memory(dict):
    """What ``make`` gives for each key. Two generations of about ``size`` keys are kept, so that common keys stay."""

    def __init__(self, make: Callable[[str], bytes], size: int) -> None:
        self._make, self._size, self._older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key)
        self[key] = value = self._make(key) if value is None else value
        return value

    def age(self) -> None:
        """Start a new generation if this one is full."""
        if len(self) > self._size:
            self._older = dict(self)
            self.clear()


class TextEncoder:
    """Token ids of texts; each distinct word is merged once and then remembered.

    ``word_level`` tells the lower-casing files with word ends, which drop white space, from the
    byte-level ones. Texts with characters outside the Latin blocks are encoded whole by the
    tokenizer, with the same result. Strings of special tokens in a text are plain text. Memory is
    bounded: of the words seen, two generations of about ``remember`` words each are kept.
    """

    def __init__(self, path: str, word_level: bool, remember: int = 150_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._word_level = word_level
        self._ids = Memory(self._merged, remember)

    def spellings(self) -> list[bytes]:
        """The bytes that each id of a byte-level file stands for."""
        bytes_of = {chr(code): byte for byte, code in _AS_CHARACTER.items()}
        names = (self._tokenizer.id_to_token(i) for i in range(self.vocabulary))
        return [bytes(bytes_of.get(c, ord(c)) for c in name) for name in names]

    def keeps_bytes(self) -> bool:
        """Whether the tokens of any text spell it: the byte-level file alters nothing and has a token for every byte."""
        return self._tokenizer.normalizer is None and {bytes([b]) for b in range(256)} <= set(self.spellings())

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _words(self, text: str) -> list[str]:
        return _WORD_LEVEL.findall(text.lower()) if self._word_level else _BYTE_LEVEL.findall(text)

    def _merged(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            characters = word.replace(" ", _SPACE)
        else:
            characters = word.encode().decode("latin-1").translate(_AS_CHARACTER)
        return array("I", [token.id for token in self._merge(characters)]).tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        self._ids.age()
        ids = self._ids.__getitem__
        return [self._whole(t) if _PLAIN.search(t) else b"".join(map(ids, self._words(t))) for t in (t or "" for t in texts)]


@lru_cache(maxsize=2)
def encoder(path: str, word_level: bool) -> TextEncoder:
    """One encoder per worker process, so that later tasks find the words of earlier ones."""
    return TextEncoder(path, word_level)


def encoded(batches: Iterable, encode: TextEncoder, chars: int = 2_000_000) -> Iterator[tuple[object, bytes]]:
    """(id, token ids) for the rows (id, text) of Arrow batches, about ``chars`` characters at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            ids.append(key.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= chars:
                yield from zip(ids, encode(texts))
                ids, texts, size = [], [], 0
    yield from zip(ids, encode(texts))
