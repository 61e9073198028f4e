"""Tokenizer files, and word-wise encoding with a cache.

A tokenizer that drops white space encodes each word by itself, so a text's ids are its words' ids in
order. Most words of a task repeat; each distinct one is encoded once and looked up afterwards.
"""

from __future__ import annotations

import codecs
import json
import os
import struct
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex

#: Distinct words remembered by a task before it starts afresh; it bounds memory, not the result.
CACHED_WORDS = 350_000
PLAIN_MARKS = frozenset(".,;:!?")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The text of a .json tokenizer; jobs ship it to their tasks, so workers need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print in Latin-1 stand for themselves, the others for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordSplitter:
    """Splits a word into the parts that byte-pair merges stay within, spelled in byte letters.

    It serves tokenizers that compose characters (NFC), fold case, drop white space and mark word ends.
    Strings of special tokens are parts of their own.
    """

    def __init__(self, tokenizer: str) -> None:
        config = json.loads(tokenizer)
        steps = config["pre_tokenizer"].get("pretokenizers", [])
        self.end = config["model"].get("end_of_word_suffix")
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[0]["behavior"] != "Removed" or not self.end:
            raise ValueError("the tokenizer doesn't encode words one by one")
        # White space is the Unicode property here; Python's \s also holds four control characters.
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = "".join(byte_letters())

    def parts(self, word: str) -> list[str]:
        if "<" in word and len(pieces := self.special_pattern.split(word)) > 1:
            return [x for piece in pieces for x in ([piece] if piece in self.special else self.parts(piece))]
        if not unicodedata.is_normalized("NFC", word):
            word = unicodedata.normalize("NFC", word)
        # Each character is folded alone, so a final sigma gets no form of its own.
        folded = word.lower() if "\u03a3" not in word else "".join(map(str.lower, word))
        if folded.isalpha():  # most words: letters only, perhaps with a mark at the end
            found = [folded]
        elif folded[-1:] in PLAIN_MARKS and folded[:-1].isalpha():
            found = [folded[:-1], folded[-1]]
        else:
            found = self.pattern.findall(folded)
        if folded.isascii() and folded.isprintable():
            return found
        return [codecs.charmap_decode(x.encode(), "strict", self.letters)[0] for x in found]


class CachedWords:
    """Ids of texts as little-endian 32-bit integers, from an encoder of single parts.

    Beyond `remembered` distinct words it starts afresh.
    """

    def __init__(self, splitter: WordSplitter, encode_part: Callable[[str], list[int]], remembered: int = CACHED_WORDS) -> None:
        self.splitter, self.encode_part, self.remembered = splitter, encode_part, remembered
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _learn(self, words: Iterable[bytes]) -> None:
        special, known = self.splitter.special, self.parts
        for word in words:
            ids = b""
            for part in self.splitter.parts(word.decode("utf-8", "replace")):
                found = known.get(part)
                if found is None:
                    own = [special[part]] if part in special else self.encode_part(part)
                    found = known[part] = struct.pack(f"<{len(own)}I", *own)
                ids += found
            self.words[word] = ids

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > self.remembered:
                self.words.clear()
                self.parts.clear()
            self._learn(set(words).difference(self.words))
            return b"".join(map(self.words.__getitem__, words))


def library_words(tokenizer: str) -> CachedWords:
    """Word-wise ids from the tokenizers library."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer).model
    return CachedWords(WordSplitter(tokenizer), lambda part: [t.id for t in model.tokenize(part)])


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """One list of ids for each text."""
    offsets = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(x) // 4 for x in encoded], out=offsets[1:])
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4"))).cast(pa.list_(pa.int32()))
