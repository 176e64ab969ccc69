"""Byte-pair encoding and decoding with a published word-level vocabulary.

The encoding of a prefix is determined by its last token alone: a token may
follow another exactly when merging the two together leaves them as they
are. So the distinct new words of a batch go into a trie, and one
depth-first walk carries the last token of every prefix downwards; prefixes
that words share are encoded once. Texts are then put together from encoded
words.

The vocabulary file is read where the query is planned and sent to the
tasks, so executors need no copy of it.
"""

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from struct import pack

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

_CACHE_SIZE = 50_000
_TOGETHER = 2_000_000
_END = "</w>"
_NEVER = 1 << 30


def _byte_letters() -> dict[int, str]:
    """Byte -> letter: visible Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Encodes words as ids; keeps what it has encoded, up to a bound."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, before = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        self.ids: dict[str, int] = model["vocab"]
        self.rank = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        lengths: dict[str, set[int]] = {}
        for t in self.ids:
            body = t.removesuffix(_END)
            lengths.setdefault(body[-2:] + t[len(body) :], set()).add(len(body))
        #: The lengths of the tokens that end in given two letters (and a word's end), longest first.
        self.lengths = {k: sorted(v, reverse=True) for k, v in lengths.items()}
        pattern = before[0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.ascii_words = re.compile(pattern.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9"), re.ASCII)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = _byte_letters()
        self.edges: dict[tuple[str, int], list[tuple[str, int]] | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.ids_of: dict[str, bytes] = {}
        self.tokens_of: dict[str, str] = {}
        self.older: tuple[dict[str, bytes], dict[str, str]] = {}, {}

    def _parts(self, token: str) -> tuple[str, str] | None:
        """The two symbols whose merge completes ``token``; None if its letters merge into something else."""
        body, end = (token.removesuffix(_END), _END) if token.endswith(_END) else (token, "")
        symbols = [*body[:-1], body[-1] + end]
        parts = ("", "")
        while len(symbols) > 1:
            parts = min(zip(symbols, symbols[1:]), key=lambda p: self.rank.get(p, _NEVER))
            if parts not in self.rank:
                return None
            i = 0
            while i < len(symbols) - 1:
                if (symbols[i], symbols[i + 1]) == parts:
                    symbols[i : i + 2] = ["".join(parts)]
                i += 1
        return parts

    def _edge(self, token: str, side: int) -> list[tuple[str, int]] | None:
        """Symbols that stand at one edge of ``token`` while it forms, each with the rank of the merge that ends it."""
        if (token, side) not in self.edges:
            edge, ends, at = [], _NEVER, token
            while at:
                edge.append((at, ends))
                if (parts := self._parts(at)) is None:
                    edge = None
                    break
                ends, at = self.rank.get(parts), parts[side]
            self.edges[token, side] = edge and edge[::-1]
        return self.edges[token, side]

    def _may_follow(self, last: str, token: str) -> bool:
        """Whether no merge crosses the border between ``last`` (empty: the word's start) and ``token``.

        Merges happen in order of rank, so the symbols on both sides of the
        border are walked through in that order.
        """
        right = self._edge(token, 0)
        if right is None or not last:
            return right is not None
        left = self._edge(last, 1)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            crossing = self.rank.get((a, b), _NEVER)
            if crossing < a_ends and crossing <= b_ends and crossing < _NEVER:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _last_token(self, word: str, end: int, states: list[str], suffix: str) -> str:
        lengths = self.lengths.get(word[max(0, end - 2) : end] + suffix, ())
        for n in chain(lengths, (1,)) if end > 1 else (1,):
            start = end - n
            if start >= 0 and (token := word[start:end] + suffix) in self.ids:
                pair = (states[start], token)
                if (fits := self.fits.get(pair)) is None:
                    fits = self.fits[pair] = self._may_follow(*pair)
                if fits:
                    return token
        raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")

    def _learn(self, new: set[str]) -> None:
        """Walk the trie of the new words depth-first; ``states[i]`` is the last token of the first i letters."""
        spelled = sorted(("".join(map(self.letters.__getitem__, w.encode())), w) for w in new)
        states, previous = [""], ""
        for letters, word in spelled:
            shared = 0
            for a, b in zip(previous, letters):
                if a != b:
                    break
                shared += 1
            del states[min(shared, len(letters) - 1) + 1 :]
            for end in range(len(states), len(letters)):
                states.append(self._last_token(letters, end, states, ""))
            previous = letters[:-1]
            token, end = self._last_token(letters, len(letters), states, _END), len(letters)
            tokens = [token]
            end -= len(token) - len(_END)
            while end:
                tokens.append(states[end])
                end -= len(states[end])
            tokens.reverse()
            self.ids_of[word] = pack(f"<{len(tokens)}I", *map(self.ids.__getitem__, tokens))
            self.tokens_of[word] = " ".join(tokens)

    def _prepare(self, texts: list[list[str]]) -> None:
        """Have the words of all texts encoded; words not met for long are forgotten."""
        if len(self.ids_of) > _CACHE_SIZE:
            self.older = self.ids_of, self.tokens_of
            self.ids_of, self.tokens_of, self.fits = {}, {}, {}
        new: set[str] = set()
        for words in texts:
            new.update(set(words).difference(self.ids_of))
        for w in new.intersection(self.older[0]):
            self.ids_of[w], self.tokens_of[w] = self.older[0][w], self.older[1][w]
        self._learn(new.difference(self.ids_of))

    def split(self, text: str) -> list[str]:
        """Words of a text after composing characters and lower-casing each on its own."""
        if text.isascii():
            return self.ascii_words.findall(text.lower())
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.words.findall(text)

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[bytes, str]]:
        """(ids as little-endian 32-bit numbers, their tokens joined by spaces) of each whole text.

        Texts are taken together up to ``_TOGETHER`` characters, so that their words share one trie.
        """
        parts, size = [], 0
        for text in texts:
            # Special tokens stand at the odd places.
            pieces = self.specials.split(text) if self.specials else [text]
            parts.append([p if i % 2 else self.split(p) for i, p in enumerate(pieces)])
            size += len(text)
            if size > _TOGETHER:
                yield from self._joined(parts)
                parts, size = [], 0
        yield from self._joined(parts)

    def _joined(self, texts: list[list[str | list[str]]]) -> Iterator[tuple[bytes, str]]:
        self._prepare([words for text in texts for words in text[::2]])
        for text in texts:
            ids, tokens = [], []
            for i, part in enumerate(text):
                if i % 2:
                    ids.append(pack("<I", self.special[part]))
                    tokens.append(part)
                else:
                    ids.extend(map(self.ids_of.__getitem__, part))
                    tokens.extend(map(self.tokens_of.__getitem__, part))
            yield b"".join(ids), " ".join(tokens)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """One encoder per process, so that later tasks find the words of earlier ones."""
    return Encoder(vocabulary)


def encode(text: Column, vocabulary: str) -> Column:
    """Struct (ids, decoded) of a whole text.

    ``ids`` packs the token ids as little-endian unsigned 32-bit numbers and
    ``decoded`` is what they decode to: the vocabulary has no decoder of its
    own, so that is its tokens joined by spaces. Null counts as empty and
    gives no ids.
    """

    @F.pandas_udf("ids binary, decoded string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(vocabulary)
        return pd.DataFrame(list(encoder.encode(t or "" for t in texts)), columns=["ids", "decoded"])

    return encoded(text)
