"""Byte-pair encoding by a deterministic automaton over tokens, and decoding.

Two tokens may follow each other in an encoding exactly if no merge would have
joined pieces across their border first.  The automaton has a state per last
token and an arc for every token that may follow.  It is compiled merge by
merge: the gadget of merge (a, b) -> ab adds the arcs of the new token ab, and
cuts every arc on which a piece a would meet a piece b while both still stand.
Arcs are kept as the gadgets' small tables and written out when first taken,
since most of the 50,000 x 50,000 arcs of a vocabulary never occur.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
import os
import re
from collections.abc import Iterable
from itertools import chain

import regex
from pyspark.sql import DataFrame

from giftledger.llm.texts import map_texts

#: The split pattern that byte-level BPE vocabularies of this kind are built with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
CACHED_ARCS = 1_000_000
KEPT_LENGTH = 40


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenAutomaton:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        letters = byte_letters()
        vocab = loaded["model"]["vocab"]
        self.labels: dict[int, bytes] = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.tokens = {label: i for i, label in self.labels.items()}
        self.merge: dict[tuple[int, int], int] = {}
        #: Pieces at a token's right and left edge, outermost first, with the rank of the merge that used them up.
        self.right: dict[int, list[tuple[int, float]]] = {i: [(i, math.inf)] for i in self.labels}
        self.left: dict[int, list[tuple[int, float]]] = {i: [(i, math.inf)] for i in self.labels}
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in loaded["model"]["merges"]):
            self._add_gadget(rank, vocab[a], vocab[b], vocab[a + b])
        #: For every text that a token starts with, the longest token that this text starts with.
        self.starts: dict[bytes, int | None] = {b"": None}
        self.shorter: dict[int, int | None] = {}
        for label in sorted(self.tokens):
            for end in range(1, len(label) + 1):
                if (start := label[:end]) not in self.starts:
                    self.starts[start] = self.tokens.get(start, self.starts[start[:-1]])
            self.shorter[self.tokens[label]] = self.starts[label[:-1]]
        self.special = {t["content"]: t["id"] for t in loaded.get("added_tokens", [])}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        self.sizes = {i: len(label) for i, label in self.labels.items()}
        self.names = {i: str(i) for i in self.labels}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._split = regex.compile(SPLIT)
        self._arcs: dict[tuple[int, int], bool] = {}
        self._run = regex.compile(r"\s ")
        self._words: dict[str, tuple[int, ...]] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}

    def _add_gadget(self, rank: int, a: int, b: int, joined: int) -> None:
        self.merge[a, b] = rank
        self.right[joined] = [(joined, math.inf), (b, rank), *self.right[b][1:]]
        self.left[joined] = [(joined, math.inf), (a, rank), *self.left[a][1:]]

    def arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that led to ``state``."""
        if (known := self._arcs.get((state, token))) is None:
            merge = self.merge
            known = not any(
                (rank := merge.get((x, y))) is not None and rank < x_used and rank <= y_used
                for x, x_used in self.right[state] for y, y_used in self.left[token])
            if len(self._arcs) >= CACHED_ARCS:
                self._arcs.clear()
            self._arcs[state, token] = known
        return known

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The one path of the automaton that spells the word.

        Takes the longest token first; where no arc leads on, shortens the
        token or steps back.  A place found to be a dead end is not tried again.
        """
        starts, arcs, sizes, shorter = self.starts, self._arcs, self.sizes, self.shorter
        size = len(word)
        path: list[int] = []
        at, state, dead = 0, None, set()
        token = self.tokens.get(word)
        while at < size:
            if token is None:
                end = at + 4
                if word[at:end] in starts:
                    while end < size and word[at:end + 1] in starts:
                        end += 1
                else:
                    end = at + 3
                    while word[at:end] not in starts:
                        end -= 1
                token = starts[word[at:end]]
            while token is not None:
                end = at + sizes[token]
                if end not in dead:
                    follows = state is None or arcs.get((state, token))
                    if follows or follows is None and self.arc(state, token):
                        break
                token = shorter[token]
            if token is not None:
                path.append(token)
                at, state, token = end, token, None
            while token is None and at < size and end != at:
                dead.add(at)
                last = path.pop()
                at -= sizes[last]
                state, token = path[-1] if path else None, shorter[last]
        return tuple(path)

    def _spell(self, text: str) -> tuple[int, ...]:
        """Split a text into words and encode each; frequent words are kept."""
        pieces, out = self._pieces, []
        for piece in self._split.findall(text):
            if (ids := pieces.get(piece)) is None:
                ids = self.encode_word(piece.encode())
                if len(piece) <= KEPT_LENGTH:
                    if len(pieces) >= CACHED_WORDS:
                        pieces.clear()
                    pieces[piece] = ids
            out.extend(ids)
        return tuple(out)

    def _ids(self, text: str) -> list[int]:
        """Ids of a text without special tokens.

        A single space before other characters always starts a word, so texts
        are cut there first, which is much faster than the split pattern.
        Runs of white space can reach across such cuts and go the plain way.
        """
        if self._run.search(text):
            return list(self._spell(text))
        first, *chunks = text.split(" ")
        words = self._words
        if len(words) >= CACHED_WORDS:
            words.clear()
        new = set(chunks).difference(words)
        for chunk in new:
            words[chunk] = self._spell(" " + chunk)
        ids = list(chain(self._spell(first), chain.from_iterable(map(words.__getitem__, chunks))))
        for chunk in new:
            if len(chunk) > KEPT_LENGTH:
                del words[chunk]
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; a special token's own text becomes that token."""
        out, start = [], 0
        for m in self._special.finditer(text):
            out += [*self._ids(text[start:m.start()]), self.special[m[0]]]
            start = m.end()
        return out + self._ids(text[start:]) if out else self._ids(text[start:])

    def decode(self, ids: Iterable[int]) -> str:
        """The text spelled by the arcs' labels; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def compiled(definition: str) -> TokenAutomaton:
    """The automaton of a tokenizer file's content, built once per process."""
    return TokenAutomaton(definition)


def read_definition(path: str | None = None) -> str:
    """Content of a byte-level BPE file; default: ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _mapped(docs: DataFrame, text_col: str, definition: str, row, fields: str, keep: list[str] | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(texts: Iterable[bytes]) -> list[tuple]:
        automaton = compiled(shared.value)
        return [row(automaton, automaton.encode(t.decode("utf-8", "replace"))) for t in texts]

    return map_texts(docs, text_col, run, fields, keep)


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``ids``, the token ids of each whole text, and ``decoded``, their text.

    A null or empty text has no tokens and decodes to the empty text.
    """
    return _mapped(docs, text_col, definition, lambda a, ids: (ids, a.decode(ids)),
                   "ids array<int>, decoded string", keep)


def encoding_digests(docs: DataFrame, definition: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``n_tokens`` and SHA-256 digests of the ids (decimal, comma-joined) and of the decoded text.

    For comparing encodings of a large corpus without storing them.
    """

    def digests(a: TokenAutomaton, ids: list[int]) -> tuple:
        listed = ",".join(map(a.names.__getitem__, ids))
        return (len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(a.decode(ids).encode()).hexdigest())

    return _mapped(docs, text_col, definition, digests,
                   "n_tokens long, ids_sha256 string, decoded_sha256 string", keep)
