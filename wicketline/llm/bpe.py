"""Byte-pair encoding by backtracking over longest matches, and decoding by offset table.

An Aho-Corasick automaton finds the longest token at every position of a word in one pass.
The encoder walks from token to token; a token may follow another only if the merge rules
would leave exactly these two from their joined text. Where no token fits, it steps back and
tries the next shorter one. The first path that reaches the end is the merge result, found
in time linear in the word's length.

Decoding gathers the tokens' texts from one table of bytes and offsets.

The vocabulary file is a tokenizer JSON file of the kind "BPE with word ends": texts are
normalised to NFC and lower case and split into letter runs, single digits and symbol runs.
What a letter is follows the Unicode version of the installed ``regex`` package.
Decoded texts are the tokens joined by one space, as such a file defines no other decoder.

Defined results for odd input: a null text is encoded like an empty one, to no tokens, which
decode to an empty text. Every other column is passed on untouched, save that columns named
like the outputs are replaced.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_END = "</w>"
# In the automaton's alphabet, the last byte of a word is shifted by this much.
LAST = 0x1000
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACES = regex.compile(r"\p{White_Space}+")
CONTROLS = re.compile("[\x1c-\x1f]")
CACHED_WORDS = 300_000
CACHED_CHUNKS = 400_000
ROWS_OUT = 500


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Encoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.rank: dict[int, int] = {}
        forms: dict[str, str] = {}
        for letter in self.letters:
            forms[letter] = letter
            forms[letter + WORD_END] = chr(ord(letter) + LAST)
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            token = vocab[left + right]
            forms[left + right] = forms[left] + forms[right]
            self.parts[token] = (vocab[left], vocab[right])
            self.merged[vocab[left], vocab[right]] = token
            self.rank[token] = rank
        self.ids = {form: vocab[text] for text, form in forms.items() if text in vocab}
        self.length = {token: len(form) for form, token in self.ids.items()}
        self.shorter: dict[int, int | None] = {}
        self.automaton = ahocorasick.Automaton()
        for form, token in self.ids.items():
            self.automaton.add_word(form, (len(form), token))
            self.shorter[token] = next((self.ids[form[:n]] for n in range(len(form) - 1, 0, -1) if form[:n] in self.ids), None)
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        size = max([*vocab.values(), *self.special.values()]) + 1
        texts = [""] * size
        for text, token in [*vocab.items(), *self.special.items()]:
            texts[token] = text
        # Two tables in one: a token with the space after it, and the last token of a text.
        self.size = size
        self.texts = pa.array([t + " " for t in texts] + texts, pa.large_string())

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens leaves exactly these two.

        Merges beside the boundary are undone, latest first. If the two tokens then facing each
        other have a merge that ranks before the one undone last, it would have come first.
        """
        key = (left, right)
        known = self.fits.get(key)
        if known is not None:
            return known
        undone = float("inf")
        while True:
            across = self.merged.get((left, right))
            if across is not None and self.rank[across] < undone:
                fits = False
                break
            of_left, of_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if of_left < 0 and of_right < 0:
                fits = True
                break
            if of_left > of_right:
                undone, left = of_left, self.parts[left][1]
            else:
                # Equal merges are made from left to right, so one across the boundary comes first.
                undone, right = of_right + 1, self.parts[right][0]
        self.fits[key] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-split word."""
        letters = self.letters
        form = [letters[b] for b in word.encode()]
        form[-1] = chr(ord(form[-1]) + LAST)
        form = "".join(form)
        whole = self.ids.get(form)
        if whole is not None:
            return [whole]
        longest = [0] * len(form)
        reach = [0] * len(form)
        for end, (length, token) in self.automaton.iter(form):
            start = end - length + 1
            if length > reach[start]:
                reach[start], longest[start] = length, token
        path: list[int] = []
        dead = bytearray(len(form) + 1)
        at, token = 0, longest[0]
        while True:
            while token is not None:
                end = at + self.length[token]
                if not dead[end] and (not path or self.compatible(path[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:
                dead[at] = 1
                token = path.pop()
                at -= self.length[token]
                continue
            path.append(token)
            at = end
            if at == len(form):
                return path
            token = longest[at]

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids, as 32-bit integers, of a text without white space."""
        # Lower-casing goes letter by letter: a capital sigma never becomes a final one.
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        out = []
        for word in SPLIT.findall(chunk):
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) >= CACHED_WORDS:
                    self.words.clear()
                ids = self.words[word] = np.array(self.encode_word(word), np.int32).tobytes()
            out.append(ids)
        return b"".join(out)

    def _plain(self, text: str) -> bytes:
        # str.split also parts words at four control characters, which are symbols here.
        chunks = SPACES.split(text) if CONTROLS.search(text) else text.split()
        known = self.chunks
        try:
            return b"".join([known[chunk] for chunk in chunks])
        except KeyError:
            pass
        out = []
        for chunk in chunks:
            ids = known.get(chunk)
            if ids is None:
                if len(known) >= CACHED_CHUNKS:
                    known.clear()
                ids = known[chunk] = self.encode_chunk(chunk)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the special tokens' strings become their ids."""
        if "<|" not in text or self.split_special is None:
            return np.frombuffer(self._plain(text), np.int32)
        parts = self.split_special.split(text)
        out = [
            np.array([self.special[p]], np.int32).tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts)
        ]
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of several id lists, given as one array and each list's range in it."""
        lengths = np.diff(offsets)
        at = ids.astype(np.int64)
        at[offsets[1:][lengths > 0] - 1] += self.size
        gathered = self.texts.take(pa.array(at))
        bounds = np.frombuffer(gathered.buffers()[1], np.int64)[: len(at) + 1] if len(at) else np.zeros(1, np.int64)
        data = gathered.buffers()[2] if len(at) else pa.py_buffer(b"")
        return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(bounds[offsets].copy()), data)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def read_vocabulary(path: str) -> str:
    """The definition held in a tokenizer JSON file on the machine that starts the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _with(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in docs.schema.fields if f.name != name] + [T.StructField(name, kind)])


def _numbered(docs: DataFrame) -> DataFrame:
    """Columns named by number, as those that go to Python may not have dots in their names."""
    return docs.select(*[F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(docs.columns)])


def encode(docs: DataFrame, definition: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema, given = _with(docs, into, T.ArrayType(T.IntegerType(), False)), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                ids = [coder.encode(t.as_py() or "") for t in part.column(given.index(text))]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
                kept = [(n, c) for n, c in zip(given, part.columns) if n != into]
                yield pa.RecordBatch.from_arrays([c for _, c in kept] + [column], [n for n, _ in kept] + [into])

    return _numbered(docs).mapInArrow(run, schema)


def decode(docs: DataFrame, definition: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that every list of token ids stands for; a null list gives an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema, given = _with(docs, into, T.StringType()), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                lists = part.column(given.index(ids))
                lengths = np.array(lists.value_lengths().fill_null(0), np.int64)
                flat = np.array(lists.flatten(), np.int32)
                column = coder.decode(flat, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)).cast(pa.string())
                kept = [(n, c) for n, c in zip(given, part.columns) if n != into]
                yield pa.RecordBatch.from_arrays([c for _, c in kept] + [column], [n for n, _ in kept] + [into])

    return _numbered(docs).mapInArrow(run, schema)
