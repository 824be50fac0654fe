"""Fill-in-the-middle: texts cut in three at code points, the middle moved to the end.

Cuts are drawn in code points but made in bytes. The bytes of many texts are read as 64-bit words
of eight bytes. Arithmetic on whole words marks each byte that ends a code point; a bit count per
word and its running sum tell in which word the k-th code point ends, and a multiplication that
adds up the marks within a word tells at which byte. No text is decoded or walked through.

The draws come from a hash of the seed and the document's key, so a rerun cuts alike.

Defined results for odd input: a null text is an empty one, and stays plain like every text that
holds a marker; a null key is an empty one; an empty table gives an empty one. A column named like
the output is replaced; all others are passed on untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wicketline.llm.vectors import pieces

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

HIGH = np.uint64(0x8080808080808080)
ONES = np.uint64(0x0101010101010101)
BYTE, TOP = np.uint64(8), np.uint64(56)

RESULT = T.StructType([
    T.StructField("units", T.LongType()), T.StructField("form", T.StringType()),
    T.StructField("prefix_units", T.LongType()), T.StructField("middle_units", T.LongType()),
    T.StructField("output", T.StringType()),
])


class CodePoints:
    """Counts and finds code points in UTF-8 bytes, eight bytes at a time."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        # A byte continues a code point if its top bits are 10; bit 6 is moved up beside bit 7.
        starts = ~(words & ~(words << np.uint64(1))) & HIGH
        # A byte ends a code point if the next one starts another.
        self.ends = starts[:-1] >> BYTE | (starts[1:] & np.uint64(0x80)) << TOP
        self.upto = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many code points end before each byte position."""
        word, byte = np.divmod(at, 8)
        low = (np.uint64(1) << (byte.astype(np.uint64) * BYTE)) - np.uint64(1)
        return self.upto[word] + np.bitwise_count(self.ends[word] & low)

    def after(self, count: np.ndarray) -> np.ndarray:
        """The byte position just behind the first ``count`` code points."""
        word = np.maximum(np.searchsorted(self.upto, count, "left") - 1, 0)
        rank = (count - self.upto[word]).astype(np.uint64)
        # Byte j of the product holds the number of marks in bytes 0 to j.
        sums = (self.ends[word] >> np.uint64(7)) * ONES
        reached = np.bitwise_count((sums | HIGH) - rank * ONES & HIGH)
        return np.where(count > 0, word * 8 + 9 - reached.astype(np.int64), 0)


def _draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the hash of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def transform(
    docs: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20, key: str = "doc_id",
    text: str = "text", into: str = "infill",
) -> DataFrame:
    """Add ``into``: the text's code points, form, lengths of prefix and middle, and output.

    ``share`` percent of the texts are cut, ``suffix_first`` percent of these with the suffix
    first. Lengths are null where the text stays plain.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    one, two, three, four = _draws(F.col(key), seed)
    plain = (whole == "") | (three % 100 >= share)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(whole, F.lit(marker))
    form = F.when(plain, PLAIN).when(four % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    kept = [f for f in docs.schema.fields if f.name != into]
    schema = T.StructType([*kept, T.StructField(into, RESULT)])
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, texts, forms, ones, twos = batch.columns
            forms = np.array(forms.to_pylist(), object)
            draws = [np.asarray(c) for c in (ones, twos)]
            for row, data, offsets in pieces(texts):
                size = len(offsets) - 1
                own = slice(row, row + size)
                points = CodePoints(data)
                first = points.before(offsets)
                units = np.diff(first)
                cuts = np.sort([d[own] % (units + 1) for d in draws], axis=0)
                a, b = (np.where(c > 0, points.after(first[:-1] + c), offsets[:-1]) for c in cuts)
                raw, out = data.tobytes(), []
                for start, i, j, end, form in zip(offsets[:-1].tolist(), a.tolist(), b.tolist(), offsets[1:].tolist(), forms[own]):
                    if form == PLAIN:
                        out.append(raw[start:end])
                    elif form == PREFIX_FIRST:
                        out.append(b"".join((marks[0], raw[start:i], marks[1], raw[j:end], marks[2], raw[i:j])))
                    else:
                        out.append(b"".join((marks[1], raw[j:end], marks[0], raw[start:i], marks[2], raw[i:j])))
                uncut = forms[own] == PLAIN
                result = pa.StructArray.from_arrays(
                    [
                        pa.array(units), pa.array(forms[own], pa.string()), pa.array(cuts[0], mask=uncut),
                        pa.array(cuts[1] - cuts[0], mask=uncut), pa.array(out, pa.binary()).view(pa.string()),
                    ],
                    RESULT.names,
                )
                yield pa.RecordBatch.from_arrays([c.slice(row, size) for c in columns] + [result], schema.names)

    # The columns go in by number, so that their names may clash or hold dots.
    inputs = [*[F.col(f"`{f.name}`") for f in kept], whole, form, one, two]
    return docs.select(*[c.alias(f"c{i}") for i, c in enumerate(inputs)]).mapInArrow(run, schema)


def restore(output: Column, form: Column) -> Column:
    """The exact text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    second, third, fourth = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == PREFIX_FIRST, F.concat(second, fourth, third))
        .when(form == SUFFIX_FIRST, F.concat(third, fourth, second))
        .otherwise(output)
    )
