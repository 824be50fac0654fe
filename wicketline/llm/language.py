"""Language identification by prediction by partial matching over byte contexts.

For every language, labelled texts give counts of each byte after its last two, last one and
no bytes. A byte that its longest context has seen costs -log2 of its share there; any other
byte costs an escape and is looked up in the next shorter context. The counts are frozen
after training, so a text's code length in each language is exact and doesn't depend on the
order of texts. The language with the shortest code wins.

Counts are gathered from every labelled text and summed by Spark. The model that goes to the
tasks is bounded by the 2^24 possible three-byte strings per language and is far smaller in
practice, as texts use few of them.

Defined results for odd input: a text that is null or has no letter gets no language. Texts
without a language label, and labels without a text, teach nothing. If nothing can be learned,
no text gets a language. Ties go to the language that sorts first. Repeated rows count
as often as they come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.llm.vectors import pieces

UNKNOWN = "und"
SPACE = 32


def _codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the two before it as one number; texts begin after spaces."""
    before = np.empty((2, len(data)), np.int32)
    for back in (1, 2):
        before[back - 1, back:] = data[:-back] if len(data) > back else 0
        before[back - 1, :back] = SPACE
    starts = offsets[:-1][np.diff(offsets) > 0]
    before[:, starts] = SPACE
    second = starts[np.diff(offsets)[np.diff(offsets) > 0] > 1] + 1
    before[1, second] = SPACE
    return (before[1] << 16) | (before[0] << 8) | data


def count_strings(labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each language has each three-byte string: (lang, code, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, int] = {}
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            of_row = np.array([langs.setdefault(x, len(langs)) for x in batch.column("lang").to_pylist()], np.int64)
            for row, data, offsets in pieces(batch.column("text")):
                language = np.repeat(of_row[row : row + len(offsets) - 1], np.diff(offsets))
                found, n = np.unique((language << 24) | _codes(data, offsets), return_counts=True)
                keys, where = np.unique(np.concatenate([keys, found]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        names = np.array(list(langs), object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[keys >> 24] if len(keys) else [], pa.string()), pa.array(keys & 0xFFFFFF), pa.array(counts)],
            ["lang", "code", "n"],
        )

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(lang).alias("lang"), F.lower(text).alias("text"))
    return rows.mapInArrow(run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


class Model:
    """Code lengths of every byte after every seen context, for all languages at once."""

    def __init__(self, langs: list[str], lang: np.ndarray, code: np.ndarray, n: np.ndarray):
        self.langs = langs
        one = np.zeros((len(langs), 1 << 16))
        np.add.at(one, (lang, code & 0xFFFF), n)
        contexts = np.unique(code >> 8)
        # Context numbers: 256 for the last byte alone, then one for each seen pair of bytes.
        self.context = np.arange(1 << 16, dtype=np.int32) & 0xFF
        self.context[contexts] = 256 + np.arange(len(contexts))
        two = np.zeros((len(langs), len(contexts), 256), np.float32)
        np.add.at(two, (lang, self.context[code >> 8] - 256, code & 0xFF), n)
        one = one.reshape(len(langs), 256, 256)
        shorter = self._costs(one.sum(1)[:, None, :], np.full((len(langs), 1, 256), 8.0))
        shorter = self._costs(one, shorter)
        longer = self._costs(two, shorter[:, contexts & 0xFF])
        table = np.concatenate([shorter, longer], 1).reshape(len(langs), -1)
        self.costs = np.ascontiguousarray(table.T, dtype=np.float32)

    @staticmethod
    def _costs(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Bits per byte in each context; unseen bytes escape to the shorter context."""
        total = counts.sum(-1, keepdims=True)
        kinds = (counts > 0).sum(-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.log2(total + kinds) - np.log2(counts)
            escape = np.where(total > 0, np.log2(total + kinds) - np.log2(kinds), 0.0)
        return np.where(counts > 0, own, escape + shorter)

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text in each language."""
        codes = _codes(data, offsets)
        at = (self.context[codes >> 8].astype(np.int64) << 8) | (codes & 0xFF)
        out = np.zeros((len(offsets) - 1, len(self.langs)))
        full = np.flatnonzero(np.diff(offsets) > 0)
        if len(full):
            for i in range(len(self.langs)):
                out[full, i] = np.add.reduceat(self.costs[:, i][at], offsets[full], dtype=np.float64)
        return out


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model | None:
    """Fit the model to every labelled text; None if there is none."""
    counts = count_strings(labelled, text, lang).toArrow()
    if not counts.num_rows:
        return None
    langs = sorted(set(counts["lang"].to_pylist()))
    number = {name: i for i, name in enumerate(langs)}
    of_row = np.array([number[x] for x in counts["lang"].to_pylist()])
    return Model(langs, of_row, counts["code"].to_numpy(), counts["n"].to_numpy())


def predict(docs: DataFrame, model: Model | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score``, the chosen language's posterior share."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.when(F.col(text).rlike(r"\p{L}"), F.lower(text)).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("_text")
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for row, data, offsets in pieces(texts) if model else ():
                bits = model.bits(data, offsets)
                best = bits.argmin(1)
                share = 1 / np.exp2(np.minimum(0, bits.min(1, keepdims=True) - bits)).sum(1)
                known = np.diff(offsets) > 0
                at = row + np.flatnonzero(known)
                names[at] = np.array(model.langs, object)[best[known]]
                scores[at] = share[known]
            columns = [batch.column(n) for n in keep] + [pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "lang_pred", "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kinds}, lang_pred string, score double")
