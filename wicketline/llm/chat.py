"""Chat formatting: a finite-state machine over roles and a declarative template.

Conversations go through in the order of their turns. The machine's state is the last role; it
says which roles may come next, and every turn becomes the template's segments, each with a flag
that says whether a model is trained on it. Joined in order, the segments of a conversation's
turns are its formatted text.

A text may hold the template's own control strings. Every control string starts with the same two
characters; in roles and texts a backslash goes between them, and one more if some are there
already, so that a control string in the output is always the template's and ``read`` gets back
the exact roles and texts.

Defined results for odd input: null roles and texts count as empty; rows with equal turns are
ordered by role and text, and null turns come first; a turn that the machine doesn't allow is
formatted like any other, but its ``legal`` is false; the machine goes on from its role. An empty
table gives an empty one. Other columns are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wicketline.llm.ordered import digests, in_order

ROLE, TEXT = "{role}", "{text}"


@dataclass(frozen=True)
class Template:
    """How turns are written, and which may follow each other.

    ``segments`` are written for every turn, in order: control strings, ROLE or TEXT, with the
    roles whose turns are trained on there. ROLE and TEXT need a control string on both sides.
    ``follows`` maps the last role to those that may come next; the key "" is the start.
    """

    segments: tuple[tuple[str, tuple[str, ...]], ...]
    follows: dict[str, tuple[str, ...]] = field(hash=False)
    opener: str = "<|"

    def __post_init__(self) -> None:
        fields = [i for i, (part, _) in enumerate(self.segments) if part in (ROLE, TEXT)]
        controls = [part for part, _ in self.segments if part not in (ROLE, TEXT)]
        apart = all(b - a > 1 for a, b in zip([-1, *fields], [*fields, len(self.segments)]))
        if sorted(self.segments[i][0] for i in fields) != [ROLE, TEXT] or not apart:
            raise ValueError("a template has the role and the text once each, between control strings")
        if len(self.opener) != 2 or self.opener[0] == self.opener[1] or any(not c.startswith(self.opener) for c in controls):
            raise ValueError("every control string starts with the opener, two different characters")
        if any(self.opener in c[2:] or (c != d and d.startswith(c)) for c in controls for d in controls):
            raise ValueError("a control string has the opener only at its start, and starts no other one")


CHAT = Template(
    segments=(
        ("<|im_start|>", ()), (ROLE, ()), ("<|im_sep|>", ()), (TEXT, ("assistant",)), ("<|im_end|>", ()),
    ),
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def render(
    conversations: DataFrame, template: Template = CHAT, key: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per turn: ``key``, ``position`` from 0, ``legal`` and its ``segments`` (text, loss)."""
    first, second = template.opener
    risky = re.compile(f"{re.escape(first)}(\\\\*){re.escape(second)}")
    follows, parts = template.follows, template.segments
    kind = conversations.schema[key].dataType
    segment = T.StructType([T.StructField("text", T.StringType()), T.StructField("loss", T.BooleanType())])
    schema = T.StructType([
        T.StructField("key", kind), T.StructField("position", T.LongType()), T.StructField("legal", T.BooleanType()),
        T.StructField("segments", T.ArrayType(segment)),
    ])

    def safe(value: str) -> str:
        return risky.sub(lambda m: f"{first}{m[1]}\\{second}", value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position = object(), "", 0
        for batch in batches:
            keys, roles, texts = (batch.column(i).to_pylist() for i in range(3))
            positions, legal, written, losses = [], [], [], []
            for owner, who, said in zip(keys, roles, texts):
                if owner != conversation:
                    conversation, state, position = owner, "", 0
                legal.append(who in follows.get(state, ()))
                positions.append(position)
                for part, trained in parts:
                    written.append(safe(who) if part == ROLE else safe(said) if part == TEXT else part)
                    losses.append(who in trained)
                state, position = who, position + 1
            offsets = pa.array(range(0, len(written) + 1, len(parts)), pa.int32())
            values = pa.StructArray.from_arrays([pa.array(written, pa.string()), pa.array(losses, pa.bool_())], ["text", "loss"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(positions, pa.int64()), pa.array(legal, pa.bool_()), pa.ListArray.from_arrays(offsets, values)],
                schema.names,
            )

    rows = conversations.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))],
    )
    return in_order(rows, "key", "turn", "role", "text").drop("turn").mapInArrow(run, schema)


def _plain(value: Column, template: Template) -> Column:
    """A role or text without the backslashes that ``render`` put in."""
    first, second = (f"\\Q{c}\\E" for c in template.opener)
    return F.regexp_replace(value, f"({first}\\\\*)\\\\({second})", "$1$2")


def read(rendered: DataFrame, template: Template = CHAT) -> DataFrame:
    """Turns read back from their formatted text: adds ``formatted``, ``role``, ``text`` and ``trained``.

    ``trained`` is the plain text under the loss flags.
    """
    controls = dict.fromkeys(part for part, _ in template.segments if part not in (ROLE, TEXT))
    written = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    between = F.split(F.col("formatted"), "(?:" + "|".join(f"\\Q{c}\\E" for c in controls) + ")", -1)
    # The n-th field lies behind as many cuts as the template has control strings before it.
    cuts = {part: sum(p in controls for p, _ in template.segments[:i]) for i, (part, _) in enumerate(template.segments)}
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _plain(s["text"], template))
    return (
        rendered.withColumn("formatted", written)
        .withColumn("_between", between)
        .withColumns({name: _plain(F.get("_between", F.lit(cuts[part])), template) for name, part in (("role", ROLE), ("text", TEXT))})
        .withColumn("trained", F.array_join(trained, ""))
        .drop("_between")
    )


def summary(turns: DataFrame) -> DataFrame:
    """Per conversation, from ``read``: digests of its turns, of its trained text, and its length."""
    told = turns.withColumn("turns", F.concat("role", F.lit("\n"), "text", F.lit("\n")))
    return digests(told, "key", "position", ["turns", "trained", "formatted"])
