"""Quality rules as a ledger: measure once, keep one failure bit per rule, decide later.

``ledger`` evaluates every rule once per document and stores the measurements and a bit
mask of failed rules. A policy is a named set of rules; applying another policy, or
asking what a policy would keep without one of its rules, only reads the stored masks.

Defined results for odd input: a null or empty text has no words, so every count is 0 and
only ``few_words`` fails. Rows are judged on their own, so repeated rows and tables with
no rows need no care. Columns of the input stay as they are, except that one named like
the ledger column is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# Rules by bit position. A rule keeps its position for good, so that old masks stay readable.
RULES = ("few_words", "repeated_words", "symbols", "duplicate_lines", "word_length")

# Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols"),
    "strict": RULES,
}


def mask(rules: tuple[str, ...]) -> int:
    """The bit mask of the named rules."""
    return sum(1 << RULES.index(rule) for rule in rules)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, wherever the planner moves the expression."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """Words in windows found twice or more.

    A window is found twice when its 64-bit hash is. Hashes are sorted with their positions, so
    equal windows are neighbours and the cost stays n log n for a very long text.
    """

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]).alias("h"), i.alias("i"))

    def repeated(windows: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(windows, k)["h"] == x["h"], F.lit(False))

        return F.filter(windows, lambda x, k: same(x, k - 1) | same(x, k + 1))

    def covered(starts: Column) -> Column:
        widths = F.transform(
            starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW)))
        )
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), window))
    starts = _let(windows, lambda w: F.sort_array(F.transform(repeated(w), lambda x: x["i"])))
    return F.when(F.size(words) >= WINDOW, _let(starts, covered)).otherwise(0)


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def measures(text: Column) -> Column:
    """All measurements of a text as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(
        F.array_remove(F.split(text, SPACE), ""),
        lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")),
    )
    of_lines = _let(
        lines,
        lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")),
    )
    return _let(
        F.struct(of_words.alias("words"), of_lines.alias("lines")),
        lambda m: F.struct(
            m["words"]["n"].alias("n_words"), _length_without(text, SPACE).alias("word_chars"),
            _length_without(text, f"[^{SYMBOLS}]+").alias("n_symbols"), m["lines"]["n"].alias("n_lines"),
            m["lines"]["dup"].alias("n_dup_lines"), m["words"]["repeated"].alias("n_repeat_words"),
        ),
    )


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _failed(m: Column) -> Column:
    """The mask of the rules that the measurements fail."""
    fails = {
        "few_words": m["n_words"] < 50,
        "repeated_words": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "duplicate_lines": 10 * m["n_dup_lines"] > 3 * m["n_lines"],
        "word_length": (m["n_words"] > 0) & ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    }
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(fails[rule], F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return failed


def ledger(docs: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """Add struct column ``into``: the measurements and ``failed``, the mask of failed rules."""
    found = measures(F.coalesce(F.col(text), F.lit("")))
    return docs.withColumn(
        into, _let(found, lambda m: F.struct(*[m[name].alias(name) for name in MEASURES], _failed(m).alias("failed")))
    )


def passes(policy: str, failed: Column) -> Column:
    """True where none of the policy's rules failed."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledgers: DataFrame, policy: str = "v1", failed: str = "ledger.failed") -> DataFrame:
    """For each rule of a policy: documents failing it, and those only it rejects.

    Documents are first counted per mask (at most 2^rules rows), then the masks are read
    bit by bit, so no rule is evaluated again. An empty table gives zeros.
    """
    of_policy = mask(POLICIES[policy])
    masks = ledgers.groupBy(F.col(failed).bitwiseAND(F.lit(of_policy)).alias("m")).agg(F.count("*").alias("n"))
    totals = masks.agg(
        *[F.coalesce(F.sum(F.when(F.col("m").bitwiseAND(F.lit(mask((r,)))) != 0, F.col("n"))), F.lit(0)).alias(f"f_{r}")
          for r in POLICIES[policy]],
        *[F.coalesce(F.sum(F.when(F.col("m") == mask((r,)), F.col("n"))), F.lit(0)).alias(f"o_{r}")
          for r in POLICIES[policy]],
    )
    rows = F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"f_{r}").alias("failing"), F.col(f"o_{r}").alias("only_this_rule"))
        for r in POLICIES[policy]
    ])
    return totals.select(F.inline(rows))
