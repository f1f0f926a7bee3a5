"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so that a policy (a named, versioned set of
rules) is a bit mask: changing it, or asking what a rule alone removes, reads
the narrow ledger and never the texts.

Odd input: null and blank texts have no words and fail ``few_words``. Repeated
rows and rows with a null key are measured like any other; an empty table gives
an empty ledger. Only the key and the text are read, so other columns, whatever
their names, do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.words import GAP, word_array

WINDOW = 5
MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts",
]


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements; ``bit`` never changes once published."""

    name: str
    bit: int
    fails: str


RULES = (
    Rule("few_words", 0, "n_words < 10"),
    Rule("repeated_windows", 1, "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", 2, "10 * n_symbols > n_words"),
    Rule("capitals", 3, "10 * n_capitals > 3 * word_chars"),
    Rule("shouting", 4, "10 * n_shouts > 3 * n_words"),
    Rule("repeated_lines", 5, "2 * n_dup_lines > n_lines"),
    Rule("word_length", 6, "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

#: Policy versions: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "capitals", "shouting", "repeated_lines", "word_length"),
}


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and the measurements of its whole text, as long.

    ``n_repeat_words`` counts the words that lie in a window of five words found
    at least twice in the text. Windows are compared by 64-bit hashes.
    """
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text")).select(
        key,
        word_array(F.col("_text")).alias("_words"),
        lines.alias("_lines"),
        F.length(F.regexp_replace("_text", GAP, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("_text", r"\P{Lu}++", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace("_text", r"[^!]++", "")).cast("long").alias("n_shouts"),
    )
    hashed = counted.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    ).drop("_words", "_lines")
    at = lambda i: [F.get("_hashes", i + k) for k in range(WINDOW)]
    windows = F.when(
        F.col("n_words") > WINDOW,
        F.transform(F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")), lambda i: F.xxhash64(*at(i))),
    )
    windowed = hashed.withColumn("_windows", windows).drop("_hashes")
    # Only texts with a repeated window have theirs sorted, to find where the equal ones start.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = windowed.withColumn("_placed", F.when(repeats, placed)).drop("_windows")
    same = lambda x, k: (F.get("_placed", k - 1)["h"] == x["h"]) | (F.get("_placed", k + 1)["h"] == x["h"])
    twice = F.filter("_placed", lambda x, k: F.coalesce(same(x, k), F.get("_placed", k - 1)["h"] == x["h"], F.lit(False)))
    starts = ordered.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("_placed")
    newly = F.transform(
        "_starts",
        lambda x, k: F.when(k == 0, F.lit(WINDOW)).otherwise(F.least(F.lit(WINDOW), x - F.get("_starts", k - 1))),
    )
    covered = F.aggregate(newly, F.lit(0).cast("long"), lambda total, x: total + x)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).select(key, *MEASURES)


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measurements and ``failed``: a bigint with the bit of every rule that the document fails."""
    bits: Column = F.lit(0).cast("long")
    for r in rules:
        bits = bits.bitwiseOR(F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, key, text).withColumn("failed", bits)


def mask(policy: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    by_name = {r.name: r.bit for r in rules}
    return sum(1 << by_name[name] for name in policy)


def rejected(policy: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) != 0


def ablation(entries: DataFrame, policy: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    One pass over the ledger's bits; the result has one row per rule.
    """
    chosen = [r for r in rules if r.name in policy]
    failing = F.col("failed").bitwiseAND(F.lit(mask(policy, rules)))
    row = entries.agg(
        *(F.count_if(F.col("failed").bitwiseAND(F.lit(1 << r.bit)) != 0).alias(f"f{r.bit}") for r in chosen),
        *(F.count_if(failing == (1 << r.bit)).alias(f"o{r.bit}") for r in chosen),
    )
    per_rule = F.array(
        *(F.struct(F.lit(r.name).alias("rule"), F.col(f"f{r.bit}").alias("n_failed"), F.col(f"o{r.bit}").alias("n_only")) for r in chosen)
    )
    return row.select(F.inline(per_rule))
