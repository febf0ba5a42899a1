"""Document quality: text measures and a short-circuit cascade of rejection rules.

Each rule rejects a document by one property of its text. Rules differ widely in
cost (a character count against a search for repeated word windows) and in how
many documents they reject, so ``order_rules`` times every rule and measures its
rejection rate on a sample, and the cascade runs them by rejections per second of
work. A rule runs only on documents that all earlier rules passed. The order
changes the running time, never the result: a rejection is named after the first rule
in ``RULES`` that rejects.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrace.llm.columns import let, words

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
# Documents timed and tested to order the rules.
SAMPLE_ROWS = 2000
# Times that each rule reads the sample, so that its own work outweighs the start of a job.
REPEATS = 3


def repeated_window_words(word_list: Column, width: int = 3) -> Column:
    """Words inside ``width``-word windows that occur at least twice in the text, the
    first occurrence included. Windows are compared by 64-bit hash."""

    def covered(h: Column) -> Column:
        """Most texts repeat no window and end at the distinct count."""
        numbered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        starts = let(numbered, lambda s: F.transform(
            F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])),
            lambda x: x["i"]))
        inside = let(starts, lambda p: F.size(F.array_distinct(F.flatten(
            F.transform(p, lambda i: F.array(*[i + k for k in range(width)]))))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(inside)

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))

    return let(let(word_list, windows), covered).cast("bigint")


def filled_lines(text: Column) -> Column:
    """Lines (split at ``\\n``) that hold a word."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def n_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(filled_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


# What the rules look at, each as an expression of the text. Symbols are counted by
# their share of words, repeats by lines and by three-word windows.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda t: F.size(words(t)).cast("bigint"),
    "word_chars": lambda t: F.length(F.array_join(words(t), "")).cast("bigint"),
    "n_symbols": lambda t: F.regexp_count(t, F.lit(SYMBOLS)).cast("bigint"),
    "n_dup_lines": n_repeated_lines,
    "n_repeat_words": lambda t: repeated_window_words(words(t)),
    "n_lines": lambda t: (F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit(""))) + 1).cast("bigint"),
    "n_capital_pairs": lambda t: F.regexp_count(t, F.lit(r"\p{Lu}\p{Lu}")).cast("bigint"),
}


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds every measure (bigint) as a column, 0 for a null or empty text apart from
    n_lines, which is 1. Columns of these names are replaced."""
    t = F.coalesce(F.col(text), F.lit(""))
    # the word list is made once for the three measures that read it
    w = F.col("_words")
    own = {name: f(t) for name, f in MEASURES.items()} | {
        "n_words": F.size(w).cast("bigint"), "word_chars": F.length(F.array_join(w, "")).cast("bigint"),
        "n_repeat_words": repeated_window_words(w)}
    return docs.withColumn("_words", words(t)).withColumns(own).drop("_words")


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects(m)`` is true, where ``m(name)`` is a measure."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


RULES = (
    Rule("few_words", lambda m: m("n_words") < MIN_WORDS),
    Rule("repeated_windows", lambda m: m("n_repeat_words") * 100 > m("n_words") * 50),
    Rule("symbols", lambda m: m("n_symbols") * 10 > m("n_words") * 3),
    Rule("capitals", lambda m: m("n_capital_pairs") > m("n_words")),
    Rule("repeated_lines", lambda m: (m("n_dup_lines") > 1) & (m("n_dup_lines") * 10 > m("n_lines") * 3)),
)


def measured_on_demand(text: Column) -> Callable[[str], Column]:
    """Measures computed where a rule asks for them, so that rules which do not run cost nothing."""
    t = F.coalesce(text, F.lit(""))
    return lambda name: MEASURES[name](t)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> list[Rule]:
    """The rules by rejections per second of work on a sample of about ``sample_rows``
    documents, best first. An empty table keeps the given order."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select(text).sample(min(1.0, sample_rows / total), seed).persist()
    repeated = sample.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def run(rejects: Column) -> tuple[int, float]:
        """Rejected rows and the seconds of a second run, when the code is compiled."""
        job = repeated.agg(F.count_if(rejects))
        job.collect()
        began = time.perf_counter()
        return job.first()[0], time.perf_counter() - began

    try:
        idle = run(F.length(text) < 0)[1]
        gain = {}
        for rule in rules:
            rejected, seconds = run(rule.rejects(measured_on_demand(F.col(text))))
            gain[rule.name] = rejected / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def first_rejection(measure: Callable[[str], Column], rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects, null if none does. Later rules are not
    evaluated once one has rejected."""
    verdict = F.when(rules[0].rejects(measure), F.lit(rules[0].name))
    for rule in rules[1:]:
        verdict = verdict.when(rule.rejects(measure), F.lit(rule.name))
    return verdict


def judge_quality(docs: DataFrame, rules: Sequence[Rule] | None = None, text: str = "text",
                  out: str = "rejected_by", measured: bool = False) -> DataFrame:
    """Adds ``out``: the rule that rejects each document, null for documents to keep.

    With ``measured``, the columns that ``measure_text`` added are read instead of the
    text. Null and empty texts have no words and are rejected. Repeated rows get the
    same verdict each; every other column passes through (``out`` replaces one of its
    name).
    """
    ordered = list(rules) if rules is not None else order_rules(docs, text=text)
    measure = F.col if measured else measured_on_demand(F.col(text))
    named = sorted(ordered, key=lambda r: RULES.index(r) if r in RULES else len(RULES))
    return docs.withColumn(out, F.when(first_rejection(measure, ordered).isNotNull(), first_rejection(measure, named)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    return docs.where(first_rejection(measured_on_demand(F.col("text")), order_rules(docs)).isNull())


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Text measures and the verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    judged = judge_quality(measure_text(docs), order_rules(docs), measured=True)
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")
