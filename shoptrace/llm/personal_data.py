"""Finds and redacts personal data, all in DataFrame expressions.

Exact formats (e-mail and IP addresses, card numbers with a valid check digit,
international phone numbers) are always found. Other writings of the same things,
such as a phone number without its country code, are found by a model:

1. generators with high recall propose spans: anything around an ``@``, any run of
   nine or more digits with separators;
2. gradient-boosted trees score each proposal by its format and the words before it;
3. a proposal is taken if its score passes a threshold, calibrated on held-out
   proposals to ``PRECISION``.

The trees learn from every document of the corpus itself. Exact formats need no model, so
positive cases are exact ones rewritten: phone and card numbers without country code or with
other separators, addresses with accented letters in their domain. Addresses cut short to a
login at a host are negative cases. The fitted trees become one SQL expression, so scoring
needs no rows per proposal and no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrace.llm.columns import let, span_list

# Repetitions are possessive or bounded: Java's matcher recurses on others and would
# overflow its stack on long texts. A look-behind keeps a failed run from being tried
# again at each of its characters.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Characters that end an address.
_AROUND = r"\s@<>()\[\],;:\""
GENERATORS = {
    "address": rf"(?<![^{_AROUND}])[^{_AROUND}]{{1,80}}+@[^{_AROUND}]{{0,79}}[\p{{L}}0-9]",
    "number": r"(?<![0-9])[+(]{0,2}+[0-9](?:[\x20().-]{0,2}+[0-9]){8,18}+(?![0-9])",
}
CONTEXT_WORDS = r"(?i)(tel|phone|call|mobile|fax|card|visa|account|mail|contact|ip|host|server)\W*$"
CONTEXT_CHARS = 20
PRECISION = 0.98


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches that do not overlap, as structs (kind, start, end, value) in order."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern)
    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))
    # (end of the last span, spans so far)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def add(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["gap"])
        end = start + F.length(p["m"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), p["m"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    total = F.aggregate(F.transform(backwards, lambda d, i: F.when(i % 2 == 1, F.get(doubled, d)).otherwise(d)),
                        F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _no_spans() -> Column:
    return F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")


def exact_spans(text: Column) -> Column:
    """Spans in an exact format, by kind as in ``PATTERNS``, then by start."""
    needs = {"email": "@", "ip": ".", "card": "", "phone": "+"}

    def of_kind(kind: str) -> Column:
        spans = F.filter(find_spans(text, PATTERNS[kind], kind), lambda s: _valid(kind, s["value"]))
        return F.when(text.contains(needs[kind]), spans).otherwise(_no_spans())

    # most texts hold none of the characters that every format needs
    return F.when(text.rlike("[0-9@]"), F.concat(*map(of_kind, PATTERNS))).otherwise(_no_spans())


FEATURES = {
    "length": lambda v, before: F.length(v),
    "digits": lambda v, before: F.length(_digits(v)),
    "letters": lambda v, before: F.length(F.regexp_replace(v, "[^A-Za-z]", "")),
    "separators": lambda v, before: F.regexp_count(v, F.lit(r"[\x20().-]")),
    "dots": lambda v, before: F.regexp_count(v, F.lit(r"\.")),
    "dotted_end": lambda v, before: v.rlike(r"@[\p{L}0-9-]+\.[\p{L}0-9.-]+$"),
    "longest_run": lambda v, before: F.array_max(F.transform(F.split(v, "[^0-9]+"), F.length)),
    "opens_bracket": lambda v, before: v.contains("("),
    "after_word_char": lambda v, before: before.rlike(r"[\w./-]$"),
    "named_before": lambda v, before: before.rlike(CONTEXT_WORDS),
}


def proposals(text: Column) -> Column:
    """Spans proposed by the generators (kind: the generator), with ``features``."""
    raw = F.concat(*[find_spans(text, p, k) for k, p in GENERATORS.items()])

    def described(s: Column) -> Column:
        from_ = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, from_ + 1, s["start"] - from_)
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        s["value"].alias("value"),
                        F.array(*[f(s["value"], before).cast("double") for f in FEATURES.values()]).alias("features"))

    return F.transform(raw, described)


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as text, and the least score taken for each generator."""

    trees: tuple[tuple[float, str], ...]
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        return sum((F.lit(weight) * tree_column(text, features) for weight, text in self.trees), F.lit(0.0))


def tree_column(described: str, features: Column) -> Column:
    """A regression tree, as Spark ML prints it, as one expression over the features."""
    lines = iter([x.strip() for x in described.splitlines() if re.match(r"\s*(If|Else|Predict)", x)])

    def node() -> Column:
        line = next(lines)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, limit = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
        low = node()
        next(lines)  # the Else line
        return F.when(F.get(features, F.lit(int(feature))) <= float(limit), low).otherwise(node())

    return node()


def _rewritten(value: Column) -> Column:
    """Other writings of an exact phone or card number."""
    local = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]*", "")
    grouped = F.regexp_replace(_digits(local), r"([0-9]{3,4}?)(?=[0-9]{4})", "$1-")
    joined = F.when(local.rlike("[^0-9]"), F.regexp_replace(F.regexp_replace(local, "[^0-9]+", "-"), "^-", "")).otherwise(grouped)
    return F.array_distinct(F.array(local, joined, F.translate(joined, "-", "."), F.translate(joined, "-", " ")))


def _rewritten_addresses(value: Column) -> Column:
    """An exact e-mail address with accents in its domain, and its name at a bare host."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return F.array(F.concat(name, F.lit("@"), F.translate(domain, "aeiou", "äéíöü")),
                   F.concat(name, F.lit("@"), F.substring_index(domain, ".", 1)))


def _rewritten_cases(some: DataFrame) -> DataFrame:
    """(kind, features, of, shape, label) of the exact spans in ``some`` (t), rewritten in
    their place."""
    spans = some.select("t", F.explode(exact_spans(F.col("t"))).alias("e")).where("e.kind in ('phone', 'card', 'email')")
    from_ = F.greatest(F.col("e.start") - CONTEXT_CHARS, F.lit(0))
    before = F.substring(F.col("t"), from_ + 1, F.col("e.start") - from_)
    address = F.col("e.kind") == "email"
    cases = spans.select(
        before.alias("before"), F.col("e.value").alias("of"), F.when(address, "address").otherwise("number").alias("by"),
        F.explode(F.when(address, _rewritten_addresses(F.col("e.value"))).otherwise(_rewritten(F.col("e.value")))).alias("v"))
    found = cases.where(F.col("v").rlike("[^0-9]") & (F.col("v") != F.col("of"))).select(
        "before", "of", "by", F.explode(proposals(F.concat("before", "v"))).alias("p"))
    label = (F.col("by") == "number") | F.col("p.value").rlike(r"@.*\.")
    return found.where((F.col("p.kind") == F.col("by")) & (F.col("p.end") > F.length("before"))).select(
        "p.kind", "p.features", "of", _shape(F.col("p.value")).alias("shape"), label.cast("double").alias("label"))


def _shape(value: Column) -> Column:
    """How a value is written: digits count as equal, in addresses whole names do."""
    return F.when(value.contains("@"), F.regexp_replace(value, r"[\p{L}\p{M}0-9._%+-]+(?=@)|[\p{L}\p{M}0-9-]+", "x")).otherwise(
        F.regexp_replace(value, "[0-9]", "9"))


def span_cases(docs: DataFrame, text: str = "text") -> DataFrame:
    """All cases that ``docs`` hold for the model: proposals outside exact spans (label 0) and
    exact spans rewritten (label 1, or 0 for logins at a host).

    Equal cases are one row with their number ``n``, so their rows stay few in a large corpus.
    ``fits`` tells the half that fits the trees from the one that sets the thresholds."""
    def holding(patterns: list[str]) -> DataFrame:
        """Texts with a match; the others, nearly all, give no case and are not taken apart."""
        some = docs.select(F.col(text).alias("t")).where(F.col("t").rlike("[0-9@]"))
        return some.where(reduce(or_, [F.col("t").rlike(p) for p in patterns]))

    found = holding([*GENERATORS.values()]).select(
        exact_spans(F.col("t")).alias("exact"), F.explode(proposals(F.col("t"))).alias("p"))

    def counted(cases: DataFrame, made: bool) -> DataFrame:
        return cases.groupBy("kind", "features", "shape", "label", (F.xxhash64("of") % 2 == 0).alias("fits")).agg(
            F.count("*").alias("n")).withColumn("made", F.lit(made))

    cases = counted(found.where(~F.exists("exact", lambda e: _overlap(e, F.col("p")))).select(
        "p.kind", "p.features", F.col("p.value").alias("of"), _shape(F.col("p.value")).alias("shape"),
        F.lit(0.0).alias("label")), False).unionByName(counted(
            _rewritten_cases(holding([PATTERNS[k] for k in ("phone", "card", "email")])), True))
    # what is written like a positive case may be personal data itself, so it is no negative case
    cases = cases.withColumn("positive", F.max("label").over(Window.partitionBy("shape")) == 1)
    return cases.where("made or not positive").groupBy("kind", "features", "label", "fits").agg(F.sum("n").alias("n"))


def fit_span_model(docs: DataFrame, text: str = "text", precision: float = PRECISION, seed: int = 5) -> SpanModel | None:
    """Trains on the cases of all documents: half of them fit the trees, half set each
    generator's threshold. Returns None if there are no positive or no negative cases; then
    only exact formats are found."""
    # equal cases are counted, so a few partitions hold them all
    rows = span_cases(docs, text).coalesce(8).persist()
    try:
        fits = rows.where("fits").select("label", F.col("n").cast("double").alias("n"), array_to_vector("features").alias("features"))
        if fits.select("label").distinct().count() < 2:
            return None
        fitted = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=seed, weightCol="n").fit(fits)
        trees = tuple((float(w), t.toDebugString) for w, t in zip(fitted.treeWeights, fitted.trees))
        model = SpanModel(trees, {})
        held = rows.where("not fits").groupBy("kind", F.round(model.score(F.col("features")), 3).alias("score")).agg(
            F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect()
    finally:
        rows.unpersist()
    thresholds = {}
    for kind in GENERATORS:
        right = n = 0
        for r in (r for r in held if r["kind"] == kind):
            right, n = right + r["right"], n + r["n"]
            if right >= precision * n:
                thresholds[kind] = r["score"]
    return SpanModel(trees, thresholds)


def likely_spans(text: Column, exact: Column, model: SpanModel | None) -> Column:
    """Proposals that the model takes, without those that overlap an exact span."""
    if model is None or not model.thresholds:
        return _no_spans()

    def taken(p: Column) -> Column:
        score = model.score(p["features"])
        passes = [(p["kind"] == kind) & (score >= least) for kind, least in model.thresholds.items()]
        return ~F.exists(exact, lambda e: _overlap(e, p)) & reduce(or_, passes)

    found = F.transform(F.filter(proposals(text), taken), lambda p: F.struct(
        p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"), p["value"].alias("value")))
    return F.when(text.rlike("[0-9@]"), found).otherwise(_no_spans())


def find_personal_data(docs: DataFrame, model: SpanModel | None = None, text: str = "text") -> DataFrame:
    """Adds ``exact`` and ``likely``: arrays of spans (kind, start, end, value) with
    offsets in code points, end exclusive.

    Without a model only exact formats are found. Null and empty texts have no spans;
    columns named exact or likely are replaced, all others pass through.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("exact", exact_spans(t)).withColumn("likely", likely_spans(t, F.col("exact"), model))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans
    the first is named and all are covered."""

    def cut(acc: Column, s: Column) -> Column:
        new = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                       F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], new).otherwise(acc["out"]).alias("out"))

    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced; all columns are kept and
    ``n_chars``, where present, follows the new text. Null texts stay null."""
    found = find_personal_data(docs.withColumnsRenamed({c: f"in_{c}" for c in docs.columns}),
                               fit_span_model(docs), "in_text")
    text = redacted(F.col("in_text"), F.concat("exact", "likely"))
    kept = {c: F.col(f"in_{c}") for c in docs.columns} | {"text": text}
    if "n_chars" in docs.columns:
        kept["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return found.select(*[col.alias(c) for c, col in kept.items()])


def personal_data_spans(spark, sf_dir: str) -> DataFrame:
    """Counts by kind and all spans of personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(docs))
    counts = [F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("exact")), 256).alias("base_sha256"),
                        span_list(F.concat("exact", "likely")).alias("spans"))
