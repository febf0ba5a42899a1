"""Finds credentials in texts.

Known forms (assignments to names like ``password``, access key ids, long hex runs)
are matched as patterns. Other credentials look like random characters, so two
character models are compared: one of random strings, one of ordinary identifiers and
words. Each gives the probability of every character after the one before it. A token
is reported if the logarithm of their ratio, per character, passes a threshold.

Both models are trained on labelled tokens. ``labelled_tokens`` takes them from a
bounded sample of the corpus: values matched by a known form are random, all other
tokens are ordinary.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.llm.columns import span_list

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Credentials hold a letter; numbers of this length are cards and accounts.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
TRAINING_DOCS = 20_000
# Uniformly random strings added to the corpus's own, which are mostly hexadecimal.
UNIFORM_STRINGS = 1000
# Least mean log-likelihood ratio per character, in nats, for tokens of 16 or more
# characters. Each character less asks for a little more, as short tokens vary more.
THRESHOLD = 0.5
SHORT_TOKEN = 0.2
KEPT_SCORES = 200_000


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every known form, by start and then by kind."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _pairs(token: str) -> Iterator[tuple[str, str]]:
    """Each character with the one before; letters outside ASCII count as one."""
    plain = "".join(c if c.isascii() else "é" for c in token)
    return zip("^" + plain, plain)


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio (random against ordinary) of each pair of characters."""

    ratio: dict[tuple[str, str], float]

    def score(self, token: str) -> float:
        """Mean over the token's characters; 0 for an empty token."""
        return sum(self.ratio.get(p, 0.0) for p in _pairs(token)) / max(1, len(token))


def train(tokens: Iterable[tuple[str, bool]]) -> SecretModel | None:
    """Fits both character models to (token, is random); None if either has no token."""
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for token, is_random in tokens:
        counts[bool(is_random)].update(_pairs(token))
    if not counts[True] or not counts[False]:
        return None
    alphabet = {b for c in counts.values() for _, b in c}
    before = {label: Counter() for label in counts}
    for label, c in counts.items():
        for (a, _), n in c.items():
            before[label][a] += n
    chars = {label: Counter() for label in counts}
    for label, c in counts.items():
        for (_, b), n in c.items():
            chars[label][b] += n

    def log_p(label: bool, a: str, b: str) -> float:
        # pairs seen seldom lean on how often the character occurs at all
        alone = (chars[label][b] + 1) / (chars[label].total() + len(alphabet))
        return math.log((counts[label][a, b] + 10 * alone) / (before[label][a] + 10))

    return SecretModel({(a, b): log_p(True, a, b) - log_p(False, a, b)
                        for a in alphabet | {"^"} for b in alphabet})


def labelled_tokens(docs: DataFrame, text: str = "text", docs_limit: int = TRAINING_DOCS, seed: int = 9) -> DataFrame:
    """(token, is_random, n) from about ``docs_limit`` documents. Values of known forms
    are random, other words ordinary."""

    def split(frames):
        for frame in frames:
            counts = Counter()
            for t in frame[text].dropna():
                at = 0
                for start, end, _ in known_spans(t):
                    if start >= at:
                        counts.update((w, False) for w in t[at:start].split())
                        counts[re.split(r"[\s:=\"']+", t[start:end])[-1], True] += 1
                    at = max(at, end)
                counts.update((w, False) for w in t[at:].split())
            yield pd.DataFrame([(w, r, n) for (w, r), n in counts.items()], columns=["token", "is_random", "n"])

    total = docs.count()
    some = docs.select(text).sample(min(1.0, docs_limit / max(total, 1)), seed)
    return some.mapInPandas(split, "token string, is_random boolean, n bigint")


def fit_secret_model(docs: DataFrame, text: str = "text") -> SecretModel | None:
    """Trains on the pair counts of ``labelled_tokens``: at most 2,000 tokens per label,
    chosen by hash."""
    tokens = labelled_tokens(docs, text).where(F.length("token").between(4, 200)).select("token", "is_random").distinct()
    some = [tokens.where(F.col("is_random") == label).orderBy(F.xxhash64("token"), "token").limit(2000)
            for label in (True, False)]
    drawn = random.Random(0)
    letters = string.ascii_letters + string.digits
    uniform = [("".join(drawn.choices(letters, k=32)), True) for _ in range(UNIFORM_STRINGS)]
    found = [(r["token"], r["is_random"]) for r in some[0].unionByName(some[1]).collect()]
    return train(found + uniform) if found else None


def looks_random(token: str, model: SecretModel, threshold: float = THRESHOLD) -> bool:
    return model.score(token) >= threshold + SHORT_TOKEN * max(0, 16 - len(token))


def all_spans(text: str, model: SecretModel | None, judge: Callable[[str], bool] | None = None) -> list[tuple[int, int, str]]:
    """Known forms and, where they do not overlap one, tokens that look random. ``judge``
    may be a version of ``looks_random`` that remembers its answers."""
    known = known_spans(text)
    if model is None:
        return known
    judge = judge or (lambda token: looks_random(token, model))
    more = [(m.start(), m.end(), "random") for m in _TOKEN.finditer(text)
            if judge(m[0]) and not any(s < m.end() and m.start() < e for s, e, _ in known)]
    return sorted(known + more, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, model: SecretModel | None, text: str = "text", out: str = "secrets") -> DataFrame:
    """Adds ``out``: an array of (kind, start, end), offsets in code points, end exclusive.

    Null and empty texts have none. Without a model only known forms are found. Other
    columns pass through; one named like ``out`` is replaced."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judge = lru_cache(KEPT_SCORES)(lambda token: looks_random(token, model))
        for texts in batches:
            yield texts.map(lambda t: [{"kind": k, "start": s, "end": e} for s, e, k in all_spans(t or "", model, judge)])

    return docs.withColumn(out, scan(F.coalesce(F.col(text), F.lit(""))))


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Counts by known form and all credentials found in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit_secret_model(docs)).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
