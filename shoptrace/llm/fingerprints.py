"""Document fingerprints by one-permutation MinHash, all in DataFrame expressions.

Every five-word shingle is hashed once. The hash's leading bits name one of
``BINS`` bins, and a bin keeps the least hash that falls into it. An empty bin
takes the value of a filled one, chosen by a random order of the bins that is
fixed for that bin, so that similar texts fill it alike (optimal densification).
Of every bin only the lowest ``BITS`` bits are stored. Two unrelated bins then
agree with probability 2**-BITS, which ``likeness`` corrects for.

The standard error of ``likeness`` is sqrt(J * (1 - J) / BINS): at most 0.045.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrace.llm.columns import let, words
from shoptrace.llm.neighbours import with_next

SHINGLE_WORDS = 5
BINS = 128
BITS = 8
# Bins tried one after the other for an empty bin before all filled ones are ranked.
PROBES = 8
# The bin is a hash's bits from SHIFT on. MARK, the greatest rest, stands for "no hash".
SHIFT = 64 - (BINS.bit_length() - 1)
MARK = (1 << SHIFT) - 1


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of the text's ``width``-word shingles; a shorter text is one shingle."""

    def windows(w: Column) -> Column:
        return F.when(F.size(w) < width, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(
            F.transform(F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
                        lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)])))

    return let(words(text), windows)


def _low(h: Column) -> Column:
    """The lowest BITS bits, shifted into the range of a tinyint."""
    return (h.bitwiseAND(F.lit((1 << BITS) - 1)) - 128).cast("tinyint")


def _densified(least: Column) -> Column:
    """Low bits of each bin's least hash, with empty bins filled. A few bins drawn for
    an empty bin are tried in turn; if all are empty, the filled bin with the least hash
    of (this bin, that bin) is taken. Together these make one fixed random order of the
    bins per bin. ``least`` holds the bin's mark where the bin is empty."""
    draw = random.Random(BINS)
    tried = [F.lit([draw.randrange(BINS) for _ in range(BINS)]) for _ in range(PROBES)]

    def filled(h: Column) -> Column:
        return h.bitwiseAND(F.lit(MARK)) != MARK

    def probed(b: Column) -> Column:
        def look(t: Column, j: Column) -> Column:
            return F.when(filled(F.get(b, F.get(t, j))), _low(F.get(b, F.get(t, j))))

        return F.transform(b, lambda h, j: F.when(filled(h), _low(h)).otherwise(
            F.coalesce(*[look(t, j) for t in tried])))

    def ranked(b: Column, some: Column) -> Column:
        known = F.filter(F.transform(b, lambda h, k: F.struct(h.alias("h"), k.alias("k"))), lambda s: filled(s["h"]))
        return let(known, lambda f: F.transform(some, lambda v, j: F.coalesce(v, _low(F.array_min(
            F.transform(f, lambda s: F.struct(F.xxhash64(j, s["k"]).alias("rank"), s["h"].alias("h"))))["h"]))))

    return let(least, lambda b: let(probed(b), lambda some: F.when(
        F.exists(some, lambda v: v.isNull()), ranked(b, some)).otherwise(some)))


def fingerprint(text: Column) -> Column:
    """The low bits of every bin, as an array of ``BINS`` tinyints. Null counts as the
    empty text; equal texts have equal fingerprints."""
    # After sorting, a bin's hashes stand together and its mark ends them.
    marks = F.lit([(b << SHIFT) | MARK for b in range(-BINS // 2, BINS // 2)])
    ordered = F.sort_array(F.concat(shingle_hashes(text), marks))
    return _densified(let(ordered, lambda s: F.filter(s, lambda h, i: (i == 0) | (
        F.shiftright(h, SHIFT) != F.shiftright(F.get(s, i - 1), SHIFT)))))


def packed(bins: Column) -> Column:
    """A fingerprint as hex digits, one byte per bin."""
    return F.lower(F.array_join(F.transform(bins, lambda v: F.lpad(F.hex(v.cast("int") + 128), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from 0 to 1."""
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(BINS))
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))


def edited_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next
    document by id. The copy's last quarter is replaced by the next document's start."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, ["doc_id", "text"], ["text", "bins"], wrap=True,
                      prepare=lambda d: d.withColumn("bins", fingerprint(F.col("text"))))
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    pairs = pairs.select("doc_id", n.cast("bigint").alias("n_chars"), "bins", "next_bins", edited.alias("edited"))
    pairs = pairs.withColumn("edited_bins", fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed(F.col("bins")).alias("fingerprint"),
        packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))
