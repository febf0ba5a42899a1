"""Groups spelling variants of the words of a corpus.

Two words are near if they differ by one inserted, deleted or replaced letter. All near
pairs are found exactly, with two tries of the vocabulary, one of the words and one of
the reversed words:

1. Both tries' nodes are numbered. A word cut at a position is then a pair of numbers: the
   node of what stands before the cut and the reversed node of what stands after it.
2. Every word gives one pair per letter, with that letter skipped, and one per place where
   a letter could be inserted. Words with an equal pair are near: two skips for a replaced
   letter, a skip and a place for an inserted one.
3. The words that share a pair differ in a single letter, so no group exceeds the alphabet.
   Each group is only counted and asked for its most frequent word; pairs are not listed.

Numbering cuts the sorted words into ranges with fixed bounds. Only the nodes on the path
of a bound can occur in two ranges. They are numbered first; each range numbers the rest
on its own.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrace.llm.neighbours import range_block, range_bounds
from shoptrace.session import cut_lineage

MIN_LENGTH = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as its variant.
RATIO = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Replaces ``text`` by ``run``: one row per run of at least ``min_length`` letters
    (A-Z, a-z and U+00C0 to U+00FF), with A-Z written as a-z. Null texts have none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_length},}}+"), F.lit(0))
    run = F.col("run")
    # lower() also changes letters outside A-Z
    small = F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(F.translate(run, UPPER, LOWER))
    return docs.select(*[c for c in docs.columns if c not in (text, "run")], F.explode(runs).alias("run")).withColumn(
        "run", small)


def frequent_words(runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): how often each run occurs, for long and frequent enough ones."""
    return runs.where(F.length("run") >= min_length).groupBy(F.col("run").alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count)


def with_trie_nodes(words: DataFrame, spelling: Column, out: str, number: str, blocks: int) -> DataFrame:
    """Adds ``out``, the trie nodes on the path of ``spelling`` from the root on, and
    ``number``, which rises with ``spelling``. No value may occur twice."""
    keyed = words.withColumn("_key", spelling)
    bounds = range_bounds(keyed, "_key", blocks)
    shared = {p: k for k, p in enumerate(sorted({b[:i] for b in bounds for i in range(len(b) + 1)} | {""}))}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last, path, nodes, place = -1, "", [shared[""]], 0, 0
        for batch in batches:
            flat, ends, numbers = [], [0], []
            for b, word in zip(batch.column("_block").to_pylist(), batch.column("_key").to_pylist()):
                if b != block:
                    block, last, path, nodes, place = b, "", [shared[""]], len(shared), 0
                same = len(os.path.commonprefix((last, word)))
                del path[same + 1:]
                for i in range(same + 1, len(word) + 1):
                    node = shared.get(word[:i])
                    if node is None:
                        node = (b << 40) + nodes
                        nodes += 1
                    path.append(node)
                last = word
                flat += path
                ends.append(len(flat))
                numbers.append((b << 40) + place)
                place += 1
            kept = [c for c in batch.schema.names if c not in ("_key", "_block")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept],
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(flat, np.int64))),
                 pa.array(numbers, pa.int64())], [*kept, out, number])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    return keyed.withColumn("_block", range_block(F.col("_key"), bounds)).repartition(blocks, "_block").sortWithinPartitions(
        "_block", "_key").mapInArrow(walk, f"{fields}, {out} array<bigint>, {number} bigint")


def spelling_variants(words: DataFrame, ratio: int = RATIO, blocks: int | None = None) -> DataFrame:
    """Finds each word's usual form among the words one letter away.

    ``words`` holds distinct non-null words with their counts ``n``. Returns ``word``, ``n``,
    ``n_near`` (how many words are one letter away), ``form`` and ``form_n`` (the most frequent
    of these, by code points if several are, if it occurs at least ``ratio`` times as often;
    else null) and ``root`` (the form of the form and so on; the word itself without a form).
    An empty table gives an empty one; other columns are not read.
    """
    blocks = blocks or int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = cut_lineage(words.select("word", F.col("n").cast("bigint").alias("n")))
    both = with_trie_nodes(words, F.col("word"), "heads", "id", blocks)
    both = with_trie_nodes(cut_lineage(both), F.reverse("word"), "tails", "_", blocks).drop("_")
    vocabulary = cut_lineage(both)
    length = F.length("word")

    def cuts(last: Column, skipped: int) -> Column:
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            F.get("heads", i).alias("head"), F.get("tails", length - i - skipped).alias("tail"),
            F.lit(bool(skipped)).alias("skip"),
            # of equal letters in a row, skipping any gives the same word
            ((i == 0) | (F.substr("word", i + 1, F.lit(1)) != F.substr("word", i, F.lit(1)))).alias("first")))

    rows = vocabulary.select("id", "n", F.explode(F.concat(cuts(length - 1, 1), cuts(length, 0))).alias("cut")).select(
        "id", "n", "cut.*")
    word = F.struct("n", (-F.col("id")).alias("order"))
    skip, first = F.col("skip"), F.col("first")
    group = Window.partitionBy("head", "tail")
    # A skip meets the other skips and the shorter word, which meets the skips. A group's most
    # frequent word may be the row's own: it then has no form there, as none is more frequent.
    n_skips, n_shorter = F.count_if(skip).over(group), F.count_if(~skip).over(group)
    longer = F.when(skip & first, word)
    met = rows.select(
        "id",
        F.when(~skip, F.count(longer).over(group)).otherwise(n_skips - 1 + F.when(first, n_shorter).otherwise(0))
        .alias("n_near"),
        F.when(~skip, F.max(longer).over(group)).otherwise(F.greatest(
            F.max(F.when(skip, word)).over(group), F.when(first, F.max(F.when(~skip, word)).over(group)))).alias("best"))
    near = met.where("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    usual = F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.order"))
    linked = cut_lineage(vocabulary.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), usual.alias("form_id")))

    formed = linked.where("form_id is not null")
    steps = formed.select(F.col("id").alias("root_id"), F.col("form_id").alias("next_id"))
    chains = formed.select("id", "form_id", F.col("form_id").alias("root_id"))
    most = linked.agg(F.max("n")).first()[0] or 1
    while most >= ratio * ratio:  # counts grow by the ratio with every step
        chains = chains.join(steps, "root_id", "left").select(
            "id", "form_id", F.coalesce("next_id", "root_id").alias("root_id"))
        most //= ratio
    form = linked.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    root = linked.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    chains = chains.join(form, "form_id").join(root, "root_id").select("id", "form", "form_n", "root")
    return linked.join(chains, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
