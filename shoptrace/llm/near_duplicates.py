"""Groups near-duplicate documents by weighted Jaccard similarity.

A document is its five-word shingles, each weighted by how often it occurs there
times its inverse document frequency (idf). A shingle's idf is the mean idf of its
words: counted by shingle, the text shared by a large group of copies would weigh
little and each copy's few changes much, and such groups would fall apart.

1. Document frequencies are counted over all documents, by word hash, in a table of
   fixed size.
2. Improved consistent weighted sampling draws ``SAMPLES`` shingles per document; two
   documents agree on a draw with probability equal to their similarity.
3. Draws are joined into bands; equal bands put documents into one bucket. Each
   bucket's members are compared with one of them, never all with all.
4. Pairs are verified on their whole texts. Buckets that still hold unconnected
   documents are compared with a second member.
5. Documents left unconnected in a bucket after that, mostly because many share a long
   passage, are matched exactly: two documents that reach the threshold must share one
   of their rarest shingles (``close_pairs``).
6. Verified links are joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.llm.components import connected_components, settled_links
from shoptrace.llm.shingles import mix, shingle_hashes, word_hashes
from shoptrace.session import cut_lineage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SAMPLES = 48
# At similarity 0.8, two documents share no band of four draws once in 550 pairs.
BAND = 4
# Entries of the document frequency table; words that share one share their idf.
WORD_SLOTS = 1 << 18
_DRAWS = 1 << 14
# Members of a bucket that all others are compared with.
LEADS = 2
# Entries of the shingle frequency table. Shingles that share one look more common than
# they are, which costs time but loses no pair.
SHINGLE_SLOTS = 1 << 20
# Parts into which the copies of one text are dealt.
COPY_PARTS = 64
# Texts whose sizes differ by less than about this share are in one size class.
SIZE_STEP = 0.01


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - 18)).astype(np.int64)


def _texts(batch: pa.RecordBatch, name: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of about 300 kB of text, so that the arrays made of them stay in the cache."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[name]), 0)))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + 300_000, "right")))
        part = batch.slice(at, upto - at)
        yield part, part[name]
        at = upto


def word_idf(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency per word slot, from all documents."""

    def count(batches):
        seen = np.zeros(WORD_SLOTS, np.int64)
        for batch in batches:
            for _, texts in _texts(batch, text):
                words, bounds = word_hashes(texts)
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
                one = np.unique(owner * WORD_SLOTS + _slots(words))
                seen += np.bincount(one % WORD_SLOTS, minlength=WORD_SLOTS)
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(seen[slot])], ["slot", "n"])

    counted = docs.select(text).mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    n = np.zeros(WORD_SLOTS)
    n[np.asarray(found["slot"])] = np.asarray(found["n"])
    return np.log1p(docs.count() / np.maximum(n, 1)).astype(np.float32)


def _weighted(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, shingle, weight) of every text's different shingles, sorted by both."""
    words, bounds = word_hashes(texts)
    shingles, owner = shingle_hashes(words, bounds, SHINGLE_WORDS)
    if not len(shingles):
        return owner, shingles, np.zeros(0, np.float32)
    upto = np.concatenate([[0], np.cumsum(idf[_slots(words)], dtype=np.float64)])
    count = np.bincount(owner, minlength=len(texts))
    first = np.repeat(bounds[:-1], count) + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    last = np.minimum(first + SHINGLE_WORDS, np.repeat(bounds[1:], count))
    mean = ((upto[last] - upto[first]) / (last - first)).astype(np.float32)
    order = np.lexsort((shingles, owner))
    owner, shingles, mean = owner[order], shingles[order], mean[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    starts = np.flatnonzero(new)
    # equal shingles have equal words, so the sum is occurrences times idf
    return owner[starts], shingles[starts], np.add.reduceat(mean, starts)


def _draw_tables(seed: int = 3) -> tuple[np.ndarray, ...]:
    """r, beta and ln c - r * (1 - beta), for r and c of a gamma and beta of a uniform
    distribution."""
    rng = np.random.default_rng(seed)
    r, c, beta = rng.gamma(2, 1, _DRAWS), rng.gamma(2, 1, _DRAWS), rng.random(_DRAWS)
    return tuple(x.astype(np.float32) for x in (r, beta, np.log(c) - r * (1 - beta)))


def consistent_samples(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """``SAMPLES`` draws per text (int32), zeros for a text without words.

    For each draw, a shingle's hash picks r, c and beta from fixed tables of gamma and
    uniform values; the shingle with the least ln a is drawn, with its weight level t."""
    owner, shingles, weight = _weighted(texts, idf)
    out = np.zeros((len(texts), SAMPLES), np.int32)
    if not len(owner):
        return out
    r, beta, rest = _draw_tables()
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    rows, sizes = owner[starts], np.diff(np.append(starts, len(owner)))
    group = np.repeat(np.arange(len(starts)), sizes)
    level = np.log(weight)
    for k, odd in enumerate(mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)):
        at = ((shingles * odd) >> np.uint64(50)).view(np.int64)
        step = r.take(at)
        t = np.floor(level / step + beta.take(at))
        ln_a = rest.take(at) - step * t
        hit = np.flatnonzero(ln_a == np.minimum.reduceat(ln_a, starts).repeat(sizes))
        drawn = np.zeros(len(starts), np.int64)
        drawn[group[hit][::-1]] = hit[::-1]
        out[rows, k] = mix(shingles[drawn] + t[drawn].astype(np.int64).astype(np.uint64)).astype(np.uint32).view(np.int32)
    return out


def weighted_jaccard(left: pa.Array, right: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Similarity of the texts at each position; 0 where one has no words."""
    n = len(left)
    a, b = _weighted(left, idf), _weighted(right, idf)
    pair, shingle = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    weight = np.concatenate([a[2], b[2]]).astype(np.float64)
    order = np.lexsort((shingle, pair))
    pair, shingle, weight = pair[order], shingle[order], weight[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
    shared = np.bincount(pair[both], np.minimum(weight[both], weight[both + 1]), n)
    return shared / np.maximum(np.bincount(pair, weight, n) - shared, 1e-9)


def _sketches(docs: DataFrame, key: str, text: str, idf: np.ndarray) -> DataFrame:
    def sketch(batches):
        for batch in batches:
            for part, texts in _texts(batch, "text"):
                drawn = consistent_samples(texts, idf)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, drawn.size + 1, SAMPLES), pa.int32()),
                                                 pa.array(drawn.ravel()))
                yield pa.RecordBatch.from_arrays([part["id"], part["digest"], lists], ["id", "digest", "draws"])

    rows = docs.select(F.col(key).alias("id"), F.md5(text).alias("digest"), F.col(text).alias("text"))
    return rows.mapInArrow(sketch, f"id {docs.schema[key].dataType.simpleString()}, digest string, draws array<int>")


def _verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """``pairs`` (a, b) with ``same``: whether their similarity reaches the threshold."""

    def compare(batches):
        for batch in batches:
            for part, left in _texts(batch, "left"):
                same = weighted_jaccard(left, part["right"], idf) >= threshold
                yield pa.RecordBatch.from_arrays([part["a"], part["b"], pa.array(same)], ["a", "b", "same"])

    kind = pairs.schema["a"].dataType.simpleString()
    full = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
    return full.select("a", "b", "left", "right").mapInArrow(compare, f"a {kind}, b {kind}, same boolean")


def _shingle_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - 20)).astype(np.int64)


def _shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many different shingles of all ``docs`` fall into each slot, counted once a text."""

    def count(batches):
        seen = np.zeros(SHINGLE_SLOTS, np.int64)
        for batch in batches:
            for _, texts in _texts(batch, "text"):
                words, bounds = word_hashes(texts)
                shingles, owner = shingle_hashes(words, bounds, SHINGLE_WORDS)
                order = np.lexsort((shingles, owner))
                shingles, owner = shingles[order], owner[order]
                new = np.ones(len(owner), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
                seen += np.bincount(_shingle_slots(shingles[new]), minlength=SHINGLE_SLOTS)
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(seen[slot])], ["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    n = np.zeros(SHINGLE_SLOTS, np.int32)
    n[np.asarray(found["slot"])] = np.asarray(found["n"])
    return n


def close_pairs(docs: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Pairs (a, b), a > b, of ``docs`` (id, text, component) from different components:
    all that reach ``threshold`` and some that do not.

    With every text's shingles in one order, rarest first, let ``rest`` be a text's weight
    from a shingle onwards. Two texts have nothing in common before the first shingle they
    share, so neither's ``rest`` there is less than their common weight. That weight is at
    least threshold / (1 + threshold) of both sizes together, and threshold of each size.
    Text shared by many comes last in the order and pairs only texts with little else.
    """
    counts = _shingle_counts(docs)
    least = threshold * (1 - 1e-4)  # sums of weights are rounded

    def rarest(batches):
        for batch in batches:
            for part, texts in _texts(batch, "text"):
                owner, shingles, weight = _weighted(texts, idf)
                n = counts[_shingle_slots(shingles)]
                order = np.lexsort((shingles, n, owner))
                owner, shingles, n = owner[order], shingles[order], n[order]
                weight = weight[order].astype(np.float64)
                size = np.bincount(owner, weight, len(texts))
                upto = np.cumsum(weight) - weight
                before = np.concatenate([[0], np.cumsum(size)])[owner]
                rest = size[owner] - (upto - before)
                # a shingle alone in its slot is in no other text
                hit = np.flatnonzero((rest >= least * size[owner]) & (n > 1))
                at = pa.array(owner[hit])
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(at), part["component"].take(at), pa.array(shingles[hit].view(np.int64)),
                     pa.array(rest[hit]), pa.array(size[owner[hit]])], ["id", "component", "shingle", "rest", "size"])

    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.select("id", "component", "text").mapInArrow(
        rarest, f"id {kind}, component {kind}, shingle bigint, rest double, size double")
    rows = cut_lineage(rows)
    mixed = rows.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    rows = cut_lineage(rows.join(mixed.select("shingle"), "shingle"))
    # The bound gives each row the largest size that its partner can have. The smaller of
    # two texts looks up the size classes from its own to that one, so texts too long for
    # each other never meet, however many share a passage.
    share = least / (1 + least)
    size_class = lambda size: F.floor(F.ln(size) / SIZE_STEP)
    rows = rows.withColumn("most", F.col("rest") / share - F.col("size"))
    small = rows.where("most >= size").withColumn("class", F.explode(F.sequence(size_class(F.col("size")), size_class(F.col("most")))))
    a, b = rows.withColumn("class", size_class(F.col("size"))).alias("a"), small.alias("b")
    larger = F.struct("a.size", "a.id") > F.struct("b.size", "b.id")
    fits = (F.col("a.size") <= F.col("b.most")) & (F.col("b.size") <= F.col("a.most"))
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") == F.col("b.class")) & larger & fits
                  & (F.col("a.component") != F.col("b.component"))).select(
        F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct()


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      threshold: float = THRESHOLD) -> DataFrame:
    """(key, class_id) of every row: documents connected by similarities of at least
    ``threshold`` share a class, named by its least key.

    Equal texts are one document from the start and are compared once. Rows with equal
    keys count as one document. Texts without words equal only texts with the same
    characters; a null text is alone in its class. So is every row with a null key, and
    its class_id is null. Other columns are not read.
    """
    idf = word_idf(docs, text)
    unnamed = docs.where(F.col(key).isNull()).select(key, F.col(key).alias("class_id"))
    docs = docs.where(F.col(key).isNotNull())
    sketches = cut_lineage(_sketches(docs, key, text, idf))
    alone = F.coalesce("digest", F.concat(F.lit("null "), F.col("id").cast("string")))
    # equal texts are dealt by part, so that a text with very many copies is no single task
    sketches = sketches.withColumn("digest", alone).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS)))
    parts = sketches.groupBy("digest", "part").agg(F.min("id").alias("least"))
    firsts = parts.join(parts.groupBy("digest").agg(F.min("least").alias("node")), "digest").select("digest", "part", "node")
    members = sketches.join(firsts, ["digest", "part"]).select("id", "node", "draws")
    nodes = members.where("id = node").dropDuplicates(["id"]).where(F.exists("draws", lambda x: x != 0))
    bands = F.explode(F.transform(F.sequence(F.lit(0), F.lit(SAMPLES // BAND - 1)),
                                  lambda j: F.xxhash64(j, F.slice("draws", j * BAND + 1, BAND))))
    keyed = nodes.select("id", bands.alias("bucket"))
    crowded = keyed.groupBy("bucket").count().where("count > 1").select("bucket")
    rows = cut_lineage(keyed.join(crowded, "bucket"))
    links = members.where("id != node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    if not rows.isEmpty():
        wanted = rows.select("id").distinct()
        texts = cut_lineage(docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(
            wanted, "id", "left_semi").dropDuplicates(["id"]))
        links = links.unionByName(_links(rows, texts, idf, threshold))
    found = connected_components(links)
    return members.select("id", "node").join(found, members["node"] == found["node"], "left").select(
        members["id"].alias(key), F.coalesce("component", members["node"]).alias("class_id")).unionByName(unnamed)


def _links(rows: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Verified links among the members of each bucket. ``rows``: (id, bucket)."""
    done, links, component = None, None, None
    rows = rows.withColumn("component", F.col("id"))
    for turn in range(LEADS):
        # the first lead is the least id, the same in all buckets of a group; the next is drawn
        order = F.struct("id", "component") if not turn else F.struct(F.xxhash64("id", "bucket"), "id", "component")
        lead = rows.groupBy("bucket").agg(F.min(order).alias("l")).select(
            "bucket", F.col("l.id").alias("b"), F.col("l.component").alias("lead_component"))
        pairs = rows.join(lead, "bucket").where("component != lead_component").select(
            F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()
        if done is not None:
            pairs = pairs.join(done, ["a", "b"], "left_anti")
        checked = settled_links(_verified(pairs, texts, idf, threshold))
        done = checked.select("a", "b") if done is None else done.unionByName(checked.select("a", "b"))
        new = checked.where("same").select("a", "b")
        links = new if links is None else links.unionByName(new)
        # only the first leads have met all members of every bucket by now
        if not turn and checked.where("not same").isEmpty():
            return links
        if component is None or not new.isEmpty():
            component = connected_components(links)
        # a lead has met all other members of its bucket and leaves it
        rows = rows.join(lead.select("bucket", F.col("b").alias("lead")), "bucket").where("id != lead")
        rows = rows.drop("component", "lead").join(component, F.col("id") == F.col("node"), "left").select(
            "id", "bucket", F.coalesce("component", "id").alias("component"))
        mixed = rows.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
        rows = cut_lineage(rows.join(mixed.select("bucket"), "bucket"))
        if rows.isEmpty():
            return links
    left = texts.join(rows.select("id", "component").distinct(), "id")
    pairs = close_pairs(left, idf, threshold).join(done, ["a", "b"], "left_anti")
    return links.unionByName(settled_links(_verified(pairs, texts, idf, threshold)).where("same").select("a", "b"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One document of each class, the one with the least key, columns unchanged. Of
    repeated rows with that key one stays. Rows with a null key all stay."""
    kept = duplicate_classes(docs, key).where(F.col(key) == F.col("class_id")).select(key).distinct()
    return docs.join(kept, key, "left_semi").dropDuplicates([key]).unionByName(docs.where(F.col(key).isNull()))


def duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Every document's class of near duplicates, and whether it stands for the class."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return duplicate_classes(docs).select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
