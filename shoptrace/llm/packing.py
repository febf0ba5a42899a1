"""Packs tokenized documents into training sequences of fixed length.

A document longer than a sequence is cut into full sequences and a rest. Pieces are
dealt at random into groups of bounded size, and each group is packed on its own by
first-fit decreasing: pieces from long to short, each into the first sequence with
room. A tournament tree over the free room finds that sequence in log(sequences)
steps.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.llm.tokens import word_encoder
from shoptrace.session import cut_lineage

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
# Mean number of pieces packed together by one call.
GROUP_PIECES = 4000


def tokenized_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                     length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: key, start (the document's tokens before it), length, ids
    (little-endian 32-bit integers) and doc_tokens.

    Every document ends with ``end_token``, so an empty or null text has one token.
    ``tokenizer`` is the path of a word-level BPE file that every worker can read."""

    kind = docs.schema[key].dataType

    def split(batches):
        encoder = word_encoder(tokenizer)
        end = np.uint32(end_token).tobytes()
        for batch in batches:
            rows = []
            for k, t in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.encode(t or "") + end
                total = len(ids) // 4
                rows += [(k, at, min(length, total - at), ids[4 * at:4 * (at + length)], total)
                         for at in range(0, total, length)]
            types = (batch.schema.field("key").type, pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], t) for i, t in enumerate(types)],
                [key, "start", "length", "ids", "doc_tokens"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        split, f"`{key}` {kind.simpleString()}, start bigint, length bigint, ids binary, doc_tokens bigint")


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece. Equal lengths keep their order; a piece longer
    than ``room`` raises ValueError."""
    n = len(lengths)
    if n and int(lengths.max()) > room:
        raise ValueError(f"a piece of {int(lengths.max())} tokens exceeds the sequence length {room}")
    size = 1 << max(0, n - 1).bit_length()
    tree = [room] * (2 * size)  # node i has children 2i and 2i + 1; a node holds the most room below it
    sequence, offset = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need, i = int(lengths[piece]), 1
        while i < size:
            i *= 2
            if tree[i] < need:
                i += 1
        sequence[piece], offset[piece] = i - size, room - tree[i]
        tree[i] -= need
        while i > 1:
            i //= 2
            tree[i] = max(tree[2 * i], tree[2 * i + 1])
    return sequence, offset


def pack(pieces: DataFrame, length: str = "length", room: int = SEQUENCE_TOKENS, seed: int = 0,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset (bigint). Pieces of a sequence follow each other without
    gaps from offset 0; only a sequence's end may stay empty.

    All other columns pass through; give ``pieces`` no more than is needed, since they are
    shuffled once. Groups are drawn from the seed and the whole row, so reruns agree; equal
    rows share a group.
    """
    rest = pieces.drop("sequence_id", "offset")
    groups = max(1, round(rest.count() / group_pieces))
    names = rest.columns

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        # the order in which rows arrive from the shuffle varies
        frame = frame.sort_values(names, kind="stable")
        sequence, offset = first_fit_decreasing(frame[length].to_numpy(), room)
        return frame.assign(sequence_id=frame["_group"] * (1 << 32) + sequence, offset=offset).drop(columns="_group")

    grouped = rest.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), *names), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return grouped.groupBy("_group").applyInPandas(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids. Documents
    that occur several times are packed as often."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, path)
    return pack(cut_lineage(pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")))


def packed_sequences(spark, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
