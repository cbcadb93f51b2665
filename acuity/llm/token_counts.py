"""Exact token counts of documents without keeping any token ids.

Documents are gathered in blocks that hold each one's pre-token frequencies as
numbers into the block's own list of distinct pre-tokens. Only these lists go
through the join: each shard of all pre-tokens counts the pieces of every
distinct one once for the whole corpus and answers the blocks that hold it.
Blocks then sum the pieces over each document's frequencies.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.llm.tokens import ID_BYTES, encode_each
from acuity.session import shared_path

BLOCK_CHARS = 32_000_000
TEXTS_AT_ONCE = 1000
SHARD_ENTRIES = 500_000  # pre-tokens that all blocks together send to one shard, on average

# All characters that Unicode calls white space. A byte-level pre-token holds none after
# another character, so a text may be cut before each run of them.
WHITE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PRE_TOKENS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

BLOCKS = ("block long, doc_ids array<long>, n_bytes array<long>, distinct binary, steps binary, "
          "frequencies binary, pre_tokens array<string>")
ASKED = "shard int, block long, steps binary, pre_tokens array<string>"
REPLIES = "block long, steps binary, pieces binary"
COUNTS = "doc_id long, n_bytes long, n_tokens long"


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all their first bytes before all second ones, which compresses small ones well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def packed(places: np.ndarray, frequencies: np.ndarray, distinct: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """The order of a block's pre-tokens, most shared ones first, and each document's steps along it."""
    order = np.argsort(-np.bincount(places), kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    along = np.repeat(np.arange(len(distinct)) << 32, distinct) | rank[places]
    by_rank = np.argsort(along)
    ranks = along[by_rank] & 0xFFFFFFFF
    steps = np.diff(ranks, prepend=0)
    firsts = (np.cumsum(distinct) - distinct)[distinct > 0]
    steps[firsts] = ranks[firsts]
    return order, planes(steps), planes(frequencies[by_rank])


def frequency_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: the frequency of each of their distinct pre-tokens."""
    longs = pa.list_(pa.int64())
    schema = pa.schema([
        ("block", pa.int64()), ("doc_ids", longs), ("n_bytes", longs), ("distinct", pa.binary()),
        ("steps", pa.binary()), ("frequencies", pa.binary()), ("pre_tokens", pa.list_(pa.string()))])

    def block(number: int, rows: list, known: dict) -> pa.RecordBatch:
        ids, sizes, places, frequencies = zip(*rows)
        distinct = np.array([len(p) for p in places])
        order, steps, frequencies = packed(np.concatenate(places), np.concatenate(frequencies), distinct)
        pre_tokens = list(known)
        row = {"block": number, "doc_ids": ids, "n_bytes": sizes, "distinct": planes(distinct), "steps": steps,
               "frequencies": frequencies, "pre_tokens": [pre_tokens[i] for i in order.tolist()]}
        return pa.RecordBatch.from_pylist([row], schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, known, size = TaskContext.get().partitionId() << 32, [], {}, 0
        for batch in batches:
            for doc, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text"))):
                found = Counter(PRE_TOKENS.findall(text or ""))
                places = np.array([known.setdefault(t, len(known)) for t in found], "<u4")
                frequencies = np.fromiter(found.values(), "<u4", len(found))
                rows.append((doc, len((text or "").encode()), places, frequencies))
                size += len(text or "")
                if size >= BLOCK_CHARS:
                    yield block(number, rows, known)
                    number, rows, known, size = number + 1, [], {}, 0
        if rows:
            yield block(number, rows, known)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(gather, BLOCKS)


def shards_of(pre_tokens: list[str], shards: int) -> dict[int, list[int]]:
    """Places in a block's list by the shard that counts the pre-token there."""
    found = defaultdict(list)
    for place, pre_token in enumerate(pre_tokens):
        found[zlib.crc32(pre_token.encode()) % shards].append(place)
    return found


def count_document_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document (``doc_id``, ``text``), and whether it is over ``limit``.

    ``tokenizer`` is the file of a byte-level tokenizer. NULL texts are empty
    and have no tokens; special tokens written out in a text count as one;
    every row is counted by itself, also when ids repeat or are NULL; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    path = shared_path(spark, "token-counts", unique=True)
    frequency_blocks(docs).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    entries = blocks.agg(F.coalesce(F.sum(F.size("pre_tokens")), F.lit(0))).first()[0]
    shards = 1 + entries // SHARD_ENTRIES

    asked_schema = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("steps", pa.binary()),
                              ("pre_tokens", pa.list_(pa.string()))])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, pre_tokens in zip(batch["block"].to_pylist(), batch["pre_tokens"]):
                known = pre_tokens.as_py()
                rows = [{"shard": shard, "block": number, "steps": planes(np.diff(places, prepend=0)),
                         "pre_tokens": [known[i] for i in places]}
                        for shard, places in shards_of(known, shards).items()]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, asked_schema)

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        every = list(set().union(*asked["pre_tokens"]))
        pieces = {}
        for at in range(0, len(every), TEXTS_AT_ONCE):
            part = every[at : at + TEXTS_AT_ONCE]
            pieces.update(zip(part, (len(ids) // ID_BYTES for ids in encode_each(tokenizer, part))))
        replies = [planes(np.array([pieces[t] for t in tokens])) for tokens in asked["pre_tokens"]]
        return pd.DataFrame({"block": asked["block"], "steps": asked["steps"], "pieces": replies})

    def total(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        none = np.zeros(0, np.int64)
        places = np.concatenate([none, *(np.cumsum(from_planes(s)) for s in replies["steps"])])
        pieces = np.zeros(len(places), np.int64)
        pieces[places] = np.concatenate([none, *map(from_planes, replies["pieces"])])
        distinct, steps, frequencies = (from_planes(row[c]) for c in ("distinct", "steps", "frequencies"))
        ends = np.cumsum(distinct)
        walked = np.append(0, np.cumsum(steps))
        ranks = walked[1:] - np.repeat(walked[ends - distinct], distinct)
        sums = np.append(0, np.cumsum(pieces[ranks] * frequencies))
        return pd.DataFrame({"doc_id": pd.array(row["doc_ids"], "Int64"), "n_bytes": row["n_bytes"],
                             "n_tokens": sums[ends] - sums[ends - distinct]})

    replies = (blocks.select("block", "pre_tokens").mapInArrow(ask, ASKED)
               .groupBy("shard").applyInPandas(answer, REPLIES))
    kept = spark.read.schema(BLOCKS).parquet(path).drop("pre_tokens")
    totals = kept.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(total, COUNTS)
    return totals.withColumn("over_limit", F.col("n_tokens") > limit)
