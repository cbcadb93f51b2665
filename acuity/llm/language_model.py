"""Score texts with a smoothed bigram model kept in a distributed n-gram trie.

Documents are gathered in blocks of words. Each block sends its distinct
bigrams, with their counts in training documents, to the shards that own the
first words. A shard builds its part of the trie from all blocks, looks up what
each block asked for, and sends counts and quantised frequencies back. No
machine holds more than a block or a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.llm.trie import NgramTrie, restored
from acuity.llm.words import encoded, seeds, word_keys
from acuity.session import shared_path

BLOCK_WORDS = 1_000_000
SHARD_WORDS = 3_000_000
PRIOR = 1000.0  # how many observations of a context the unigram distribution weighs
END = seeds(1, 2)  # the token after the last word; it also stands before the first

BLOCKS = ("block long, doc_ids array<long>, held array<boolean>, lengths binary, words binary, "
          "tokens binary, train_tokens long, frequent array<long>, frequent_counts array<long>")
ASKED = "shard int, block long, words binary, counts binary, sizes binary, nexts binary, next_counts binary"
REPLIES = "block long, shard int, known long, counts binary, codes binary"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def raw(array: np.ndarray, kind: str) -> bytes:
    return array.astype(kind).tobytes()


def word_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Documents gathered in blocks: each one's tokens as numbers into the block's own word list."""

    def block(number: int, rows: list) -> pa.RecordBatch:
        ids, held, keys = zip(*rows)
        lengths = np.array([len(k) for k in keys])
        words, tokens = np.unique(np.concatenate(keys), return_inverse=True)
        train = np.repeat(~np.array(held, bool), lengths)
        counts = np.bincount(tokens[train], minlength=len(words))
        often = np.flatnonzero(counts > len(tokens) // 1000)
        row = {"block": number, "doc_ids": ids, "held": held, "lengths": raw(lengths, "<u4"),
               "words": raw(words, "<u8"), "tokens": raw(tokens, "<u4"), "train_tokens": int(train.sum()),
               "frequent": words[often].view(np.int64).tolist(), "frequent_counts": counts[often].tolist()}
        return pa.RecordBatch.from_pylist([row], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([
        ("block", pa.int64()), ("doc_ids", longs), ("held", pa.list_(pa.bool_())), ("lengths", pa.binary()),
        ("words", pa.binary()), ("tokens", pa.binary()), ("train_tokens", pa.int64()),
        ("frequent", longs), ("frequent_counts", longs)])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc, text, held in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "held"))):
                rows.append((doc, held, np.append(word_keys(encoded(text), fold=True), END)))
                size += len(rows[-1][2])
                if size >= BLOCK_WORDS:
                    yield block(number, rows)
                    number, rows, size = number + 1, [], 0
        if rows:
            yield block(number, rows)

    held = F.coalesce(held_out, F.lit(False)).alias("held")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held).mapInArrow(gather, BLOCKS)


class Block:
    """The distinct bigrams of a block, and which shard answers for which of them."""

    def __init__(self, row: dict, shards: int, busy: np.ndarray):
        self.words = np.frombuffer(row["words"], "<u8")
        self.tokens = np.frombuffer(row["tokens"], "<u4").astype(np.int64)
        self.lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        self.train = np.repeat(~np.array(row["held"], bool), self.lengths)
        # Every document ends with the end token, which thus stands before the next one's first word.
        before = np.append(np.searchsorted(self.words, END), self.tokens[:-1])
        pairs, self.pair_of = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.before, self.first, self.second = before, pairs // len(self.words), pairs % len(self.words)
        self.codes = (self.words >> np.uint64(32)).astype(np.uint32)
        self.home = (self.words % np.uint64(shards)).astype(np.int64)
        # The successors of a very frequent word are dealt over all shards.
        spread = np.isin(self.words, busy)[self.first]
        self.shard = np.where(spread, self.codes[self.second] % shards, self.home[self.first])

    def parts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each shard's words, its own ones and parents of its bigrams, and its bigrams, both in order."""
        by_shard = np.argsort(self.shard, kind="stable")
        by_home = np.argsort(self.home, kind="stable")
        shards = np.union1d(self.shard, self.home)
        pair_bounds = np.searchsorted(self.shard[by_shard], [shards, shards + 1])
        home_bounds = np.searchsorted(self.home[by_home], [shards, shards + 1])
        for i, shard in enumerate(shards.tolist()):
            pairs = by_shard[pair_bounds[0, i] : pair_bounds[1, i]]
            own = by_home[home_bounds[0, i] : home_bounds[1, i]]
            yield shard, np.union1d(own, self.first[pairs]), pairs


def answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Build one shard's trie from all that blocks counted, and look up what each of them asked."""
    kinds = {"words": "<u8", "counts": "<u4", "sizes": "<u4", "nexts": "<u4", "next_counts": "<u4"}
    blocks = [{n: np.frombuffer(row[n], k) for n, k in kinds.items()} for row in asked.to_dict("records")]
    every = {n: np.concatenate([b[n] for b in blocks]) for n in kinds}
    words, place = np.unique(every["words"], return_inverse=True)
    counts = np.bincount(place, every["counts"], len(words))
    links = (np.repeat(place, every["sizes"]).astype(np.uint64) << np.uint64(32)) | every["nexts"]
    seen = every["next_counts"] > 0
    links, place = np.unique(links[seen], return_inverse=True)
    totals = np.bincount(place, every["next_counts"][seen], len(links))
    trie = NgramTrie.build(words, counts, links >> np.uint64(32), links & np.uint64(0xFFFFFFFF), totals)

    known = int((trie.counts > 0).sum())
    replies = []
    for number, block in zip(asked["block"], blocks):
        index = trie.find(block["words"])
        codes = trie.frequency_codes(np.repeat(index, block["sizes"]), block["nexts"])
        replies.append((number, asked["shard"].iloc[0], known, raw(trie.counts[index], "<u8"), codes.tobytes()))
    return pd.DataFrame(replies, columns=["block", "shard", "known", "counts", "codes"])


def score_texts(docs: DataFrame, held_out: Column, prior: float = PRIOR) -> DataFrame:
    """Log10 probability of each document (``doc_id``, ``text``) under a model of the corpus.

    Documents for which ``held_out`` (a condition on their columns) is true are
    scored but not learned from. Tokens are words, A-Z as a-z, and one end
    token. ``base_score`` uses add-one smoothed word counts alone; ``score``
    mixes them with the frequencies after the word before, the more of those
    the more often that word was seen. NULL texts are empty and consist of the
    end token; rows that share an id are scored each on its own; a NULL id
    counts as not held out; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = shared_path(spark, "language-model", unique=True)
    word_blocks(docs, held_out).write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    train = blocks.agg(F.coalesce(F.sum("train_tokens"), F.lit(0))).first()[0]
    shards = max(1, train // SHARD_WORDS)
    pairs = blocks.select(F.explode(F.arrays_zip("frequent", "frequent_counts")).alias("f"))
    frequent = (pairs.groupBy("f.frequent").agg(F.sum("f.frequent_counts").alias("n"))
                .filter(F.col("n") > train / (4 * shards)))
    # At most four words for each shard can be that frequent.
    busy = np.array([r[0] for r in frequent.select("frequent").collect()], np.int64).view(np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, shards, busy)
                counts = np.bincount(block.tokens[block.train], minlength=len(block.words))
                pair_counts = np.bincount(block.pair_of[block.train], minlength=len(block.first))
                rows = []
                for shard, words, pairs in block.parts():
                    own = np.where(block.home[words] == shard, counts[words], 0)
                    sizes = np.bincount(np.searchsorted(words, block.first[pairs]), minlength=len(words))
                    rows.append((shard, row["block"], raw(block.words[words], "<u8"), raw(own, "<u4"),
                                 raw(sizes, "<u4"), raw(block.codes[block.second[pairs]], "<u4"),
                                 raw(pair_counts[pairs], "<u4")))
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    ["shard", "block", "words", "counts", "sizes", "nexts", "next_counts"])

    # Successor codes follow the order of the word list, so both sides see them in one order.
    (blocks.mapInArrow(ask, ASKED).groupBy("shard").applyInPandas(answer, REPLIES)
     .write.option("compression", "zstd").parquet(f"{path}/replies"))
    replies = spark.read.schema(REPLIES).parquet(f"{path}/replies")
    per_shard = replies.groupBy("shard").agg(F.max("known").alias("known"))
    distinct = per_shard.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]

    def score(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        block = Block(row, shards, busy)
        counts = np.zeros(len(block.words))
        codes = np.zeros(len(block.first), np.uint16)
        by_shard = found.set_index("shard")
        for shard, words, pairs in block.parts():
            reply = by_shard.loc[shard]
            own = block.home[words] == shard
            counts[words[own]] = np.frombuffer(reply["counts"], "<u8")[own]
            codes[pairs] = np.frombuffer(reply["codes"], "<u2")
        after, context = counts[block.tokens], counts[block.before]
        base = (after + 1) / (train + distinct + 1)
        # Quantising rounds down, so the probabilities after a word sum to one at most.
        mixed = (restored(codes)[block.pair_of] + prior * base) / (context + prior)
        starts = np.append(0, np.cumsum(block.lengths)[:-1])
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], "Int64"), "held_out": row["held"], "n_tokens": block.lengths,
            "n_known": np.add.reduceat((after > 0).astype(np.int64), starts), "train_tokens": train,
            "base_score": np.add.reduceat(np.log10(base), starts),
            "score": np.add.reduceat(np.log10(mixed), starts)})

    kept = blocks.select("block", "doc_ids", "held", "lengths", "words", "tokens")
    return kept.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(score, SCORES)
