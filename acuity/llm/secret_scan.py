"""Find credentials in texts with regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over trigrams. The index
lists, for each trigram that some rule asks for, the documents that hold it.
Intersecting these postings leaves the candidates of each rule, and only these
are searched with its expression. A rule that asks for no trigram, such as a run
of hexadecimal digits, is searched in every document. Everything is built from
Spark's own functions.

Missing texts count as empty and have no spans. Texts are searched whole,
however long. Repeated documents each get their own row, an empty table gives an
empty result, and other columns of the input are not looked at.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.llm.trigrams import trigram_query
from acuity.operators.joins import broadcast_if_small
from acuity.session import checkpointed

BLOCK = 500  # matches whose places are added up together


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and the least length of one part of it."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]{1,20} )?PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,2000}\.eyJ[A-Za-z0-9_-]{8,2000}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[A-Za-z0-9._%+-]{1,100}:[^\x20\x09-\x0D/@:]{3,100}@"),
)

SPAN = "struct<kind:int,start:int,end:int>"


def text_key() -> Column:
    """Names a document in the index. If two share a key, both may become candidates, no more."""
    return F.xxhash64("doc_id", "text")


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings: one row per document and each of ``trigrams`` in its lower-case text."""
    wanted = F.array(*map(F.lit, trigrams))
    # The array around the lower-case text keeps it from being formed for every trigram.
    held = F.flatten(F.transform(
        F.array(F.lower("text")), lambda low: F.filter(wanted, lambda t: F.contains(low, t))))
    return docs.select(F.explode(held).alias("trigram"), text_key().alias("key"))


def candidates(index: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """Keys of the documents whose trigrams meet a rule's query, with the numbers of these rules.

    The clauses are a short table made from the rules. Copies of a document add
    to the same counts, which can only let more documents through.
    """
    terms = [(t, rule, n, len(clause)) for rule, clauses in queries.items()
             for n, clause in enumerate(clauses) for t in sorted(clause)]
    clauses = index.sparkSession.createDataFrame(terms, "trigram string, rule int, clause int, size int")
    met = (index.join(F.broadcast(clauses), "trigram").groupBy("key", "rule", "clause", "size")
           .agg(F.count(F.lit(1)).alias("found")).filter("found >= size"))
    return met.groupBy("key").agg(F.collect_set("rule").alias("rules"))


def spans(text: Column, rule: Rule, number: int) -> Column:
    """Where ``rule`` matches: code points from the text's start, in order, without overlaps.

    A place is the sum of the lengths before it. The sums are formed in blocks,
    so that a text with very many matches doesn't copy a growing list for each.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("core"))
    sizes = F.transform(parts, lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.length(p["hit"]).alias("hit"), F.length(p["core"]).alias("core")))
    # The last gap has no match behind it. An array around the sizes keeps them from being formed for every block.
    sizes = F.filter(sizes, lambda p: p["hit"].isNotNull())
    blocks = F.flatten(F.transform(F.array(sizes), lambda s: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(s) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(s, b * BLOCK + 1, BLOCK))))

    def add_match(done: Column, p: Column) -> Column:
        start = done["at"] + p["gap"]
        span = F.struct(F.lit(number).alias("kind"), start.alias("start"), (start + p["hit"]).alias("end"))
        kept = F.when(p["core"] >= rule.least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct((start + p["hit"]).alias("at"), F.concat(done["spans"], kept).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.concat(done, F.array(F.aggregate(block, begin, add_match)))

    first = F.array(F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")))
    found = F.flatten(F.transform(F.aggregate(blocks, first, add_block), lambda b: b["spans"]))
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document: its spans by start, then in the order of ``rules``.

    A span has the position of its rule in ``rules``, its start and its end
    (exclusive), counted in code points. Rules don't hide each other's spans.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {n: trigram_query(rule.pattern) for n, rule in enumerate(rules)}
    queries = {n: clauses for n, clauses in queries.items() if all(clauses)}
    trigrams = sorted({t for clauses in queries.values() for clause in clauses for t in clause})
    keyed = docs.withColumn("key", text_key())
    if trigrams:
        chosen = checkpointed(candidates(trigram_index(docs, trigrams), queries))
        keyed = keyed.join(broadcast_if_small(chosen), "key", "left")
    else:
        keyed = keyed.withColumn("rules", F.lit(None).cast("array<int>"))
    found = [
        F.when(F.array_contains("rules", n), spans(F.col("text"), rule, n)) if n in queries
        else spans(F.col("text"), rule, n)
        for n, rule in enumerate(rules)
    ]
    every = F.flatten(F.filter(F.array(*found), lambda part: part.isNotNull()))
    by_start = F.array_sort(F.transform(every, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return keyed.select("doc_id", by_start.alias("secrets"))
