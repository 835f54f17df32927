"""How text filters interact: what each one removes in every order of applying them.

One pass over the texts notes which filters each document fails. Documents that fail the same filters
behave alike, so they are counted per source first. Each count is then folded over all orders of the
filters, and the results are added up element by element.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Each filter's bit in a document's mask of failures. E fails copies of earlier documents.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: bytes, characters: int) -> int:
    """The mask of filters A to D that a text fails.

    A: under 200 words; B: fewer than half of the words are distinct; C: over 2% capitals A-Z; D: any of #$%&*|.
    """
    words = text.split()  # at blanks and the ASCII controls from tab to carriage return
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (FILTERS["A"] * (len(words) < MIN_WORDS)
            | FILTERS["B"] * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
            | FILTERS["C"] * (100 * capitals > MAX_CAPITAL_PERCENT * characters)
            | FILTERS["D"] * (SYMBOLS.search(text) is not None))


def judge_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, digest) of every row: its source, its mask of A to D, and its text's digest."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            text = rows.column("text")
            sizes = pc.utf8_length(text).to_pylist()
            data = text.cast(pa.binary()).to_pylist()
            failed = [text_failures(t, n) for t, n in zip(data, sizes, strict=True)]
            digests = [hashlib.blake2b(t, digest_size=20).digest() for t in data]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("part"), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                                             names=["doc_id", "part", "failed", "digest"])

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, failed int, digest binary")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (part, failed): documents, and how many of them are labelled good and toxic.

    Copies of a text are added up before they meet, and only the first of them passes filter E.
    """
    known = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    rows = judge_texts(docs).join(known, "doc_id", "left").fillna(0, ["quality", "toxic"])
    # Documents without an id come after all others.
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "quality", "toxic")
    total = [F.sum(c).alias(c) for c in ("documents", "quality", "toxic")]
    copies = rows.withColumn("documents", F.lit(1).cast("long")).groupBy("digest", "part", "failed").agg(*total, F.min(first).alias("first"))
    texts = copies.groupBy("digest", "failed").agg(
        F.min("first").alias("first"), F.collect_list(F.struct("part", "documents", "quality", "toxic")).alias("parts"))
    # All copies fail E, and then the first one is moved to those that pass.
    late = F.col("failed").bitwiseOR(F.lit(FILTERS["E"]))
    one = lambda failed, n: F.struct(F.col("first.part").alias("part"), failed.alias("failed"), F.lit(n).cast("long").alias("documents"),
                                     (n * F.col("first.quality")).cast("long").alias("quality"), (n * F.col("first.toxic")).cast("long").alias("toxic"))
    every = F.transform("parts", lambda p: F.struct(p["part"].alias("part"), late.alias("failed"), p["documents"].alias("documents"),
                                                    p["quality"].alias("quality"), p["toxic"].alias("toxic")))
    cells = texts.select(F.inline(F.concat(every, F.array(one(late, -1), one(F.col("failed"), 1)))))
    return cells.groupBy("part", "failed").agg(*total)


def _fold(orders: Column) -> Column:
    """One struct of weighted counts for each step of each order, for a row of (failed, documents, quality, toxic)."""
    failed, zero = F.col("failed"), F.lit(0).cast("long")
    empty = F.expr("cast(array() as array<struct<filter_order string, step int, filter string, "
                   + ", ".join(f"{c} bigint" for c in COUNTS) + ">>)")

    def steps(order: Column) -> Column:
        def step(state: Column, letter: Column) -> Column:
            bit = F.element_at(F.create_map(*[F.lit(v) for pair in FILTERS.items() for v in pair]), letter)
            gone, fails = failed.bitwiseAND(state["before"]) != 0, failed.bitwiseAND(bit) != 0
            count = lambda condition, weight="documents": F.when(condition, F.col(weight)).otherwise(zero)
            row = F.struct(
                F.array_join(order, "").alias("filter_order"), (F.size(state["rows"]) + 1).alias("step"), letter.alias("filter"),
                count(~gone & ~fails).alias("kept"), count(~gone & fails).alias("removed"), count(gone & fails).alias("redundant"),
                count(failed == bit).alias("unique_fails"), count(~gone & fails, "quality").alias("good_lost"),
                count(~gone & fails, "toxic").alias("toxic_lost"))
            return F.struct(state["before"].bitwiseOR(bit).alias("before"), F.concat(state["rows"], F.array(row)).alias("rows"))

        return F.aggregate(order, F.struct(F.lit(0).alias("before"), empty.alias("rows")), step, lambda state: state["rows"])

    return F.flatten(F.transform(orders, steps))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each place of every order, per source.

    ``docs`` has doc_id, source and text; ``labels`` has doc_id, quality and toxic. Other columns are ignored.
    Null sources and texts count as empty. Among equal texts the smallest id is the original; of rows that
    also share the id, one is. A document with several labels is good or toxic if any of them says so.
    Returns a row per (part, filter_order, step): documents kept after the step, removed by it, redundant
    (fail it but were removed earlier), unique_fails (fail this filter only), good_lost, toxic_lost, and
    shapley, what its filter removes in all orders together. An empty table gives no rows.
    """
    orders = F.array(*[F.array(*map(F.lit, order)) for order in permutations(FILTERS)])
    add = lambda a, b: F.struct(a["filter_order"].alias("filter_order"), a["step"].alias("step"), a["filter"].alias("filter"),
                                *[(a[c] + b[c]).alias(c) for c in COUNTS])
    # At most 32 masks of a source meet here.
    folded = failure_counts(docs, labels).where("documents > 0").select("part", _fold(orders).alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("all"))
    merged = folded.select("part", F.inline(F.aggregate(F.slice("all", 2, 32), F.col("all")[0], lambda a, b: F.zip_with(a, b, add))))
    shares = merged.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return merged.join(shares, ["part", "filter"]).select("part", "filter_order", "step", *COUNTS, "shapley")


def document_filters(spark: SparkSession, data: str) -> DataFrame:
    """The audit of all documents of a folder."""
    return audit_filters(spark.read.parquet(f"{data}/documents.parquet"), spark.read.parquet(f"{data}/labels.parquet"))
