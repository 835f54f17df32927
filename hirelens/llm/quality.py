"""Quality rules: plain text statistics, then a likelihood ratio between trusted and raw text.

Every document is scored by how much likelier its words and word pairs are under the trusted
documents than under the whole corpus. Both are multinomials over hashed n-grams. The mean log
ratio per n-gram decides, by a fixed threshold, so equal texts always get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .expressions import count_characters, let, split_words

#: Hash buckets of the two multinomials; the table of ratios is this long whatever the corpus size.
BUCKETS = 1 << 18
#: Trusted documents that the target multinomial is fitted on, at most.
TRUSTED_DOCS = 20_000
#: Added to both counts of a bucket before they are compared.
SMOOTHING = 5.0
#: Documents whose mean log ratio lies below this are rejected.
MIN_RATIO = -0.15
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"


def _repeated_words(words: Column) -> Column:
    """Words lying in a three-word window that occurs at least twice in the text.

    A window is one long: its hash in the high bits, its position in the low ones. Sorting brings
    equal windows together, so no pairs of windows are compared.
    """
    def counted(high: Column) -> Column:
        keys = F.transform(F.slice(words, 1, F.size(words) - 2), lambda word, i: F.xxhash64(
            word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(high).bitwiseOR(i.cast("long")))
        same = lambda a, b: a.bitwiseXOR(b).bitwiseAND(high) == 0
        repeated = let(F.sort_array(keys), lambda k: F.filter(
            k, lambda x, i: same(x, F.get(k, i + 1)) | same(x, F.get(k, i - 1))))
        positions = F.transform(repeated, lambda x: x.bitwiseAND(F.bitwise_not(high)))
        return let(positions, lambda p: F.size(F.array_distinct(
            F.concat(p, F.transform(p, lambda x: x + 1), F.transform(p, lambda x: x + 2)))))

    high = F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(F.size(words).cast("long"))))
    return F.when(F.size(words) < 4, 0).otherwise(let(high, counted)).cast("long")


def _repeated_lines(text: Column) -> Column:
    return let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _with_ngrams(rows: DataFrame) -> DataFrame:
    """One row per word instead of ``words``: the buckets of the word and of its pair with the next."""
    pairs = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))
    each = rows.withColumn("pair", F.explode_outer(pairs)).drop("words")
    bucket = lambda *c: F.pmod(F.xxhash64(*c), F.lit(BUCKETS)).cast("int")
    return each.select("*", F.when(F.col("pair").isNotNull(), bucket("pair.word")).alias("word_bucket"),
                       F.when(F.col("pair").isNotNull(), bucket("pair.word", F.coalesce("pair.next", F.lit("")))).alias("pair_bucket")).drop("pair")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per bucket that occurs: the log ratio of trusted to raw n-gram frequency, in millionths.

    The raw side counts every document, the trusted side those named by ``trusted`` (doc_id). The
    ratio compares a bucket's trusted count with the count expected from its raw share, each
    raised by SMOOTHING, so rare buckets stay near 0. Without trusted n-grams every ratio is 0.
    """
    flagged = docs.join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left")
    grams = _with_ngrams(flagged.select("trusted", split_words(F.col("text")).alias("words"))).select(
        "trusted", F.explode(F.array("word_bucket", "pair_bucket")).alias("bucket")).where("bucket IS NOT NULL")
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    table = counts.agg((F.sum("target") / F.sum("raw")).alias("share"),
                       F.collect_list(F.struct("bucket", "raw", "target")).alias("counts"))
    ratio = F.log((F.col("target") + SMOOTHING) / (F.col("raw") * F.col("share") + SMOOTHING))
    return table.select("share", F.inline("counts")).select("bucket", F.round(1e6 * ratio).cast("long").alias("ratio"))


def trusted_documents(labels: DataFrame, limit: int = TRUSTED_DOCS) -> DataFrame:
    """Ids of at most ``limit`` documents labelled as good, picked by a hash of the id."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def judge_documents(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Judge every document of (doc_id, text) against plain rules and the trusted documents.

    Returns one row per input row: doc_id; n_words; word_chars (characters in words); n_symbols;
    n_dup_lines (lines equal to an earlier one); n_repeat_words (words in repeated three-word
    windows); base_failed (too few words or too many repeated ones); log_ratio (mean per n-gram,
    null without words); kept. Null texts have no words and fail. Repeated rows get equal
    verdicts; other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    split = rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", split_words(text).alias("words"),
        count_characters(text, SYMBOLS).cast("long").alias("n_symbols"), _repeated_lines(text).alias("n_dup_lines"))
    stats = split.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        _repeated_words(F.col("words")).alias("n_repeat_words"), "words")
    kept_columns = [c for c in stats.columns if c != "words"]
    ratios = F.broadcast(log_ratios(rows, trusted))
    grams = _with_ngrams(stats)
    for kind in ("word", "pair"):
        grams = grams.join(ratios.select(F.col("bucket").alias(f"{kind}_bucket"), F.col("ratio").alias(kind)), f"{kind}_bucket", "left")
    scored = grams.groupBy(*kept_columns).agg((F.avg(F.col("word") + F.col("pair")) / 2e6).alias("log_ratio")).drop("row")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_ratio))


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Quality verdict of every document, with the documents labelled as good as trusted text."""
    trusted = trusted_documents(spark.read.parquet(f"{data}/labels.parquet"))
    return judge_documents(spark.read.parquet(f"{data}/documents.parquet"), trusted)
