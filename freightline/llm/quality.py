"""Quality rules: fixed rules, then likeness to trusted text against the raw corpus.

Every document gets a handful of counted signals with fixed limits, and a
score: the log-likelihood ratio of its hashed n-grams between two
multinomials, one counted over trusted documents and one over the whole
corpus, divided by the number of n-grams.  The n-grams run over word endings,
because endings (inflection, trailing punctuation, symbol runs) recur in any
language while whole words are mostly rare.  One fixed limit on the score
decides for every document, so equal texts always get equal verdicts.

Only Spark's own functions run here.  The corpus counts are summed before the
shuffle, which then carries at most ``buckets`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.text import let, whole_row, words

#: n-gram hashes share this many counters.
BUCKETS = 1 << 15
#: Documents whose mean log-likelihood ratio is below this are rejected.
MIN_SCORE = -0.5
#: Trusted documents used for the target multinomial, at most.
MAX_TRUSTED = 10_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"


def _repeat_words(w: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twin = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(
                F.filter(s, lambda x, k: twin(x, k - 1) | twin(x, k + 1)), lambda x: x["i"]))

        steps = let(let(ordered, starts), lambda p: F.transform(
            p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    hashes = F.transform(F.slice(w, F.lit(1), F.size(w) - 2),
                         lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                   .otherwise(covered(h)))
    return F.when(F.size(w) > 3, repeated).otherwise(0)


def _ngram_buckets(w: Column, buckets: int) -> Column:
    """Counter numbers of the word-ending pairs of a text."""
    pairs = lambda e: F.transform(F.slice(e, F.lit(1), F.size(e) - 1), lambda x, i: F.pmod(
        F.xxhash64(x, F.get(e, i + 1)), F.lit(buckets)).cast("int"))
    return F.when(F.size(w) > 1, let(F.transform(w, lambda x: F.substring(x, -2, 2)), pairs)) \
            .otherwise(F.array().cast("array<int>"))


def ngram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", buckets: int = BUCKETS,
                  max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """One row with an array: the log-likelihood ratio of each n-gram counter.

    ``trusted`` lists ids of documents to imitate.  At most ``max_trusted`` of
    them, those with the smallest id hashes, form the target multinomial; the
    raw multinomial counts every document.  Both are smoothed by one count
    per bucket, so an empty corpus or no trusted id gives weights of zero or
    near it.
    """
    ids = (trusted.select(F.col(id_col).alias("id")).filter("id is not null").distinct()
           .orderBy(F.xxhash64("id"), "id").limit(max_trusted).withColumn("target", F.lit(1)))
    grams = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(ids), "id", "left")  # bounded by max_trusted
             .select("target", F.explode(let(words(F.col("text")), lambda w: _ngram_buckets(w, buckets)))
                     .alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("target").alias("target"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    dense = every.join(counts, "bucket", "left").fillna(0)
    lists = dense.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "target"))).alias("all"),
                      F.sum("raw").alias("n_raw"), F.sum("target").alias("n_target"))
    ratio = lambda x: F.when(F.col("n_target") > 0,
                             F.log((x["target"] + 1) / (F.col("n_target") + buckets))
                             - F.log((x["raw"] + 1) / (F.col("n_raw") + buckets))).otherwise(0.0)
    return lists.select(F.transform("all", ratio).alias("weights"))


def quality_signals(text: Column, weights: Column, buckets: int = BUCKETS,
                    min_score: float = MIN_SCORE) -> Column:
    """A struct of counted signals, the score and the verdict for one text.

    A NULL or empty text has no words and fails the length rule.
    """
    whole = F.coalesce(text, F.lit(""))

    def of_words(w: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
        n_grams = F.greatest(F.size(w) - 1, F.lit(1))
        total = let(weights, lambda v: F.aggregate(_ngram_buckets(w, buckets), F.lit(0.0),
                                                   lambda a, b: a + F.get(v, b)))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
            (total / n_grams).alias("score"))

    failed = lambda s: ((s["n_words"] < MIN_WORDS)
                        | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"]))
    return let(let(words(text), of_words), lambda s: F.struct(
        *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed(s).alias("base_failed"), s["score"].alias("score"),
        (~failed(s) & (s["score"] >= min_score)).alias("kept")))


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Each document as struct ``doc`` beside its signals and verdict, struct ``quality``.

    Repeated rows are judged one by one and stay repeated.  The documents are
    read twice, once for the corpus counts, and never shuffled.
    """
    weights = ngram_weights(docs, trusted, id_col, text_col).scalar()
    return whole_row(docs).withColumn("weights", weights).select(
        "doc", quality_signals(F.col("doc")[text_col], F.col("weights")).alias("quality"))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals and verdict of every document; documents labelled good are the trusted ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    trusted = spark.read.parquet(f"{tables_dir}/labels.parquet").filter("quality = 1")
    return judge_quality(docs.select("doc_id", "text"), trusted).select("doc.doc_id", "quality.*")
