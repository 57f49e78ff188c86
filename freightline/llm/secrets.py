"""Secret scans: credentials in text, judged by who owns them across the corpus.

Each text is searched for assignments (``password = ...``), cloud access
keys, long hexadecimal strings and the key formats of well-known services.
Every value found becomes a hash, and the corpus is asked how many distinct
repositories and owners hold it.  A value that several owners hold is a
widely copied example; one that stays with an owner looks live.

Only Spark's own functions run here.  Texts are scanned once; everything
after that works on the spans found, which are written to the checkpoint
folder.  The counts are combined before each shuffle, so a value in a third of
all documents does not burden one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.text import let, text_digest, whole_row
from freightline.sources.sinks import keep

#: Kinds in the order in which they are listed at equal starts: pattern, the
#: group that holds the secret itself, and that group's least length.
KINDS = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "service": (r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}"
                r"|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 20),
}
#: Kinds that are always reported; others only if they look live.
BASE = ("assign", "access", "hex")
#: A value held by this many owners is a widely copied example.
EXAMPLE_OWNERS = 3
PLACEHOLDER = "<secret>"

_SPANS = "array<struct<start:int,kind:int,end:int,hash:bigint>>"


def _find(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """Spans of one kind, in code points with an exclusive end.

    Spark has no function for the places of all matches, so they are added up
    from the lengths of the matches and of the pieces between them.
    """
    p = F.lit(pattern)

    def place(found: Column) -> Column:
        values = found if group == 0 else F.regexp_extract_all(text, p, F.lit(group))
        pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("all"), values.alias("value"))
        start = lambda a, x: a["at"] + F.length(x["gap"])
        step = lambda a, x: F.struct(
            (start(a, x) + F.coalesce(F.length(x["all"]), F.lit(0))).alias("at"),
            F.when(F.length(x["value"]) >= least, F.concat(a["out"], F.array(F.struct(
                start(a, x).alias("start"), F.lit(number).alias("kind"),
                (start(a, x) + F.length(x["all"])).alias("end"), F.xxhash64(x["value"]).alias("hash")))))
            .otherwise(a["out"]).alias("out"))
        zero = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))
        return F.aggregate(pieces, zero, step, lambda a: a["out"])

    return let(F.regexp_extract_all(text, p, F.lit(0)),
               lambda found: F.when(F.size(found) > 0, place(found)).otherwise(F.array().cast(_SPANS)))


def find_spans(text: Column) -> Column:
    """All candidate spans of a text by start, then kind; none for a NULL text."""
    return let(F.coalesce(text, F.lit("")), lambda t: F.sort_array(F.concat(
        *[_find(t, i, *rule) for i, rule in enumerate(KINDS.values())])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per document: id, digest (of the text) and spans.

    Each span has start, kind (its number in ``KINDS``), end and live, which is
    false where at least ``example_owners`` owners hold the same value.  A
    NULL owner counts as none.  Repeated rows stay repeated.
    """
    scanned = keep(docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.col(repository_col).cast("string").alias("repository"), F.col(owner_col).cast("string").alias("owner"),
        find_spans(F.col(text_col)).alias("spans")))
    spans = scanned.filter(F.size("spans") > 0).select("id", "digest", "repository", "owner", F.inline("spans"))
    held = spans.groupBy("hash").agg(F.count_distinct("repository").alias("repositories"),
                                     F.count_distinct("owner").alias("owners"))
    live = (F.col("owners") < example_owners) | (F.col("repositories") < example_owners)
    judged = (spans.join(held, "hash").groupBy("id", "digest")
              .agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end", live.alias("live")))).alias("spans")))
    s, j = scanned.alias("s"), judged.alias("j")
    return s.join(j, F.col("s.id").eqNullSafe(F.col("j.id")) & (F.col("s.digest") == F.col("j.digest")), "left") \
            .select("s.id", "s.digest", F.coalesce("j.spans", F.array().cast(
                "array<struct<start:int,kind:int,end:int,live:boolean>>")).alias("spans"))


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """The text with its live spans replaced; spans that overlap become one placeholder."""
    def step(a: Column, s: Column) -> Column:
        apart = s["start"] >= a["at"]
        gap = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                        F.when(apart, F.concat(a["out"], F.array(F.concat(gap, F.lit(placeholder)))))
                        .otherwise(a["out"]).alias("out"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, a["at"] + 1, F.length(text)))
    return F.aggregate(F.filter(spans, lambda s: s["live"]), zero, step, rest)


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents, same columns, with every live-looking secret replaced by a placeholder.

    Widely copied examples stay.  Texts without a live secret, NULL ones
    included, are unchanged.
    """
    found = (scan_secrets(docs, id_col, text_col, **settings)
             .filter(F.exists("spans", lambda s: s["live"])).dropDuplicates(["id", "digest"]))
    d = whole_row(docs).alias("d")
    text, f = F.col("d.doc")[text_col], found.alias("f")
    both = d.join(f, F.col("d.doc")[id_col].eqNullSafe(F.col("f.id")) & (text_digest(text) == F.col("f.digest")), "left")
    clean = F.when(F.col("f.spans").isNull(), text).otherwise(redact(text, F.col("f.spans")))
    return both.select(*[(clean if c == text_col else F.col("d.doc")[c]).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and those that look live."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    base = lambda s: s["kind"] < len(BASE)
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return scan_secrets(docs).select(
        F.col("id").alias("doc_id"), *[count(i).alias(f"n_{k}") for i, k in enumerate(BASE)],
        F.sha2(_listed(F.filter("spans", base)), 256).alias("base_sha256"),
        _listed(F.filter("spans", lambda s: base(s) | s["live"])).alias("spans"),
        _listed(F.filter("spans", lambda s: s["live"])).alias("live_spans"))
