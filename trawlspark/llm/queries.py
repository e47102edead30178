"""Each corpus operator applied to a store's tables with its production settings.

Every function takes ``(spark, store)``, the store being a folder of Parquet
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawlspark.llm.decontamination import contaminations
from trawlspark.llm.language import languages, train_language_model
from trawlspark.llm.lexical_search import ranked_documents
from trawlspark.llm.main_text import main_text
from trawlspark.llm.mixing import mixed_sizes
from trawlspark.llm.packing import packed_rows
from trawlspark.llm.periodic_runs import periodic_runs
from trawlspark.llm.quality import quality_scores, train_quality_model
from trawlspark.llm.repetition import repetition_rules
from trawlspark.llm.simhash import near_duplicate_groups
from trawlspark.llm.token_counts import token_counts
from trawlspark.llm.tokenizers_io import default_tokenizer
from trawlspark.llm.url_rules import SiteRule, url_verdicts

#: Closes a document: the first id that the byte-level BPE ranks leave free.
END_OF_TEXT = 50256


def table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{name}.parquet")


def near_copies(spark: SparkSession, store: str) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, fingerprint, component_id``."""
    groups = near_duplicate_groups(table(spark, store, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def repetition_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_rules(table(spark, store, "documents"))


def mixed_sources(spark: SparkSession, store: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixed_sizes(table(spark, store, "documents"))


def document_tokens(spark: SparkSession, store: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts(table(spark, store, "documents"), default_tokenizer())


def packed_documents(spark: SparkSession, store: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return packed_rows(table(spark, store, "documents"), default_tokenizer("byte_bpe_50k.tiktoken"), END_OF_TEXT)


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Quality scores of every document by a model co-trained on the store's labels."""
    docs = table(spark, store, "documents")
    return quality_scores(docs, train_quality_model(docs, table(spark, store, "labels")))


def benchmark_passages(spark: SparkSession, store: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the passage."""
    return contaminations(table(spark, store, "documents"), table(spark, store, "benchmark"))


def document_languages(spark: SparkSession, store: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents with a known one.

    ``held_out`` marks the third that the model never learns from.
    """
    docs = table(spark, store, "documents")
    third = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3))
    model = train_language_model(docs.where(third != 1))
    found = languages(docs, model)
    return found.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, store: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(table(spark, store, "pages")).select("page_id", "url", "text", "n_chars")


#: Sites whose pages are taken or left out whatever their address looks like otherwise.
SITE_RULES = (SiteRule("org", "/", True), SiteRule("example.org", "/es/", False), SiteRule("example.org", "/en/1", False),
              SiteRule("com", "/fr/", True), SiteRule("com", "/de/", False))


def page_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """Whether the address of every web page is allowed, and the site rule that decides."""
    return url_verdicts(table(spark, store, "pages"), SITE_RULES)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its most repetitive run, and digests of all runs and of the text without them.

    The most repetitive run has the most periods; of equal ones the first
    counts, then the one of the shortest period.
    """
    found = periodic_runs(docs)
    best = F.aggregate(
        "runs", F.lit(None).cast("struct<start:long,length:long,period:long>"),
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run)
        .otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def benchmark_matches(spark: SparkSession, store: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its words."""
    return ranked_documents(table(spark, store, "documents"), table(spark, store, "benchmark"))
