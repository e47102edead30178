"""From raw documents to packed training rows.

``STAGES`` lists the steps in order.  Each takes the documents that the one
before has written and returns those it keeps, all columns included; the last
returns packed rows of token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trawlspark.llm.decontamination import decontaminated
from trawlspark.llm.mixing import mixed_documents
from trawlspark.llm.packing import packed_rows
from trawlspark.llm.quality import accepted, train_quality_model
from trawlspark.llm.queries import END_OF_TEXT, table
from trawlspark.llm.simhash import one_per_group
from trawlspark.llm.tokenizers_io import default_tokenizer
from trawlspark.session import shared_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents that the co-trained quality classifier doesn't reject."""
    return accepted(docs, train_quality_model(docs, table(spark, store, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """One document of each near-duplicate group: four-word shingles, four bits."""
    return one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminated(docs, table(spark, store, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents as the source mix takes them, repeated where a source must grow."""
    return mixed_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Packed rows of token ids."""
    return packed_rows(docs, default_tokenizer("byte_bpe_50k.tiktoken"), END_OF_TEXT)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, store: str) -> DataFrame:
    """All stages over a store's documents; each result is written to the shared folder and read again."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    rows = table(spark, store, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, rows, store).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
