"""From raw documents to training sequences, in stages.

Each stage takes the documents that the one before it kept and decides over
all of them. Its result is written to the cluster's shared folder before the
next stage reads it, so a lost executor never sets the work back by more than
a stage. All stages but the last return whole documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quotestar.llm.exact_dedup import drop_exact_duplicates
from quotestar.llm.packing import pack, token_pieces
from quotestar.llm.quality_rules import drop_low_quality, fit_quality_rules
from quotestar.llm.simhash import drop_near_duplicates
from quotestar.llm.storage import shared_copy
from quotestar.llm.toxicity import drop_toxic, fit_toxicity


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rules or the learned quality rules reject."""
    return drop_low_quality(docs, fit_quality_rules(docs, _table(spark, sf_dir, "labels")))


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, fit_toxicity(docs, _table(spark, sf_dir, "labels")))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that differs in a few words."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into pieces of token ids and give each its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, tokenizer, with_ids=True))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_clean),
    ("exact_dedup", keep_one_of_equal),
    ("simhash_near_dedup", keep_one_of_similar),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = shared_copy(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
