"""The operators over the whole tables of one folder.

Every function takes a session and the folder that holds the tables, and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.byte_bpe import decode_ids, encode_texts
from quotestar.llm.exact_dedup import exact_duplicates
from quotestar.llm.importance_resampling import resample
from quotestar.llm.line_dedup import dedup_lines
from quotestar.llm.main_text import extract_main_text
from quotestar.llm.merkle import build_manifest, fold_proof, prove_records, record_digest
from quotestar.llm.packing import pack, token_pieces
from quotestar.llm.quality_rules import fit_quality_rules, judge_quality
from quotestar.llm.setsketch import similar_documents
from quotestar.llm.simhash import near_duplicates
from quotestar.llm.token_files import read_documents, write_token_files
from quotestar.llm.toxicity import fit_toxicity, held_out, score_toxicity
from quotestar.llm.web_archives import read_archives, write_archives


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = token_pieces(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pack(pieces).withColumn("length", F.col("length").cast("long"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return exact_duplicates(_table(spark, root, "documents"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    docs = _table(spark, root, "documents")
    return read_documents(write_token_files(docs, _tokenizer("byte_bpe_50k.json")), docs.schema["doc_id"].dataType)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, root, "pages"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives and describe each record as read back from them."""
    records = read_archives(write_archives(_table(spark, root, "pages")), with_page=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that differ in a few words, by their fingerprints."""
    return near_duplicates(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model that did not see one in five of the labels."""
    docs = _table(spark, root, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, _table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return dedup_lines(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    docs = _table(spark, root, "documents")
    judged = judge_quality(docs, fit_quality_rules(docs, _table(spark, root, "labels")))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *base, "base_failed", "kept")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    tokens = decode_ids(encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def proved_documents(spark: SparkSession, root: str) -> DataFrame:
    """Check the proof of every document against the manifest's root, after line breaks were lost from half of them."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    docs = _table(spark, root, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))
    records = docs.select("doc_id", "source", record_digest(*fields, "text").alias("leaf"), record_digest(*fields, received).alias("received"))
    proved = prove_records(build_manifest(records, F.col("leaf"), "source", "doc_id"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    checked = proved.select(
        "record.doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), fold_proof(F.col("record.received"), F.col("proof")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark texts first."""
    return resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return similar_documents(_table(spark, root, "documents"), shingle_words=2)
