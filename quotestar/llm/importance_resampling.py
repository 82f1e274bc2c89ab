"""Draw documents that resemble a target corpus, by importance weights over hashed word runs.

Every run of up to `most_words` consecutive words is a feature and is hashed
into a bucket. A bucket that is more frequent in the target than in the
documents has a positive gain, and a document's weight is the sum of the gains
of its features. Gumbel noise on top turns taking the highest scores into drawing
without replacement, in proportion to the exponential of the weights.

Features are found by scanning a text whose words are separated by single
spaces. Matches may overlap and must begin and end at a space, so each match is a
run of words and its bytes are hashed as they stand.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.llm.ordering import numbered
from quotestar.llm.storage import shared_copy
from quotestar.llm.texts import map_texts

BUCKETS = 10_000
SEED = 2024
# Words are made of ASCII digits and letters and of everything beyond ASCII; A-Z become lower case.
FOLDED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
GAPS = regex.compile(rb" +")


def run_pattern(words: int) -> regex.Pattern:
    """Finds every run of `words` words, if matches may overlap."""
    return regex.compile(rb"(?<= )[^ ]+(?: [^ ]+){%d}(?= )" % (words - 1))


def run_hashes(text: str | None, patterns: list[regex.Pattern]) -> list[np.ndarray]:
    """For each pattern the CRC-32 of each of its runs in the whole text; a null text has none."""
    words = GAPS.sub(b" ", b" " + (text or "").encode().translate(FOLDED) + b" ")
    return [
        np.fromiter((zlib.crc32(run[0]) for run in pattern.finditer(words, overlapped=True)), np.uint32)
        for pattern in patterns
    ]


def word_run_features(docs: DataFrame, text_col: str, keep: list[str], most_words: int, buckets: int) -> DataFrame:
    """The columns in `keep`, n_words, and `features`: the bucket of each word run of each text."""

    def find(texts: list[str | None]) -> list[pa.Array]:
        patterns = [run_pattern(n) for n in range(1, most_words + 1)]
        found = [run_hashes(text, patterns) for text in texts]
        hashes = np.concatenate([run for runs in found for run in runs] or [np.empty(0, np.uint32)])
        ends = np.cumsum([0] + [sum(map(len, runs)) for runs in found])
        features = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((hashes % buckets).astype(np.int32)))
        return [pa.array([len(runs[0]) for runs in found], pa.int64()), features]

    return map_texts(docs, text_col, "n_words long, features array<int>", find, keep)


def bucket_counts(features: DataFrame, buckets: int) -> list[int]:
    """How many features lie in each bucket."""
    counts = features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect()  # a row a bucket
    found = dict(map(tuple, counts))
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(raw: list[int], target: list[int]) -> np.ndarray:
    """Thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    of_raw, of_target = float(sum(raw) + len(raw)), float(sum(target) + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * of_raw / ((s + 1) * of_target))) for s, t in zip(raw, target)], np.int64)


def _weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace `features` by n_features and weight, the sum of their gains."""
    kept = features.drop("features")
    schema = T.StructType([*kept.schema.fields, *T._parse_datatype_string("n_features long, weight long").fields])

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.columns[-1]
            lengths = runs.value_lengths().to_numpy().astype(np.int64)
            ends = np.cumsum(lengths)
            sums = np.concatenate([[0], np.cumsum(gains[runs.flatten().to_numpy()])])
            weights = sums[ends] - sums[ends - lengths]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(lengths), pa.array(weights)], schema.names)

    return features.select(*kept.columns, "features").mapInArrow(weigh, schema)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    most_words: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score all documents against the texts of `target` and draw `percent` of those with `least_words` words.

    Returns one row per row: the id column, n_features, weight, score, and
    rank, which counts the drawn documents from 1 by falling score, then rising
    id, and is null for all others. The noise depends on the seed and the id
    alone, so a draw can be repeated. A null id is scored like the text "null"
    and comes last among equal scores. Null and empty texts have no features and
    weigh 0; an empty target makes frequent buckets weigh less. Other columns
    are ignored.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    features = shared_copy(word_run_features(named, "text", ["id"], most_words, buckets), "word_runs")
    wanted = word_run_features(target, text_col, [], most_words, buckets)
    weighed = _weigh(features, bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    enough = F.col("n_words") >= least_words
    scored = shared_copy(weighed.withColumn("score", F.col("weight") + noise), "importance_scores")
    ranked = numbered(scored, [(~enough).asc(), F.desc("score"), F.asc_nulls_last("id")], "place")
    drawn = percent * scored.where(enough).count() // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
