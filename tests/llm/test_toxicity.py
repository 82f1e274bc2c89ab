"""The classifier finds marked words in texts it has not seen. All texts and marked words are made up."""

from __future__ import annotations

import random

import numpy as np
from odd_documents import SCHEMA, odd_documents, odd_rows, prose
from pyspark.sql import functions as F

from quotestar.llm.toxicity import (
    PART_WORDS, drop_toxic, fit_toxicity, held_out, languages, score_toxicity, train, word_buckets,
)

MARKED = ["grobnik", "vlumpf", "skarzo"]


def labelled_rows(n: int) -> list[tuple[int, str, int]]:
    pick = random.Random(7)
    rows = []
    for i in range(n):
        words, toxic = prose(i, pick.randint(20, 200)).split(" "), pick.random() < 0.3
        if toxic:
            words.insert(pick.randrange(len(words)), pick.choice(MARKED).upper() + "!")
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_documents_are_scored_right(spark):
    rows = labelled_rows(1_500)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    unseen = score_toxicity(docs, model).where(held_out(F.col("doc_id"))).collect()
    right = [(r.score >= 0.5) == rows[r.doc_id][2] for r in unseen]
    assert len(right) > 200 and np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 for r in unseen)
    clean = {r.doc_id for r in drop_toxic(docs, model).collect()}
    assert clean == {r.doc_id for r in score_toxicity(docs, model).where("score < 0.5").collect()}
    # A marked word counts wherever it stands in a long text.
    long = ["kara "] * (2 * PART_WORDS + 10)
    for at in (0, PART_WORDS - 1, PART_WORDS, len(long) - 1):
        some = [*long[:at], "skarzo ", *long[at:]]
        assert model.scores([word_buckets("".join(some))])[0] > model.scores([word_buckets("".join(long))])[0]


def test_languages_by_function_words():
    texts = ["the cat and the dog of it", "der Hund und die Katze", "le chat et la souris dans les", "el gato y los perros", "", "xyz"]
    assert languages([word_buckets(t) for t in texts]).tolist() == [1, 0, 3, 2, 4, 4]


def test_scores_are_defined_without_labels_and_for_odd_documents(spark):
    nothing = train([], np.empty(0, bool))
    one_kind = train([word_buckets("a b")] * 10, np.zeros(10, bool))
    docs = odd_documents(spark, lang="score", source="clean")
    for model in (nothing, one_kind):
        rows = score_toxicity(docs, model).collect()
        assert len(rows) == len(odd_rows()) and all(0 <= r.score <= 1 for r in rows)
        assert drop_toxic(docs, model).columns == docs.columns
    assert score_toxicity(spark.createDataFrame([], SCHEMA), nothing).count() == 0


def test_the_order_of_rows_changes_nothing(spark):
    rows = labelled_rows(150)
    found = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame([row[:2] for row in order], "doc_id long, text string").repartition(1 + len(found) * 4)
        labels = spark.createDataFrame([(i, toxic) for i, _, toxic in order], "doc_id long, toxic int")
        found.append({r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()})
    assert found[0] == found[1]


def test_a_score_does_not_depend_on_the_texts_read_with_it():
    rows = labelled_rows(300)
    texts = [word_buckets(text) for _, text, _ in rows]
    model = train(texts, np.array([toxic for *_, toxic in rows], bool))
    together = model.scores(texts)
    assert [model.scores([text])[0] for text in texts] == together.tolist()
    assert model.scores(texts[7:])[::-1].tolist() == together[7:][::-1].tolist() == model.scores(texts[:6:-1]).tolist()
