"""The random field against enumeration, and its accuracy on labels it never saw."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import toxicity
from footfall.llm.store import documents
from tests.llm.samples import no_documents, odd_documents


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.floats(-4, 4), min_size=1, max_size=5), min_size=1, max_size=3),
       st.lists(st.floats(-2, 2), min_size=4, max_size=4))
def test_marginals_equal_enumeration(docs, moves):
    moves = np.array(moves).reshape(2, 2)
    first = np.concatenate([[True, *[False] * (len(doc) - 1)] for doc in docs])
    got, pairs = toxicity.marginals(np.concatenate(docs), first, moves)
    expected, expected_pairs = [], np.zeros((2, 2))
    for doc in docs:
        total, on, steps = 0.0, np.zeros(len(doc)), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=len(doc)):
            weight = np.exp(np.dot(tags, doc) + sum(moves[a, b] for a, b in itertools.pairwise(tags)))
            total += weight
            on += weight * np.array(tags)
            for a, b in itertools.pairwise(tags):
                steps[a, b] += weight
        expected.extend(on / total)
        expected_pairs += steps / total
    np.testing.assert_allclose(got, expected, atol=1e-9)
    np.testing.assert_allclose(pairs, expected_pairs, atol=1e-9)


def test_held_out_labels_are_met(spark, tables):
    folder = str(tables / "sf0.1")
    scored = toxicity.toxicity_scores(spark, folder)
    assert scored.count() == documents(spark, folder).count()
    rows = (scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
            .select("toxic", "predicted", "score", F.size("spans").alias("n")).collect())
    right = sum(r.toxic == r.predicted for r in rows) / len(rows)
    toxic = [r for r in rows if r.toxic]
    assert right > 0.97 and sum(r.predicted for r in toxic) > 0.85 * len(toxic)
    assert all((r.n > 0) == (r.predicted == 1) and 0 <= r.score <= 1 for r in rows)


# Made-up texts; "grumblefish" stands for an insult.
PLAIN = [f"the {a} {b} walks over the {c} hill number {i}" for i, (a, b, c) in
         enumerate(itertools.product(("red", "old", "big"), ("dog", "cat", "man"), ("far", "near", "green")))]


def test_spans_name_the_offending_words():
    bad = [text.replace("walks", "Grumblefish!") for text in PLAIN[:14]]
    model = toxicity.fit([*PLAIN, *bad], [0] * len(PLAIN) + [1] * len(bad))
    text = "Ünder a new hill, grumblefish? yes"
    (score, spans), (clean, none) = toxicity.tag([text, "a new hill"], toxicity._WordScores(model), model["moves"])
    assert score > 0.5 and [text[s["begin"]:s["end"]] for s in spans] == ["grumblefish"]
    assert clean < 0.5 and none == []


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    got = toxicity.score_documents(docs, model).collect()
    assert len(got) == docs.count() and all(r.score < 0.5 and r.spans == [] for r in got)
    assert toxicity.score_documents(no_documents(spark), model).count() == 0


def test_parts_give_the_same_marginals(monkeypatch):
    random = np.random.default_rng(1)
    weights, first, moves = random.normal(size=500), random.random(500) < 0.1, random.normal(size=(2, 2))
    first[0] = True
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 60)
    for got, expected in zip(toxicity.marginals_in_parts(weights, first, moves), toxicity.marginals(weights, first, moves)):
        assert np.allclose(got, expected)


def test_a_thousand_documents_of_each_class_are_read(spark, monkeypatch):
    # Made-up texts without a common word.
    docs = spark.range(2800).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 8), i -> concat('w', id, 'x', i))) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: (len(texts), sum(toxic)))
    assert toxicity.train(docs, labels) == (2000, 1000)


def test_long_texts_are_tagged_alike_in_any_parts(monkeypatch):
    # "grumblefish" again; runs of it cross the ends of parts.
    bad = [text.replace("walks", "Grumblefish!") for text in PLAIN[:14]]
    model = toxicity.fit([*PLAIN, *bad], [0] * len(PLAIN) + [1] * len(bad))
    scores, moves = toxicity._WordScores(model), model["moves"]
    texts = [" ".join(bad), "grumblefish " * 50, "a new hill\n" * 30, "x" * 90, " .. " * 40, "grumblefish," * 20, ""]
    whole = toxicity.tag_batch(pa.array([*texts, None]), scores, moves)
    assert whole[1][1] == [{"begin": 0, "end": 599}]
    for size in (1, 2, 7, 16):
        monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", size)
        monkeypatch.setattr(toxicity, "LETTERS_AT_ONCE", 4 * size)
        got = toxicity.tag_batch(pa.array([*texts, None]), scores, moves)
        assert [spans for _, spans in got] == [spans for _, spans in whole]
        np.testing.assert_allclose([score for score, _ in got], [score for score, _ in whole], atol=1e-9)
