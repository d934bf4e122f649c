"""Tests for the ordinal toxicity model's gradients and its accuracy on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from marketlens.llm import ordinal, toxicity
from marketlens.llm.tables import read_documents, read_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)

# Synthetic insults, keyed by the toxicity grade of a text that contains them.
INSULTS = {
    0: [""],
    1: ["grumple", "snarf"],
    2: ["blorgh", "vrexx"],
    4: ["zkarn", "Qwoth!"],
}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 4, 30)
    point = np.append(rng.normal(size=30), [-1.0, 0.2, 1.5])

    def loss(params: np.ndarray) -> float:
        bounds = np.array([-np.inf, *params[30:], np.inf])
        cdf = 1 / (1 + np.exp(params[:30] - bounds[[grades, grades + 1]]))
        return -np.log(cdf[1] - cdf[0]).sum()

    numeric = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(33)
    ]
    analytic = np.concatenate(ordinal.compute_gradients(point[:30], grades, point[30:]))
    assert analytic == pytest.approx(numeric, abs=1e-6)


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents, their grades, and a model trained on the first 600 documents."""
    rng = random.Random(3)
    grades = rng.choices(list(INSULTS), [5, 1, 1, 1], k=800)
    texts = [
        f"{generate_text(rng, rng.randint(5, 80))} {rng.choice(INSULTS[grade])}"
        for grade in grades
    ]
    docs_df = make_documents_df(spark, texts)
    labels = [
        *enumerate(grades[:600]),
        (0, grades[0]),
        (None, 1),
        (700, None),
        (9999, 2),
    ]
    model = toxicity.train(
        docs_df, spark.createDataFrame(labels, "doc_id long, grade int")
    )
    return docs_df, grades, model


def test_predicts_held_out_grades(graded):
    docs_df, grades, model = graded
    assert (
        model.grades.tolist() == list(INSULTS) and (np.diff(model.thresholds) > 0).all()
    )
    predictions = index_by_key(model.score(docs_df.where("doc_id >= 600")))
    assert (
        np.mean(
            [abs(row.expected_severity - grades[i]) for i, row in predictions.items()]
        )
        < 0.1
    )
    assert all(row.is_toxic == (grades[i] > 0) for i, row in predictions.items())


def test_detects_unseen_variants_of_an_insult(spark):
    rng = random.Random(4)
    texts = [
        f"{generate_text(rng, 40)} {'blorgh' * (i % 4 == 0)}{generate_text(rng, 1)}{i}"
        for i in range(300)
    ]
    flags = [(i, int(i % 4 == 0)) for i in range(200)]
    docs_df = make_documents_df(spark, texts)
    labels_df = spark.createDataFrame(flags, "doc_id long, toxic int")
    scored_df = toxicity.train_from_flags(docs_df, labels_df).score(
        docs_df.where("doc_id >= 200")
    )
    assert index_by_key(scored_df.where("is_toxic")).keys() == set(range(200, 300, 4))


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, graded):
    model = graded[2]
    trailing_insult_text = "xx " * 400_000 + "zkarn"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (8, "snarf"),
        (8, "snarf"),
        (9, trailing_insult_text),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows), "is_toxic expected_severity row"
    )
    assert sorted(
        row.doc_id for row in model.score(docs_df).where("is_toxic").collect()
    ) == [8, 8, 9]
    clean_df = model.keep_clean(docs_df)
    assert clean_df.columns == docs_df.columns
    assert [row.is_toxic for row in clean_df.collect()] == ["clash"] * (len(rows) - 3)
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("flags, expected", [([], 0.0), ([0, 0], 0.0), ([1, 1], 1.0)])
def test_empty_or_single_class_labels_produce_a_constant_model(spark, flags, expected):
    docs_df = make_documents_df(spark, ["a", None, "c"])
    labels_df = spark.createDataFrame(list(enumerate(flags)), "doc_id long, toxic int")
    predictions = toxicity.train_from_flags(docs_df, labels_df).score(docs_df).collect()
    assert {(row.expected_severity, row.is_toxic) for row in predictions} == {
        (expected, expected > 0)
    }


def test_held_out_accuracy_on_sample_data(spark, data_root):
    docs_df, labels_df = (
        read(spark, str(data_root / "sf0.1")) for read in (read_documents, read_labels)
    )
    is_held_out = col("doc_id") % 5 == 0
    model = toxicity.train_from_flags(docs_df, labels_df.where(~is_held_out))
    assert model.grades.tolist() == [0, 1, 2, 3]
    scored_df = model.score(docs_df.join(labels_df.where(is_held_out), "doc_id"))
    positive_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(avg(col("is_toxic").cast("int"))).collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
