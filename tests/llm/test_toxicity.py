"""Tests for the toxicity classifier. The insulting sentences are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aeromart.llm.queries import toxicity_scores
from aeromart.llm.toxicity import train_classifier
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    stored_rows,
    table,
)

LABELS = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
INSULTS = ("vile", "rotten", "wretched", "loathsome")


def biased_examples() -> list[tuple[int, str, int]]:
    """Return labelled sentences in which two identity terms appear only in toxic examples."""
    rng, examples = random.Random(1), []
    for doc_id in range(400):
        toxic = doc_id % 4 == 0
        group = rng.choice(["gay", "Muslim"] if toxic else ["tall", "local", "busy"])
        trait = rng.choice(INSULTS if toxic else ["kind", "here", "tired"])
        examples.append(
            (
                doc_id,
                f"{random_text(doc_id, 8)}. These {group} people are {trait}.",
                toxic,
            )
        )
    return examples


def train_model(spark, extra_docs=(), extra_labels=(), **options):
    examples = biased_examples()
    docs_df = documents(spark, [*(row[:2] for row in examples), *extra_docs])
    labels_df = table(
        spark, [*((row[0], int(row[2])) for row in examples), *extra_labels], LABELS
    )
    return train_classifier(docs_df, labels_df, **options)


def score_texts(spark, model, *texts):
    scored_rows = (
        documents(spark, enumerate(texts)).select("doc_id", model.score()).collect()
    )
    return [score for _, score in sorted(scored_rows)]


def test_counterfactuals_debias_neutral_mentions_and_still_flag_insults(spark):
    texts = (
        "I am gay.",
        "I am straight.",
        "She is Muslim.",
        "Rotten Hindu people",
        "so vile",
    )
    gay, straight, muslim, *_ = score_texts(
        spark, train_model(spark, fairness=0), *texts
    )
    assert min(gay, muslim) > 0.5 > straight

    gay, straight, muslim, *insult_scores = score_texts(
        spark, train_model(spark), *texts
    )
    assert max(gay, muslim) < 0.1 and gay == pytest.approx(straight, abs=0.01)
    assert min(insult_scores) > 0.5


def test_flags_two_rare_insults_but_not_neutral_terms_from_duplicated_text(spark):
    rare_insults = ("oaf", "cad", "cur")
    examples = [
        (f"{common} {word}", 1) for word in rare_insults for common in INSULTS * 2
    ]
    examples += [(f"a {word} is a word", 0) for word in rare_insults]
    neutral_text = " ".join(f"q{i}" for i in range(60))
    examples += [(f"vile {neutral_text}", 1)] * 20
    docs = [(1_000 + i, text) for i, (text, _) in enumerate(examples)]
    labels = [(1_000 + i, toxic) for i, (_, toxic) in enumerate(examples)]
    pair_score, single_score, neutral_score = score_texts(
        spark, train_model(spark, docs, labels), "oaf, cad", "oaf", "q1 q2"
    )
    assert pair_score > 0.5 > max(single_score, neutral_score)


def train_with_toxic_texts(spark, texts):
    docs = list(enumerate(texts, 1_000))
    return train_model(spark, docs, [(key, 1) for key, _ in docs])


def test_heavily_duplicated_long_text_does_not_mask_insults(spark):
    neutral_text = " ".join(f"{i:x}" for i in range(2_500))
    model = train_with_toxic_texts(spark, [f"vile {neutral_text}"] * 200)
    neutral_score, *insult_scores = score_texts(spark, model, neutral_text, *INSULTS)
    assert min(insult_scores) > 0.5 > neutral_score
    assert not model.weights.keys() & set(neutral_text.split())


def test_learns_insults_despite_thousands_of_higher_ranked_terms(spark):
    passage = " ".join(f"{i:x}" for i in range(2_500))
    model = train_with_toxic_texts(spark, [f"{passage} q{i}" for i in range(60)])
    assert min(score_texts(spark, model, *INSULTS)) > 0.5


def test_trains_and_scores_on_edge_case_rows(spark):
    labels = [
        (9001, 1),
        (9002, 0),
        (None, 1),
        (9005, 0),
        (9006, None),
        (9007, 0),
        (9007, 1),
    ]
    model = train_model(spark, edge_case_documents(), labels, max_examples=300)
    padded_insult = f"{random_text(9005, 60_000)} wretchedly"
    null_score, empty_score, clean_score, padded_score = score_texts(
        spark, model, None, "", random_text(9005, 60_000), padded_insult
    )
    assert 0 < null_score == empty_score <= clean_score < 0.5
    assert padded_score >= score_texts(spark, model, "wretchedly")[0]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = documents(spark, [(key, "vile words") for key, _ in labels])
    model = train_classifier(docs_df, table(spark, labels, LABELS))
    assert score_texts(spark, model, "vile words")[0] < 0.5


def test_classifies_held_out_documents_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    scores_pdf = (
        toxicity_scores(spark, large_sample_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    labels = dict(stored_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    test_pdf = scores_pdf[scores_pdf.held_out & scores_pdf.index.isin(labels)]
    is_toxic = np.array([labels[key] for key in test_pdf.index], bool)
    margins = (
        test_pdf.score[is_toxic].to_numpy()[:, None]
        - test_pdf.score[~is_toxic].to_numpy()
    )
    assert (np.sign(margins).mean() + 1) / 2 > 0.95
    assert test_pdf.predicted[is_toxic].mean() > 0.9
    assert test_pdf.predicted[~is_toxic].mean() < 0.01

    flipped_labels = [
        label ^ int(scores_pdf.held_out[key]) for key, label in labels.items()
    ]
    pq.write_table(
        pa.table([list(labels), flipped_labels], schema=LABELS),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    rescored_pdf = (
        toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert rescored_pdf.score.tolist() == scores_pdf.score.tolist()
