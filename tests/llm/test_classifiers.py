"""Tests for the quality and toxicity classifiers. All insults, obfuscated words and junk texts are synthetic."""

import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from playlake.llm import queries
from playlake.llm.corpus import read_table
from playlake.llm.folding import make_word_normalizer
from playlake.llm.quality import CompressionClassifier
from playlake.llm.supervision import Calibration, labelled_sample
from playlake.llm.toxicity import Lexicon, ToxicityModel
from playlake.operators.frames import create_literal_df
from tests.brute_force import area_under_curve
from tests.compare import collect_rows
from tests.llm.corpora import (
    assert_rows_pass_through,
    collect_by_doc_id,
    make_corpus,
    generate_words,
)

CLASSIFIERS = pytest.mark.parametrize(
    ("classifier", "results"),
    [
        (CompressionClassifier, ["gain", "score"]),
        (ToxicityModel, ["hits", "intensity", "score"]),
    ],
)


def make_labels_df(spark, labels):
    return create_literal_df(spark, labels, "doc_id bigint, label int")


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T, you l0$3r!!!", "idiot you loser"),
        (
            "іdіоt ｉｄｉｏｔ \U0001d422\U0001d41d\U0001d422\U0001d428\U0001d42d id\u200biot",
            "idiot idiot idiot idiot",
        ),
        ("1oser tr@sh $cum scum$$$ @clown", "loser trash scum scum clown"),
    ],
)
def test_normalizer_reverses_obfuscation(disguised, plain):
    assert make_word_normalizer()(disguised) == make_word_normalizer()(plain)


def test_normalizer_preserves_numbers_and_accents():
    assert make_word_normalizer()("455 año $5") == ["455", "año", "5"]


def test_lexicon_handles_whole_words_stems_phrases_and_exceptions(spark):
    lexicon = Lexicon(
        {"trash": 1.0, "idiot*": 2.0, "utter trash": 5.0, "!": 9.0},
        ["trash can", "idiot proof"],
    )
    cases = {
        "Trash, TR4SH and trashy talk": (5, 2, 2.0),
        "idiotic idiots, no semiidiot": (4, 2, 4.0),
        "what utter trash": (3, 1, 5.0),
        "an idiot-proof trash can for trash": (7, 1, 1.0),
        "": (0, 0, 0.0),
    }
    matches_df = make_corpus(spark, cases).select(
        "text", lexicon.matches(F.col("text"))
    )
    assert {
        text: tuple(match_stats) for text, match_stats in matches_df.collect()
    } == cases


def test_learned_lexicon_is_not_biased_by_duplicate_documents(spark):
    rng = random.Random(6)
    vocabulary = generate_words("vocabulary", 300)

    def make_text(*extra_words, num_words=60):
        return " ".join(
            rng.sample(
                [*rng.choices(vocabulary, k=num_words), *extra_words],
                num_words + len(extra_words),
            )
        )

    toxic_texts = [
        make_text("zorg", f"snark{rng.choice('aeiou')}{rng.choice('mnpst')}")
        for _ in range(60)
    ]
    texts = [
        *toxic_texts,
        *[make_text("zorg", "bystander")] * 40,
        *(make_text() for _ in range(400)),
    ]
    model = ToxicityModel.train(
        make_corpus(spark, texts),
        make_labels_df(spark, [(n, int(n < 100)) for n in range(500)]),
    )
    assert (
        "zorg" in model.lexicon.terms
        and not {"bystander", "zorg*", *vocabulary} & model.lexicon.terms.keys()
    )
    unseen_texts = [
        make_text("Z0RG", "zоrg"),
        make_text("snarkish", "snarky"),
        make_text("bystander", "zorgon"),
        make_text("zorg", num_words=20_000),
    ]
    assert collect_rows(
        model.drop_toxic(make_corpus(spark, unseen_texts)).select("doc_id")
    ) == [(2,), (3,)]


def test_learned_stem_ends_where_suffixes_diverge(spark):
    rng = random.Random(8)
    vocabulary = generate_words("vocabulary", 300)
    stems = ["zyx", "quizzywump"]

    def make_text(*extra_words):
        return " ".join(
            rng.sample(
                [*rng.choices(vocabulary, k=60), *extra_words], 60 + len(extra_words)
            )
        )

    toxic_texts = [
        make_text(
            *(
                stem + suffix
                for stem, suffix in zip(stems, generate_words(n, 2), strict=True)
            )
        )
        for n in range(80)
    ]
    texts = [*toxic_texts, *(make_text() for _ in range(400))]
    model = ToxicityModel.train(
        make_corpus(spark, texts),
        make_labels_df(spark, [(n, int(n < 80)) for n in range(480)]),
    )
    unseen_texts = [
        make_text("zyxing", "zyxish"),
        make_text("quizzywumping", "quizzywumpy"),
        make_text("quiz", "quizzes", "quizzical"),
    ]
    assert collect_rows(
        model.drop_toxic(make_corpus(spark, unseen_texts)).select("doc_id")
    ) == [(2,)]


def test_labelled_sample_respects_limit_and_handles_invalid_or_conflicting_labels(
    spark, odd
):
    labels = make_labels_df(
        spark, [(1, 1), (2, None), (3, 7), (4, 0), (4, 1), (5, 0), (None, 1), (99, 1)]
    )
    assert collect_rows(labelled_sample(odd, labels, 10).select("doc_id", "label")) == [
        (1, 1),
        (4, 1),
        (5, 0),
    ]
    assert labelled_sample(odd, labels.where("doc_id < 99"), 2).count() == 2


def test_calibration_recovers_a_logistic_curve(spark):
    rng = random.Random(7)
    points = [
        (x, int(rng.random() < 1 / (1 + math.exp(3 - 0.02 * x))))
        for x in range(400)
        for _ in range(20)
    ]
    calibration = Calibration.fit(
        create_literal_df(spark, points, "x int, label int"), [F.col("x"), F.lit(1.0)]
    )
    assert (calibration.intercept, *calibration.slopes) == pytest.approx(
        (-3, 0.02, 0), rel=0.1
    )


@CLASSIFIERS
def test_scores_edge_case_rows(spark, odd, classifier, results):
    model = classifier.train(
        odd,
        make_labels_df(spark, [(n, n % 2) for n in range(8)] + [(None, 1), (4, None)]),
    )
    rows = assert_rows_pass_through(model.score(odd), odd, results)
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert len({(row["text"] or "", row["score"]) for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )


@CLASSIFIERS
def test_handles_empty_input_and_single_class_labels(spark, empty, classifier, results):
    docs = make_corpus(spark, [" ".join(generate_words(n, 30)) for n in range(20)])
    untrained_model = classifier.train(empty, make_labels_df(spark, []))
    assert_rows_pass_through(untrained_model.score(empty), empty, results)
    assert set(collect_by_doc_id(untrained_model.score(docs), "score").values()) == {
        0.5
    }
    single_class_model = classifier.train(
        docs, make_labels_df(spark, [(n, 0) for n in range(20)])
    )
    assert (
        max(collect_by_doc_id(single_class_model.score(docs), "score").values()) < 0.5
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_accuracy_on_held_out_documents(spark, large_dir, query, label):
    rows = (
        query(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row[label] is not None]
    assert (
        area_under_curve(
            [row[label] == 1 for row in held_out_rows],
            [row.score for row in held_out_rows],
        )
        > 0.95
    )
    for true_label in (0, 1):
        predictions = [
            row.predicted for row in held_out_rows if row[label] == true_label
        ]
        assert predictions.count(true_label) / len(predictions) > 0.85


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    training_ids = [
        row.doc_id
        for row in queries.training_labels(spark, sample_dir, "toxic").collect()
    ]
    assert training_ids and all(
        zlib.crc32(str(doc_id).encode()) % 3 != 1 for doc_id in training_ids
    )
