import random
import re
from collections import Counter

import pytest

from playlake.llm import queries, sql
from playlake.llm.corpus import WORD_PATTERN, read_table
from playlake.llm.repeats import remove_repeated_passages
from tests.compare import assert_results_equal
from tests.llm.corpora import (
    assert_rows_pass_through,
    collect_by_doc_id,
    make_corpus,
    generate_words,
    run_sql_on_documents,
)

RESULT_COLUMNS = ["n_words", "n_removed", "repeats", "kept_text"]


def assert_equals_brute_force(rows, window):
    words_per_doc = [re.findall(WORD_PATTERN, row["text"] or "") for row in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_per_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for row, words, ngrams in zip(rows, words_per_doc, ngrams_per_doc, strict=True):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert re.findall(WORD_PATTERN, row["kept_text"]) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert [span["start"] for span in row["repeats"]] == sorted(
            i for i in removed_positions if i - 1 not in removed_positions
        )
        assert [span["end"] for span in row["repeats"]] == sorted(
            i + 1 for i in removed_positions if i + 1 not in removed_positions
        )


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 3000), (2, 60), (7, 3), (12, 2)]
)
def test_matches_brute_force_on_random_texts(spark, window, vocabulary):
    rng = random.Random(window)
    fragments = [
        f"w{n}{separator}"
        for n in range(vocabulary)
        for separator in (" ", "\n", " \t")
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(60)]
    rows = (
        remove_repeated_passages(make_corpus(spark, texts), window, bucket_bytes=700)
        .toArrow()
        .to_pylist()
    )
    assert (
        0 < sum(row["n_removed"] for row in rows) < sum(row["n_words"] for row in rows)
    )
    assert_equals_brute_force(rows, window)


def test_removes_window_length_repeats_at_any_offset_but_not_shorter_ones(spark):
    cases = [
        (length, left_offset, right_offset)
        for length in (34, 35)
        for left_offset in range(18)
        for right_offset in range(18)
    ]
    texts = [
        " ".join(
            generate_words((case, side), case[side])
            + generate_words(case, case[0])
            + generate_words((side, case), 3)
        )
        for case in cases
        for side in (1, 2)
    ]
    removed_counts = collect_by_doc_id(
        remove_repeated_passages(make_corpus(spark, texts), 35), "n_removed"
    )
    assert [removed_counts[n] for n in range(len(texts))] == [0] * 648 + [35] * 648


def test_removes_shared_passage_and_preserves_remaining_whitespace(spark):
    passage = " ".join(generate_words("shared", 40))
    texts = [f" Title {n}\n{passage}\n\nend{n}\tof it\n" for n in range(300)]
    cleaned_texts = collect_by_doc_id(
        remove_repeated_passages(
            make_corpus(spark, [*texts, "la " * 36, "lo " * 35]), 35
        ),
        "kept_text",
    )
    assert cleaned_texts == {n: f" Title {n}\nend{n}\tof it\n" for n in range(300)} | {
        300: "",
        301: "lo " * 35,
    }


def test_handles_multiple_buckets_per_task(spark, monkeypatch):
    monkeypatch.setattr("playlake.llm.repeats._MAX_TASKS", 8)
    texts = [
        " ".join(generate_words(n, 30) + generate_words(f"shared {n % 70}", 10))
        for n in range(100)
    ]
    rows = (
        remove_repeated_passages(make_corpus(spark, texts), 9, bucket_bytes=50)
        .toArrow()
        .to_pylist()
    )
    assert sum(row["n_removed"] for row in rows) == 600
    assert_equals_brute_force(rows, 9)


def test_handles_edge_case_rows(odd):
    rows = assert_rows_pass_through(
        remove_repeated_passages(odd, 8), odd, RESULT_COLUMNS
    )
    assert [row["n_removed"] for row in rows if row["doc_id"] == 4] == [60, 60]
    assert_equals_brute_force(rows, 8)


def test_handles_empty_input(empty):
    assert_rows_pass_through(remove_repeated_passages(empty), empty, RESULT_COLUMNS)


def test_repeated_passages_query_matches_sql(spark, sample_dir):
    expected_df = run_sql_on_documents(
        sql.REPEATED_PASSAGES, read_table(spark, sample_dir, "documents")
    )
    assert_results_equal(queries.repeated_passages(spark, sample_dir), expected_df)
