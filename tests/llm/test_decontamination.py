from playlake.llm import decontamination, queries
from playlake.llm.corpus import read_table
from playlake.llm.decontamination import Decontaminator
from playlake.operators.frames import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import (
    assert_rows_pass_through,
    collect_by_doc_id,
    make_corpus,
    generate_words,
)

RESULT_COLUMNS = [
    "contaminated",
    "leaked_items",
    "item_id",
    "coverage",
    "reparameterized",
]

# These benchmark items are made up for the test.
QUESTION_TEMPLATE = "{a} walks {x} {u} to school and then {b} rides {y} {v} further than {c} does. How far does {d} go in {w}?"
ORIGINAL_VALUES = dict(
    a="Tom", b="Ann", c="Tom", d="Ann", x="3", y="2", u="km", v="km", w="km"
)
SUBSTITUTED_VALUES = dict(
    a="Émile",
    b="Ravi",
    c="Émile",
    d="Ravi",
    x="1,250.5",
    y="seven",
    u="miles",
    v="miles",
    w="miles",
)
SHORT_QUESTION = "which river runs through old town"
PASSAGE = generate_words("passage", 40)


def create_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def test_flags_benchmark_variants_but_not_different_questions(spark, monkeypatch):
    original = QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)
    items = [
        (1, original),
        (2, " ".join(PASSAGE)),
        (3, SHORT_QUESTION),
        (4, "yes"),
        (5, None),
        (9, original),
        (9, original),
    ]
    clean = (False, 0, None, None, None)
    cases = [
        (original, (True, 2, 1, 1.0, False)),
        (
            original.upper().replace(" ", "\n").replace(".", " —"),
            (True, 2, 1, 1.0, False),
        ),
        (QUESTION_TEMPLATE.format(**SUBSTITUTED_VALUES), (True, 2, 1, 1.0, True)),
        (
            QUESTION_TEMPLATE.format(**SUBSTITUTED_VALUES).replace("5 miles", "5miles"),
            (True, 2, 1, 1.0, True),
        ),
        (QUESTION_TEMPLATE.format(**SUBSTITUTED_VALUES | dict(d="Émile")), clean),
        (
            QUESTION_TEMPLATE.format(**SUBSTITUTED_VALUES | dict(b="Émile", d="Émile")),
            clean,
        ),
        (QUESTION_TEMPLATE.format(**SUBSTITUTED_VALUES | dict(v="hours")), clean),
        (" ".join(PASSAGE[5:18]), (True, 1, 2, 13 / 40, False)),
        (" ".join(PASSAGE[5:17]), clean),
        (
            " ".join([*PASSAGE[:20], "an", "aside", *PASSAGE[20:]]),
            (True, 1, 2, 1.0, False),
        ),
        (SHORT_QUESTION, (True, 1, 3, 1.0, False)),
        (SHORT_QUESTION.replace("old", "new") + " yes", clean),
    ]
    docs = make_corpus(
        spark,
        [
            " ".join([*generate_words(n, 9), text, *generate_words(-n, 9)])
            for n, (text, _) in enumerate(cases)
        ],
    )
    expected = [(n, *result) for n, (_, result) in enumerate(cases)]
    assert (
        collect_rows(
            Decontaminator()
            .flag(docs, create_benchmark_df(spark, items))
            .select("doc_id", *RESULT_COLUMNS)
        )
        == expected
    )

    # An undersized filter hurts performance but must not change the results.
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    decontaminated_df = Decontaminator().drop_contaminated(
        docs, create_benchmark_df(spark, items)
    )
    assert collect_rows(decontaminated_df.select("doc_id")) == [
        (n,) for n, contaminated, *_ in expected if not contaminated
    ]


def test_flags_parameter_heavy_items_but_not_unrelated_names_or_numbers(spark):
    def format_numbers(start, count):
        return ", ".join(map(str, range(start, start + count)))

    # These benchmark items and their copies are made up for the test.
    distance_template = "Tom ran {} km on Monday, {} km on Tuesday and {} km on Friday. How many km did Tom run?"
    weight_question = (
        "Sum 5 kg of Oats, 3 kg of Rice, 8 kg of Corn, 2 kg of Rye, 6 kg of Wheat."
    )
    items = [
        distance_template.format(5, 3, 8),
        f"Find the mean of {format_numbers(1, 30)} and round it.",
        f"Sort: {format_numbers(40, 14)}",
        "Convert 5 km to miles.",
        "Ann: 5 kg, Bob: 3 kg, Eve: 8 kg. Ann minus Bob?",
        weight_question,
        "Who is Mary Ann Evans?",
        format_numbers(70, 20),
    ]
    clean = (False, 0, None, None, None)
    cases = [
        (distance_template.format(5, 3, 8), (True, 1, 0, 1.0, False)),
        (distance_template.format(6, 4, 9), (True, 1, 0, 1.0, True)),
        (
            distance_template.format(6, 4, 9)
            .replace("Tom", "Ravi")
            .replace("km", "miles"),
            (True, 1, 0, 1.0, True),
        ),
        (
            distance_template.format(6, 4, 9).partition(" How")[0],
            (True, 1, 0, 15 / 21, True),
        ),
        (distance_template.format(6, 4, 9).replace("Tom", "Ravi", 1), clean),
        (
            f"Find the mean of {format_numbers(101, 30)} and round it.",
            (True, 1, 1, 1.0, True),
        ),
        (f"Sort: {format_numbers(140, 14)}", (True, 1, 2, 1.0, True)),
        ("Convert 7 km to miles.", (True, 1, 3, 1.0, True)),
        ("Ida: 1 lb, Max: 2 lb, Joe: 4 lb. Ida minus Max?", (True, 1, 4, 1.0, True)),
        (weight_question, (True, 1, 5, 1.0, False)),
        ("This is New York City.", clean),
        (format_numbers(70, 20), (True, 1, 7, 1.0, False)),
        (f"Scores: {format_numbers(200, 60)}", clean),
    ]
    docs = make_corpus(
        spark,
        [
            " ".join([*generate_words(n, 9), text, *generate_words(-n, 9)])
            for n, (text, _) in enumerate(cases)
        ],
    )
    flagged_df = Decontaminator().flag(
        docs, create_benchmark_df(spark, list(enumerate(items)))
    )
    assert collect_rows(flagged_df.select("doc_id", *RESULT_COLUMNS)) == [
        (n, *result) for n, (_, result) in enumerate(cases)
    ]


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    pair_counts = []
    original_coverage = decontamination._coverage

    def coverage_spy(pairs):
        pair_counts.append(pairs.count())
        return original_coverage(pairs)

    monkeypatch.setattr(decontamination, "_coverage", coverage_spy)
    phrase = generate_words("stock phrase", 9)
    items = [
        (n, " ".join(phrase + generate_words(f"item {n}", 20))) for n in range(600)
    ]
    texts = [
        " ".join(
            [
                *generate_words(n, n % 50),
                *phrase,
                "only",
                *generate_words(f"after {n}", 20),
            ]
        )
        for n in range(1000)
    ]
    flagged_df = Decontaminator().flag(
        make_corpus(spark, [*texts, items[7][1], items[8][1]]),
        create_benchmark_df(spark, items),
    )
    assert collect_rows(
        flagged_df.where("contaminated").select("doc_id", "item_id")
    ) == [(1000, 7), (1001, 8)]
    assert sum(pair_counts) < 10 * len(items)


def test_handles_edge_case_rows(spark, odd):
    benchmark_df = create_benchmark_df(
        spark,
        [
            (None, " ".join(generate_words("twice", 20))),
            (2, " ".join(generate_words("long", 250_000)[-15:])),
        ],
    )
    rows = assert_rows_pass_through(
        Decontaminator().flag(odd, benchmark_df), odd, RESULT_COLUMNS
    )
    leaks = sorted(
        (row["doc_id"], row["item_id"]) for row in rows if row["contaminated"]
    )
    assert leaks == [(4, None), (4, None), (6, 2)]


def test_handles_empty_inputs(spark, empty):
    assert_rows_pass_through(
        Decontaminator().flag(empty, create_benchmark_df(spark, [(1, SHORT_QUESTION)])),
        empty,
        RESULT_COLUMNS,
    )
    assert (
        Decontaminator()
        .drop_contaminated(
            make_corpus(spark, [SHORT_QUESTION]), create_benchmark_df(spark, [])
        )
        .count()
        == 1
    )


def test_benchmark_leaks_query_flags_documents_containing_an_item(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    texts = collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_doc_id(queries.benchmark_leaks(spark, sample_dir), "contaminated")
        == expected
    )
