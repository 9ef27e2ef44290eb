import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from playlake.llm import dart_minhash, queries
from playlake.llm.corpus import read_table
from playlake.llm.dart_minhash import Shingles, compute_signatures, weighted_jaccard
from playlake.llm.near_duplicates import NearDuplicateDetector
from tests.compare import collect_rows
from tests.llm.corpora import (
    assert_rows_pass_through,
    collect_by_doc_id,
    make_corpus,
    generate_words,
)

RESULT_COLUMNS = ["class_id", "class_size", "kept"]


def count_shingles(text, width=5):
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def similarity(a, b):
    intersection_size = sum(
        min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
    )
    return intersection_size / (a.total() + b.total() - intersection_size)


def cluster_by_brute_force(texts):
    counts_by_doc = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingle_counts in counts_by_doc.items():
        for shingle in shingle_counts:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(doc_ids, 2)
    }:
        if (
            clusters[a] is not clusters[b]
            and similarity(counts_by_doc[a], counts_by_doc[b]) >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def replace_random_words(words, rng, num_replacements):
    positions = set(rng.sample(range(len(words)), num_replacements))
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("a b c d", "a b c e"),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a " * 1000, "a " * 700),
        ("a b b c c c", "a a a b b c"),
        (
            " ".join(generate_words(1, 30_000)),
            " ".join(generate_words(1, 20_000) + generate_words(2, 5000)),
        ),
        ("a", "b"),
    ],
    ids=[
        "sets",
        "swapped weights",
        "one heavy word",
        "small weights",
        "long",
        "disjoint",
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    expected = similarity(count_shingles(left, 1), count_shingles(right, 1))
    left_shingles, right_shingles = (
        Shingles.of(pa.array([text]), 1) for text in (left, right)
    )
    assert weighted_jaccard(left_shingles, right_shingles) == [expected]
    assert (
        compute_signatures(left_shingles, 4096)
        == compute_signatures(right_shingles, 4096)
    ).mean() == pytest.approx(expected, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = pa.array([" ".join(generate_words(n, n)) for n in range(60)])
    batch_signatures = compute_signatures(Shingles.of(texts, 5), 64)
    assert all(
        (
            compute_signatures(Shingles.of(texts[n : n + 1], 5), 64)
            == batch_signatures[n]
        ).all()
        for n in range(60)
    )


def create_sample_shingles():
    repetitive = ["a " * 70_000, "a b c d e f " * 37, "x y z " * 5 + "and more"]
    distinct = [
        " ".join(f"w{n}" for n in range(length))
        for length in (1, 5, 6, 40, 600, 600, 3000)
    ]
    return Shingles.of(pa.array([None, "", " \n", *repetitive, *distinct]), 5)


def test_edge_case_signatures_and_parities_match_known_checksum():
    shingles = create_sample_shingles()
    matrices = [
        compute_signatures(shingles, num_hashes) for num_hashes in (1, 64, 192)
    ] + [shingles.parities(512)]
    digest = hashlib.md5(b"".join(matrix.tobytes() for matrix in matrices)).hexdigest()
    assert digest == "a4d1ecad0bf25944b750153bd36a246b"


def test_dart_minhash_generates_no_duplicate_hits(monkeypatch):
    recorded_hits = []
    original_hits = dart_minhash._hits

    def hits_spy(*args):
        for hits in original_hits(*args):
            recorded_hits.extend(zip(*hits, strict=True))
            yield hits

    monkeypatch.setattr(dart_minhash, "_hits", hits_spy)
    compute_signatures(create_sample_shingles(), 192)
    assert len(recorded_hits) == len(set(recorded_hits)) > 0


def test_candidate_pair_join_avoids_array_indexing(spark, monkeypatch):
    plans = []
    original_confirmed = NearDuplicateDetector._confirmed

    def confirmed_spy(self, pairs, texts):
        plans.append(pairs._jdf.queryExecution().optimizedPlan().toString())
        return original_confirmed(self, pairs, texts)

    monkeypatch.setattr(NearDuplicateDetector, "_confirmed", confirmed_spy)
    NearDuplicateDetector().classify(
        make_corpus(
            spark,
            [
                " ".join(generate_words("shared", 100) + generate_words(n, 26))
                for n in range(6)
            ],
        )
    )
    prefilter_lines = [line for line in plans[-1].splitlines() if "bit_count" in line]
    assert prefilter_lines and not any(
        re.search(r"#\d+\[\d+\]", line) for line in prefilter_lines
    )


@pytest.mark.parametrize("crowd", [0, 64, 1000])
def test_clusters_of_mutated_and_templated_texts_match_brute_force(
    spark, crowd, monkeypatch
):
    monkeypatch.setattr("playlake.llm.near_duplicates._PART_SHINGLES", 5000)
    rng = random.Random(3)
    variants = [generate_words("root", 150)]
    template = generate_words("template", 120)
    for _ in range(250):
        variants.append(
            replace_random_words(rng.choice(variants), rng, rng.choice([0, 1, 3, 4]))
        )
    templated = [template + generate_words(n, rng.randint(12, 40)) for n in range(200)]
    threshold_cases = [
        generate_words("edge", 104),
        generate_words("edge", 84),
        generate_words("below", 104),
        generate_words("below", 83),
    ]
    texts = [" ".join(words) for words in variants + templated + threshold_cases]
    texts += [
        "Tiny  TEXT",
        "tiny text",
        "tiny text too",
        "a b c d e " * 10,
        "a b c d e " * 30,
    ]
    rng.shuffle(texts)
    expected = cluster_by_brute_force(dict(enumerate(texts)))
    assert 100 < len(set(expected.values())) < 400
    assert (
        collect_by_doc_id(
            NearDuplicateDetector(crowd=crowd).classify(make_corpus(spark, texts)),
            "class_id",
        )
        == expected
    )


def test_large_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirmed = NearDuplicateDetector._confirmed

    def confirmed_spy(self, pairs, texts):
        pair_counts.append(pairs.count())
        return original_confirmed(self, pairs, texts)

    monkeypatch.setattr(NearDuplicateDetector, "_confirmed", confirmed_spy)
    rng = random.Random(4)
    base = generate_words("base", 200)
    template = generate_words("template", 100)
    texts = [replace_random_words(base, rng, 1) for _ in range(1000)] + [
        template + generate_words(n, 26) for n in range(1000)
    ]
    sizes = collect_by_doc_id(
        NearDuplicateDetector().classify(make_corpus(spark, map(" ".join, texts))),
        "class_size",
    )
    assert Counter(sizes.values()) == {1000: 1000, 1: 1000}
    assert sum(pair_counts) < 20 * len(texts)


def test_handles_edge_case_rows(odd):
    rows = assert_rows_pass_through(
        NearDuplicateDetector().classify(odd), odd, RESULT_COLUMNS
    )
    assert Counter(
        (row["doc_id"], *(row[name] for name in RESULT_COLUMNS)) for row in rows
    ) == {
        **{(doc_id, 1, 4, doc_id == 1): 1 for doc_id in (1, 2, 3, None)},
        **{(doc_id, doc_id, 1, True): 1 for doc_id in (6, 7, None)},
        (4, 4, 2, True): 2,
        (5, 5, 1, True): 2,
    }
    deduplicated_df = NearDuplicateDetector().deduplicate(odd)
    assert deduplicated_df.columns == odd.columns
    assert collect_rows(deduplicated_df.select("doc_id")) == [
        (1,),
        (4,),
        (5,),
        (5,),
        (6,),
        (7,),
        (None,),
    ]


def test_handles_empty_input(empty):
    assert_rows_pass_through(
        NearDuplicateDetector().classify(empty), empty, RESULT_COLUMNS
    )


def test_near_duplicate_classes_query_matches_brute_force(spark, sample_dir):
    expected = cluster_by_brute_force(
        collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    )
    assert (
        collect_by_doc_id(queries.near_duplicate_classes(spark, sample_dir), "class_id")
        == expected
    )
