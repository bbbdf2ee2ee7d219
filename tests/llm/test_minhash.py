import random
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from mirqam.llm.minhash import MinHasher
from tests.llm.corpus import evaluate_on_texts
from tests.support import collect_tuples


def jaccard(left, right):
    a, b = (
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in (left, right)
    )
    return len(a & b) / len(a | b)


def compute_estimation_errors(table, hasher, num_words, num_shared):
    rng = random.Random(num_words)
    rows = []
    for _ in range(150):
        left, right = ([str(rng.random()) for _ in range(num_words)] for _ in "ab")
        right[:num_shared] = left[:num_shared]
        rows.append((" ".join(left), " ".join(right), jaccard(left, right)))
    pairs_df = table(rows, "a string, b string, truth double")
    pairs_df = pairs_df.withColumns(
        {column: hasher.fingerprint(column) for column in "ab"}
    )
    return [
        row[0]
        for row in collect_tuples(
            pairs_df.select(hasher.likeness("a", "b") - col("truth"))
        )
    ]


@pytest.mark.parametrize(
    ("words", "shared"), [(3, 0), (8, 6), (40, 30), (2000, 1000), (500, 0)]
)
def test_jaccard_estimate_is_accurate_regardless_of_empty_bins(table, words, shared):
    errors = compute_estimation_errors(table, MinHasher(), words, shared)
    assert abs(fmean(errors)) < 0.015 and max(map(abs, errors)) < 0.3
    assert fmean(error**2 for error in errors) < 0.05**2


@pytest.mark.parametrize("bits", [1, 2, 16])
def test_b_bit_estimate_corrects_for_hash_collisions(table, bits):
    assert (
        abs(fmean(compute_estimation_errors(table, MinHasher(bits=bits), 600, 300)))
        < 0.02
    )


def test_fingerprint_depends_on_entire_normalized_text(spark):
    prefix = "the same words over and over " * 50_000
    suffix = " ".join(map(str, range(100)))
    texts = [None, "", " \n", "One two", "one  TWO", prefix, prefix + suffix]
    fingerprints = evaluate_on_texts(spark, texts, MinHasher().fingerprint("text"))
    assert {len(fingerprint) for fingerprint in fingerprints} == {16}
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
    )
    assert fingerprints[5] != fingerprints[6]


def test_similarity_is_null_for_null_fingerprint(table):
    pairs_df = table(
        [(None, [0] * 16), ([0] * 16, [0] * 16)], "a array<long>, b array<long>"
    )
    assert collect_tuples(pairs_df.select(MinHasher().likeness("a", "b"))) == [
        (None,),
        (1.0,),
    ]


def test_fingerprint_size_must_be_multiple_of_64_bits():
    with pytest.raises(ValueError, match="64-bit"):
        MinHasher(bins=10)
