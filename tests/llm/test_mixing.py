import random
from collections import Counter, defaultdict

import pytest

from mirqam.llm import queries
from mirqam.llm.mixing import Mixer, allocate_budget
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    odd_documents,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, read_records, collect_tuples

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_allocation(sizes, weights, budget=1.0, max_epochs=3):
    targets, uncapped, remaining = {}, set(sizes), budget * sum(sizes.values())
    while uncapped:
        shares = {
            s: remaining * weights[s] / sum(weights[t] for t in uncapped)
            for s in uncapped
        }
        capped = {
            s: float(max_epochs * sizes[s])
            for s in uncapped
            if shares[s] > max_epochs * sizes[s]
        }
        if not capped:
            return targets | shares
        targets, uncapped, remaining = (
            targets | capped,
            uncapped - set(capped),
            remaining - sum(capped.values()),
        )
    return targets


@pytest.mark.parametrize("budget", [0.0, 0.5, 2.9, 10.0])
def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(table, budget):
    rng = random.Random(0)
    sizes = {source: int(1.5**source) - 1 for source in range(30)}
    weights = {source: rng.uniform(0.1, 5) for source in sizes}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources_df = table(rows, "s int, source_size long, weight double")
    targets_df = allocate_budget(sources_df, budget, 3).select("s", "target")
    assert_rows_equal(
        targets_df, compute_expected_allocation(sizes, weights, budget).items()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    docs = read_records(folder, "documents")
    word_counts = defaultdict(Counter)
    for doc in docs:
        size = len((doc["text"] or "").encode().split())
        word_counts[doc["source"]][doc["doc_id"], doc["text"]] += size
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    sizes = {source: word_counts[source].total() for source in sorted_sources}
    targets = compute_expected_allocation(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    )

    mix_df = queries.source_mix(spark, folder)
    rows, sampled_sizes = mix_df.collect(), Counter()
    assert len(rows) == len(docs) and not uses_python_udf(mix_df)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * row.repeats and row.repeats <= 3
        assert abs(row.repeats - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[row.source] += row.taken
    for source in sorted_sources:
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max(word_counts[source].values()) / 2 + 1e-6
        )


def test_mix_depends_on_seed_but_not_partitioning(table):
    rows = [
        (n, "w " * (n % 7 + 1), "en", "hot" if n % 3 else f"s{n % 4}", 0)
        for n in range(600)
    ]
    docs_df = with_clashing_columns(table(rows, DOCUMENTS_SCHEMA))
    weights_df = table(
        [("hot", 1.0), ("s0", 0.5), ("s0", 0.5), ("s1", 0.2), ("s2", None)],
        WEIGHTS_SCHEMA,
    )
    planned_repeats = Counter(
        dict(
            collect_tuples(
                Mixer().plan(docs_df, weights_df).select("doc_id", "repeats")
            )
        )
    )
    mixed_df = Mixer().mix(docs_df.repartition(7), weights_df)
    assert mixed_df.columns == docs_df.columns and not uses_python_udf(mixed_df)
    sampled_rows = collect_tuples(mixed_df.select("doc_id", "source", "_key"))
    assert Counter(row[0] for row in sampled_rows) == planned_repeats
    assert {row[1:] for row in sampled_rows} == {
        ("hot", "_key"),
        ("s0", "_key"),
        ("s1", "_key"),
    }
    assert (
        Counter(
            row[0] for row in collect_tuples(Mixer(seed=1).mix(docs_df, weights_df))
        )
        != planned_repeats
    )


def test_mix_is_empty_without_valid_weights(table):
    weights_df = table([("web", -1.0), ("books", float("nan"))], WEIGHTS_SCHEMA)
    assert Mixer().mix(table(odd_documents(), DOCUMENTS_SCHEMA), weights_df).isEmpty()
