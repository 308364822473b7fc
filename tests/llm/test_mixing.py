"""Tests for source mixing: per-source targets and the distribution of quotas across shards."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from logflow import ConfigError
from logflow.llm.hypergeometric import sample_hypergeometric, split_quotas
from logflow.llm.mixing import mix_sources
from logflow.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    create_edge_case_documents,
    words_of,
)
from tests.support import create_df, records


def compute_expected_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        remaining_budget, remaining_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[n] for n in sizes if n not in capped)
        targets = {
            name: Fraction(remaining_budget * weights[name], remaining_weight)
            for name in sizes
        } | capped
        newly_capped = {
            name: 3 * sizes[name] for name in sizes if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_source_mix_meets_targets_within_half_a_document(spark, tmp_path):
    counts = {
        "": 3,
        "Z": 40,
        "a": 900,
        "b": 30,
        "c": 25,
        "\uffff": 200,
        "\U00010000": 110,
        None: 60,
    }
    rows = [
        {"source": name, "text": generate_text(n, 1 + n * 37 % 200)}
        for name in counts
        for n in range(counts[name])
    ]
    rows += [{"source": "odd", "text": text} for text in EDGE_CASE_TEXTS] + [
        {"source": "only blanks", "text": " "}
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = source_mix(spark, str(tmp_path))
    mixed = records(result_df, "doc_id")

    sizes, sampled_words = Counter(), Counter()
    for row, input_row in zip(mixed, rows, strict=True):
        assert row["size"] == len(words_of(input_row["text"])) and row["taken"] in [
            n * row["size"] for n in range(4)
        ]
        sizes[input_row["source"]] += row["size"]
        sampled_words[input_row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes)
    for row, input_row in zip(mixed, rows):
        assert (row["source_size"], row["target"]) == (
            sizes[input_row["source"]],
            pytest.approx(targets[input_row["source"]]),
        )
    assert all(
        abs(sampled_words[name] - target) <= 100 for name, target in targets.items()
    )
    assert not uses_python_udf(result_df)


def test_shards_are_balanced_mixed_and_deterministic(spark):
    docs_df = documents(
        spark,
        [{"source": "abc"[n % 3], "text": generate_text(n, 10)} for n in range(1200)],
    )
    settings = {
        "weights": {"a": 3, "b": 1},
        "share": 2 / 3,
        "block_words": 20,
        "shard_blocks": 80,
        "min_shards": 1,
    }
    mix = mix_sources(docs_df, **settings)
    samples = records(mix.documents(), "shard", "slot")
    ordered_ids_str = str([row["doc_id"] for row in records(mix.in_order())])
    assert samples == records(
        mix_sources(docs_df.repartition(7), **settings).documents(), "shard", "slot"
    )

    assert Counter((row["source"], row["epoch"]) for row in samples) == {
        ("a", 0): 400,
        ("a", 1): 200,
        ("b", 0): 200,
    }
    assert len({(row["doc_id"], row["epoch"]) for row in samples}) == len(samples)
    for shard in range(5):
        shard_rows = [row for row in samples if row["shard"] == shard]
        assert [row["slot"] for row in shard_rows] == list(range(160))
        assert ", ".join(str(row["doc_id"]) for row in shard_rows) in ordered_ids_str
        assert 15 <= sum(row["source"] == "b" for row in shard_rows) <= 65


def test_split_quotas_preserves_totals_and_matches_random_shuffle_variance(spark):
    quotas, num_shards = [3000, 0, 1, *[200] * 20], 37
    ends = np.cumsum(quotas).tolist()
    source_ranges = [
        {"source": n, "begin": end - quota, "end": end}
        for n, (quota, end) in enumerate(zip(quotas, ends))
    ]
    allocations_df = split_quotas(
        create_df(spark, "source int, begin bigint, end bigint", source_ranges),
        ends[-1],
        num_shards,
        seed=1,
    )

    block_counts = np.zeros((len(quotas), num_shards))
    offsets = defaultdict(int)
    for row in records(allocations_df, "source", "shard"):
        assert row["offset"] == offsets[row["source"]]
        offsets[row["source"]] += row["blocks"]
        block_counts[row["source"], row["shard"]] = row["blocks"]
    assert (
        block_counts.sum(axis=1).tolist() == quotas
        and np.ptp(block_counts.sum(axis=0)) <= 1
    )

    observed = block_counts[np.array(quotas) > 1]
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = (len(observed) - 1) * (num_shards - 1)
    assert ((observed - expected) ** 2 / expected).sum() == pytest.approx(
        dof, abs=4 * math.sqrt(2 * dof)
    )


@pytest.mark.parametrize(
    ("size", "marked", "drawn"), [(20, 7, 16), (5000, 2500, 900), (9, 9, 4)]
)
def test_samples_follow_hypergeometric_distribution(spark, size, marked, drawn):
    sample_col = sample_hypergeometric(
        *(lit(value).cast("bigint") for value in (size, marked, drawn)), col("id")
    )
    empirical_pmf = (
        np.bincount(
            spark.range(4000).select(sample_col).toArrow()[0].to_numpy(),
            minlength=drawn + 1,
        )
        / 4000
    )
    combination_counts = [
        math.comb(marked, k) * math.comb(size - marked, drawn - k)
        for k in range(drawn + 1)
    ]
    total = sum(combination_counts)
    assert (
        np.abs(
            np.cumsum(empirical_pmf - [count / total for count in combination_counts])
        ).max()
        < 0.03
    )


def test_handles_edge_case_and_empty_inputs(spark):
    mix = mix_sources(create_edge_case_documents(spark), [1])
    assert [(row["size"], row["target"]) for row in records(mix.sizes, "doc_id")] == [
        (30, 26),
        (2, 6),
        (0, 6),
    ]
    samples = records(mix.documents(), "doc_id", "epoch")
    assert [(row["doc_id"], row["epoch"]) for row in samples] == [
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    ]
    assert samples[0]["size"] == "theirs"
    assert mix_sources(documents(spark, []), [1]).documents().collect() == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], {"a": math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ConfigError):
        mix_sources(documents(spark, []), weights)
