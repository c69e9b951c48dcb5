"""Test model accuracy on held-out labels and the unsupervised fit against a pairwise reference."""

from collections import Counter, defaultdict
from itertools import combinations
from math import prod

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, lit, when

from musterroll.models import classifier, match_weights, rating_matcher
from musterroll.plans.disability_files import split_rating_fields
from musterroll.queries import matching
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import open_archive
from tests.support import to_multiset, run_sql


def test_scores_come_from_the_saved_model(frame, tmp_path):
    train_df = frame(
        "clue boolean, right boolean", *[(True, True)] * 20, *[(None, False)] * 20
    )
    features = {"clue": col("clue")}
    model_path = str(tmp_path / "model")

    classifier.train(train_df, features, col("right"), model_path)

    scores = dict(
        train_df.select(
            "right", classifier.predict_probability(features, model_path)
        ).collect()
    )
    assert LogisticRegressionModel.load(model_path).numFeatures == 1
    assert scores[False] < 0.1 and scores[True] > 0.9


def test_held_out_rating_lines_are_matched_without_label_leakage(
    spark, sample, tmp_path
):
    labels = dict(
        run_sql(sample, f"SELECT line_no, participant_id FROM {sql.FILE_RATINGS}")[1]
    )
    participants = run_sql(sample, f"SELECT participant_id FROM {sql.MONTHLY_RATINGS}")[
        1
    ]
    known_ids = {row[0] for row in participants}

    matches = matching.rating_record_matching(spark, sample).collect()

    assert sorted(row.line_no for row in matches) == sorted(labels)
    assert all(
        (row.score is None) == (row.matched_participant_id is None) for row in matches
    )
    held_out = [
        row for row in matches if row.held_out and labels[row.line_no] is not None
    ]
    correct_count = sum(
        row.matched_participant_id == labels[row.line_no] for row in held_out
    )
    assert (
        correct_count / sum(labels[row.line_no] in known_ids for row in held_out) > 0.9
    )
    assert (
        correct_count / sum(row.matched_participant_id is not None for row in held_out)
        > 0.95
    )

    archive = open_archive(spark, sample)
    is_held_out = col("line_no") % 5 == 0
    masked_df = split_rating_fields(archive["rating_lines"]).withColumn(
        "participant_id", when(~is_held_out, col("participant_id"))
    )
    rerun_df = rating_matcher.match_lines(
        masked_df.repartition(5),
        archive["disability_monthly"],
        is_held_out,
        f"{tmp_path}/model",
    )
    assert to_multiset(rerun_df) == to_multiset(matches)


def test_tie_between_identical_participants_resolves_to_lowest_id(frame, tmp_path):
    attributes = [
        (n * 9, n * 8, letter * 6, "ANN", None)
        for n, letter in zip("12345678", "ABCDEFGH")
    ]
    columns = "file_nbr string, last_nm string, first_nm string, middle_nm string"
    participants = [(str(index), *values) for index, values in enumerate(attributes)]
    monthly_df = frame(
        f"ptcpnt_id string, vet_ssn_nbr string, {columns}",
        *participants,
        ("99", *attributes[0]),
    )
    lines_df = frame(f"participant_id string, ssn_nbr string, {columns}", *participants)
    lines_df = lines_df.withColumn("line_no", col("participant_id").cast("long"))

    matches_df = rating_matcher.match_lines(
        lines_df, monthly_df, col("line_no") == 0, f"{tmp_path}/model"
    )

    assert to_multiset(
        matches_df.filter("held_out").select("matched_participant_id")
    ) == {(0,): 1}


COMPETING_LINKS_SQL = f"""
    SELECT icn, site_sid, site_identifier, EXISTS (
        FROM identity_correlations known WHERE known.icn = link.icn AND site_identifier =
            CASE site_sid WHEN 6061 THEN participant_id WHEN 5667 THEN edipi ELSE profile_id END)
    FROM {sql.current_links(sql.AT_IDENTITY_SITES)} link
    WHERE icn IS NOT NULL AND site_identifier IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY icn, site_sid) > 1"""


def collect_resolved_groups(spark, archive):
    """Return labels per (ICN, site) by descending score, asserting only the top link is chosen."""
    labels = {row[:3]: row[3] for row in run_sql(archive, COMPETING_LINKS_SQL)[1]}
    rows = matching.ambiguous_link_resolution(spark, archive).collect()
    assert sorted(row[:3] for row in rows) == sorted(labels)

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row.score, row.site_identifier)):
        assert 0 <= row.score <= 1 and row.chosen == (not groups[row[:2]])
        groups[row[:2]].append(labels[row[:3]])
    return groups


def test_most_held_out_persons_resolve_to_correct_identifier(spark, data_root):
    groups = collect_resolved_groups(spark, str(data_root / "sf0.1"))
    held_out = [
        labels
        for (icn, _), labels in groups.items()
        if icn[-1] in "05" and sum(labels) == 1
    ]
    assert len(held_out) >= 100
    assert sum(labels[0] for labels in held_out) / len(held_out) > 0.7


@pytest.mark.parametrize("archive_name", ["tangled", "empty"])
def test_both_models_handle_uninformative_or_missing_labels(
    spark, request, archive_name
):
    archive = request.getfixturevalue(archive_name)
    collect_resolved_groups(spark, archive)
    lines_df = matching.rating_record_matching(spark, archive).select("line_no")
    assert to_multiset(lines_df) == to_multiset(
        run_sql(archive, "SELECT line_no FROM rating_lines")[1]
    )


def compute_pairwise_agreements(archive):
    fields = ", ".join(
        [
            sql.integer("ptcpnt_id"),
            *match_weights.BLOCKING_KEYS,
            *match_weights.COMPARISON_FIELDS,
        ]
    )
    rows = run_sql(archive, f"SELECT {fields} FROM disability_monthly")[1]
    by_participant = defaultdict(list)
    for participant, *values in rows:
        by_participant[participant].append(values)
    by_participant.pop(None)

    def get_mode(values):
        counts = Counter(value for value in values if value is not None)
        return min(counts, key=lambda value: (-counts[value], value), default=None)

    records = [
        [get_mode(column) for column in zip(*rows)] for rows in by_participant.values()
    ]
    return [
        [a is not None and a == b for a, b in zip(left[2:], right[2:])]
        for left, right in combinations(records, 2)
        if left[:2] == right[:2] and None not in left[:2]
    ]


def reference_fit(pairs):
    def clamp(value):
        return min(max(value, 1e-6), 1 - 1e-6)

    def likelihood(pair, probabilities):
        return prod(p if agrees else 1 - p for agrees, p in zip(pair, probabilities))

    def estimate_agreement_probs(weights):
        totals = (
            sum(w for w, agrees in zip(weights, field) if agrees)
            for field in zip(*pairs)
        )
        return [clamp(total / sum(weights)) for total in totals]

    match_prior, m, u = 0.1, [0.9] * 4, [0.1] * 4
    for _ in range(20):
        joint_probs = [
            (match_prior * likelihood(pair, m), (1 - match_prior) * likelihood(pair, u))
            for pair in pairs
        ]
        weights = [match / (match + non_match) for match, non_match in joint_probs]
        match_prior = clamp(sum(weights) / len(pairs))
        m, u = estimate_agreement_probs(weights), estimate_agreement_probs(
            [1 - weight for weight in weights]
        )
    return match_prior, m, u


@pytest.mark.parametrize("archive_name", ["sample", "tangled"])
def test_match_weights_equal_pairwise_reference_fit(spark, request, archive_name):
    archive = request.getfixturevalue(archive_name)
    pairs = compute_pairwise_agreements(archive)
    match_prior, m, u = reference_fit(pairs)

    rows = matching.match_weights_unlabelled(spark, archive).collect()

    assert [row.field_name for row in rows] == list(match_weights.COMPARISON_FIELDS)
    for index, row in enumerate(rows):
        agreement_count = sum(pair[index] for pair in pairs)
        assert row[1:] == pytest.approx(
            (len(pairs), agreement_count, m[index], u[index], match_prior)
        )


def test_match_weights_keep_initial_values_without_pairs(spark, empty):
    weights_df = matching.match_weights_unlabelled(spark, empty).drop("field_name")
    assert to_multiset(weights_df) == {(0, 0, 0.9, 0.1, 0.1): 4}


def test_counts_pairs_in_large_block_without_materializing_them(spark):
    size = 300_000
    records_df = spark.range(size).select(
        lit("one").alias("block"), (col("id") % 2).alias("half")
    )
    agreement_count = 2 * (size // 2) * (size // 2 - 1) // 2
    counts = match_weights.pattern_counts(records_df, ["block"], ["half"])
    assert counts == [(size // 2) ** 2, agreement_count]
