import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starwharf.llm.quality_classifier import (
    Gaussian,
    keep_good_documents,
    score_quality,
)
from starwharf.llm.quality_rules import judge_by_rules, keep_by_rules, learn_rules
from starwharf.llm.text_statistics import measure, training_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    make_labelled_corpus,
    make_edge_case_documents,
    make_prose,
    make_edge_case_text,
)
from tests.support import assert_rows_equal, get_final_plan

ROWS, TRUTH = make_labelled_corpus(500)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_mislabelled_holdout() -> list[tuple]:
    """Return labels that are correct for the training set and flipped for the holdout set."""
    return [(doc_id, quality ^ is_held_out(doc_id)) for doc_id, quality in TRUTH]


def test_log_density_matches_gaussian_formula(frame):
    covariance = np.array([[2.0, -0.6], [-0.6, 0.5]])
    mean = np.array([1.0, -1e-7])
    point = np.array([0.3, 2.0])
    log_density = Gaussian(0.25, mean, np.linalg.cholesky(covariance)).log_density("x")
    mahalanobis_sq = (point - mean) @ np.linalg.inv(covariance) @ (point - mean)
    expected = np.log(0.25) - np.log(np.linalg.det(covariance)) / 2 - mahalanobis_sq / 2
    assert frame("x array<double>", (point.tolist(),)).select(log_density).first()[
        0
    ] == pytest.approx(expected)


def test_training_rows_exclude_held_out_conflicting_and_invalid_labels(frame):
    held_out_id, (a, b, c, d, *_) = next(filter(is_held_out, range(50))), [
        n for n in range(50) if not is_held_out(n)
    ]
    labels = frame(
        LABELS_SCHEMA,
        (held_out_id, 1),
        (a, 1),
        (a, 1),
        (b, 0),
        (b, 1),
        (c, None),
        (d, 7),
        (None, 1),
    )
    assert_rows_equal(
        training_rows(measure(frame(DOCS_SCHEMA, *ROWS[:50])), labels).drop("counts"),
        [(a, 1)],
    )


def test_classifier_is_accurate_on_held_out_rows(frame):
    scores = score_quality(
        frame(DOCS_SCHEMA, *ROWS), frame(LABELS_SCHEMA, *make_mislabelled_holdout())
    ).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scores
    )
    assert (
        np.mean(
            [row.predicted == TRUTH[row.doc_id][1] for row in scores if row.held_out]
        )
        >= 0.97
    )


def test_rules_are_accurate_on_held_out_rows_and_report_rejection_reason(frame):
    verdicts = judge_by_rules(
        frame(DOCS_SCHEMA, *ROWS), frame(LABELS_SCHEMA, *make_mislabelled_holdout())
    ).collect()
    assert (
        np.mean(
            [
                row.kept == TRUTH[row.doc_id][1]
                for row in verdicts
                if is_held_out(row.doc_id)
            ]
        )
        >= 0.97
    )
    assert all(
        row.kept == (not row.base_failed and row.rule is None) for row in verdicts
    )
    assert 1 <= len({row.rule for row in verdicts if row.rule}) <= 4


def test_learns_conjunction_from_noisy_labels(frame):
    rng, rows, labels = Random(5), [], []
    for doc_id in range(1500):
        is_long, has_digits = rng.random() < 0.5, rng.random() < 0.4
        numbers = " ".join(str(rng.randrange(10**5)) for _ in range(12 * has_digits))
        rows.append(
            (doc_id, f"{make_prose(rng, rng.randint(40, 60) + 60 * is_long)} {numbers}")
        )
        labels.append((doc_id, int((is_long and has_digits) == (rng.random() < 0.04))))
    rule_set = learn_rules(
        training_rows(
            measure(frame(DOCS_SCHEMA, *rows)), frame(LABELS_SCHEMA, *labels)
        ),
        max_rows=1000,
    )
    predictions = (
        measure(frame(DOCS_SCHEMA, *rows))
        .select("doc_id", rule_set.keeps(col("counts")))
        .collect()
    )
    assert len(rule_set.rules[0].conditions) >= 2
    assert (
        np.mean([predicted == labels[doc_id][1] for doc_id, predicted in predictions])
        >= 0.94
    )


def test_learns_no_rules_from_random_labels(frame):
    rng = Random(2)
    random_labels = frame(
        LABELS_SCHEMA, *((doc_id, int(rng.random() > 0.1)) for doc_id, _ in TRUTH)
    )
    assert (
        learn_rules(
            training_rows(measure(frame(DOCS_SCHEMA, *ROWS)), random_labels)
        ).rules
        == ()
    )


def test_base_counts_and_rules_without_labels(frame, cluttered):
    rng = Random(4)
    repeated_words = [f"w{n}" for n in range(9)]
    text_at_threshold = " ".join(
        [*repeated_words, *(f"x{n}" for n in range(42)), *repeated_words]
    )
    rows = make_edge_case_documents() + [
        (n, make_edge_case_text(rng, n)) for n in range(100)
    ]
    rows += [(200, text_at_threshold), (201, text_at_threshold.replace("x0 ", ""))]
    rows += [(202, make_prose(rng, 19)), (203, make_prose(rng, 20))]
    expected = []
    for doc_id, text in rows:
        counts = brute_force.compute_base_counts(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        expected.append((doc_id, *counts, failed, not failed, None))
    assert [row[-2] for row in expected[-4:]] == [True, False, False, True]
    assert_rows_equal(judge_by_rules(cluttered(rows), frame(LABELS_SCHEMA)), expected)


def test_non_blank_text_scores_one_half_when_a_class_is_missing(frame):
    docs = frame(DOCS_SCHEMA, (1, "a text"), (2, None), (None, " "))
    assert_rows_equal(
        score_quality(docs, frame(LABELS_SCHEMA, (1, 1))).drop("held_out"),
        [(1, 0.5, 1), (2, 0.0, 0), (None, 0.0, 0)],
    )


@pytest.mark.parametrize(
    ("keep", "report", "verdict"),
    [
        (keep_good_documents, score_quality, "predicted = 1"),
        (keep_by_rules, judge_by_rules, "kept"),
    ],
)
def test_filters_match_reports_on_edge_cases_without_shuffling_text(
    cluttered, keep, report, verdict
):
    docs = cluttered(ROWS + make_edge_case_documents())
    labels = cluttered(TRUTH, LABELS_SCHEMA)
    filtered_df = keep(docs, labels)
    report_df = report(docs, labels)
    assert report_df.filter(f"({verdict}) IS NOT NULL").count() == docs.count()
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        report_df.filter(verdict).select("doc_id").collect(),
    )
    plan = get_final_plan(filtered_df)
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
