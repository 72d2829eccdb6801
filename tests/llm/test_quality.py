from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.boosting import fit_boosted_trees
from starmart.llm.quality import (
    compute_document_statistics,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tests.compare import collect_rows, values
from tests.llm.corpus import (
    make_documents,
    random_text,
    stored,
    table,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(table(spark, "doc_id bigint, quality int", rows))


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(b"Go go.\nGo go.\n\n## ## 1234")
    assert stats["upper_case"] == 2 / 25 and stats["symbols"] == 4 / 25
    assert stats["distinct_words"] == 4 / 7 and stats["doubled_words"] == 1 / 7
    assert stats["repeated_lines"] == 1 / 3 and stats["finished_lines"] == 2 / 3
    assert set(compute_text_statistics(b"").values()) == {0}


def test_boosted_trees_learn_circular_boundary_and_match_manual_traversal():
    points = np.random.default_rng(0).uniform(-1, 1, (4_000, 3))
    in_circle = (points[:, 0] ** 2 + points[:, 1] ** 2 < 0.5).astype(float)
    model = fit_boosted_trees(points[:3_000], in_circle[:3_000])
    probabilities = model.predict(points[3_000:])
    assert np.mean((probabilities > 0.5) == in_circle[3_000:]) > 0.96
    for point, probability in zip(points[3_000:3_020], probabilities):
        log_odds = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_edge_case_rows_are_scored_by_text_only(spark):
    train_rows = [
        (n, random_text(n, 60) if n % 2 else "buy $$$ " * (10 + n)) for n in range(200)
    ]
    label_rows = [(n, n % 2) for n in range(200)] + [
        (1, 0),
        (3, 1),
        (5, None),
        (None, 1),
        (999, 0),
    ]
    good_text = random_text("good", 60)
    spam_text = "buy $$$ " * 200_000
    test_rows = [
        (None, good_text),
        (300, good_text),
        (300, good_text),
        (301, spam_text),
        (302, None),
        (303, ""),
    ]
    stats_df = compute_document_statistics(
        make_documents(spark, train_rows + test_rows)
    )
    model = train_quality_model(stats_df, labels(spark, label_rows), max_examples=120)
    predictions = values(
        score_quality(stats_df, model).filter("doc_id IS NULL OR doc_id >= 300")
    )
    scores = [score for _, score in predictions]
    assert scores[0] == scores[1] == scores[2] > 0.8 and scores[3] < 0.2
    assert 0 < scores[4] == scores[5] < 1


def test_handles_empty_documents_or_labels(spark):
    stats_df = compute_document_statistics(make_documents(spark, [(1, "text")]))
    model = train_quality_model(stats_df, labels(spark, []))
    assert values(score_quality(stats_df, model)) == [(1, 0.5)]
    empty_stats_df = compute_document_statistics(make_documents(spark, []))
    model = train_quality_model(empty_stats_df, labels(spark, [(1, 1)]))
    assert score_quality(empty_stats_df, model).count() == 0


def test_query_beats_majority_class_baseline_on_held_out_documents(spark, typical):
    true_labels = {
        row["doc_id"]: row["quality"] for row in stored(typical.folder, "labels")
    }
    held_out = collect_rows(
        queries.quality_scores(spark, typical.folder).filter("held_out")
    )
    pairs = [
        (row["predicted"], true_labels[row["doc_id"]])
        for row in held_out
        if row["doc_id"] in true_labels
    ]
    errors = sum(predicted != label for predicted, label in pairs)
    assert errors < 0.1 * len(pairs) and errors < 0.6 * sum(
        label == 0 for _, label in pairs
    )
