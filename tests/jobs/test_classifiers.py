"""Tests for the position and news classifiers: splits, metrics, quality and Shapley values."""

import numpy as np
import pandas as pd
import pytest

from millrace.jobs.inputs import PLAYER_STATISTICS, read_input
from millrace.jobs.model_search import MODEL_FAMILIES
from millrace.jobs.news import classifier, features
from millrace.jobs.players import positions, preparation
from millrace.learning.metrics import CLASS_METRICS
from millrace.tracking.runs import Tracker
from tests.support import (
    assert_function_of,
    assert_rows,
    l1_minimum,
    l1_objective,
    only,
    pairwise_auc,
    weighted_f1,
)


def assert_splits_and_metrics(
    result: pd.DataFrame, labels: pd.Series, prediction_col: str
) -> None:
    assert ((result.split == "unlabelled") == labels.isna()).all()
    assert result.split_f1[labels.isna()].isna().all()
    for split, fraction in {"train": 0.6, "validation": 0.2, "test": 0.2}.items():
        in_split = result.split == split
        assert (
            in_split.groupby(labels).sum() - fraction * labels.value_counts()
        ).abs().max() < 1
        expected_f1 = weighted_f1(labels[in_split], result[prediction_col][in_split])
        assert only(result.split_f1[in_split]) == pytest.approx(expected_f1)


def assert_valid_explanations(result: pd.DataFrame, input_cols: list[str]) -> None:
    by_class = result.groupby("class_name")
    assert all(sorted(names) == sorted(input_cols) for _, names in by_class.feature)
    base = by_class.base_value.agg(only)
    output = by_class.output_value.agg(only)
    assert list(base + by_class.shapley_value.sum()) == pytest.approx(
        list(output), abs=1e-6
    )
    for log_odds in (base, output):
        assert (1 / (1 + np.exp(-log_odds))).sum() == pytest.approx(1, abs=1e-6)


def test_position_model_splits_metrics_and_accuracy(folder):
    result = folder.run(positions.player_position_model, "row_id")
    labels = folder.table("player_stats", "row_id").player_position
    assert_splits_and_metrics(result, labels, "predicted_position")
    assert result.predicted_position.isin(labels[result.split == "train"]).all()
    assert result.probability.between(1 / labels.nunique(), 1).all()
    is_correct = (result.predicted_position == labels)[result.split == "test"]
    assert is_correct.mean() >= 0.5 or not folder.is_usual


def test_position_coefficients_minimize_l1_objective(spark, folder):
    result = folder.run(positions.player_position_coefficients)
    weights = result.pivot(index="class_name", columns="term", values="coefficient")
    parsed_df = preparation.parse_seasons(
        read_input(spark, folder.path, "player_stats")
    )
    seasons = preparation.filter_labelled(parsed_df).toPandas()
    centred = (seasons[PLAYER_STATISTICS] - seasons[PLAYER_STATISTICS].mean()).fillna(0)
    inputs = (centred / centred.std(ddof=0)).fillna(0).to_numpy()
    problem = (
        inputs,
        weights.index.get_indexer(seasons.player_position),
        positions.INVERSE_REG_STRENGTH,
    )
    objective = l1_objective(
        weights[[*PLAYER_STATISTICS, "intercept"]].to_numpy(), *problem
    )
    assert objective <= 1.0001 * l1_minimum(*problem)
    assert weights.intercept.sum() == pytest.approx(0, abs=1e-9)


def test_model_search_selects_family_with_best_validation_f1(folder):
    result = folder.run(positions.player_model_search, "row_id")
    labels = folder.table("player_stats", "row_id").player_position
    scores = (
        result.groupby("family")[["val_f1", "test_f1", "is_best"]]
        .agg(only)
        .loc[list(MODEL_FAMILIES)]
    )
    assert list(scores.index[scores.is_best]) == [scores.val_f1.idxmax()]
    for family, predictions in result.groupby("family"):
        assert predictions.player_position.equals(labels)
        assert predictions.predicted_position.isin(
            labels[predictions.split == "train"]
        ).all()
        for split, metric in (("validation", "val_f1"), ("test", "test_f1")):
            split_rows = predictions[predictions.split == split]
            expected_f1 = weighted_f1(
                split_rows.player_position, split_rows.predicted_position
            )
            assert scores[metric][family] == pytest.approx(expected_f1)
    if folder.is_usual:
        assert (
            scores.test_f1.min() >= 0.35
            and scores.test_f1[scores.is_best].item() >= 0.5
        )


def test_position_model_shapley_values_are_valid(folder):
    result = folder.run(positions.player_position_shapley)
    assert_valid_explanations(result, preparation.INPUTS)
    assert pd.notna(
        folder.table("player_stats", "row_id").player_position[only(result.row_id)]
    )


def test_news_classifier_splits_metrics_and_auc(folder):
    result = folder.run(classifier.news_label_model, "article_id")
    labels = folder.table("news_articles", "article_id").label
    assert_splits_and_metrics(
        result, labels.where(labels.isin(["Fake", "Real"])), "predicted_label"
    )
    assert result.fake_probability.between(0, 1).all()
    assert (
        result.predicted_label
        == np.where(result.fake_probability > 0.5, "Fake", "Real")
    ).all()
    test_rows = result[result.split == "test"]
    auc = pairwise_auc(test_rows.label == "Fake", test_rows.fake_probability)
    assert auc >= 0.7 or not folder.is_usual


def test_news_encoder_has_one_indicator_per_training_category(spark, small_data):
    fitted = classifier.fit_news_classifier(
        read_input(spark, small_data, "news_articles")
    )
    train_rows = fitted.rows.where("split = 'train'").toPandas()[
        features.CATEGORICAL_COLUMNS
    ]
    assert (
        fitted.encoder.stages[-1].widths == train_rows.nunique(dropna=False).to_dict()
    )


def test_registered_news_classifier_matches_run_predictions(folder):
    result = folder.run(classifier.news_registered_scoring, "article_id")
    articles = folder.table("news_articles", "article_id")
    assert result.index.equals(articles.index) and only(result.model_version) == 1
    assert result.fake_probability.between(0, 1).all()
    assert result.fake_probability.equals(result.run_probability)
    assert_function_of(result.fake_probability, articles[features.INPUTS])
    is_fake = articles.label.map({"Real": 0, "Fake": 1})
    assert pairwise_auc(is_fake, result.fake_probability) >= 0.75 or not folder.is_usual


def test_news_classifier_shapley_values_are_valid(folder):
    result = folder.run(classifier.news_label_shapley)
    assert_valid_explanations(result, features.INPUTS)
    assert result.groupby("feature").shapley_value.sum().abs().max() < 1e-6


@pytest.mark.parametrize(
    "train, table, key, needed",
    [
        (positions.train_position_model, "player_stats", "row_id", "age"),
        (classifier.train_label_model, "news_articles", "article_id", "author"),
    ],
)
def test_logged_model_scores_raw_rows(spark, data, train, table, key, needed):
    tracker = Tracker.temporary(spark)
    raw_df = read_input(spark, data, table)
    trained = train(tracker, raw_df.selectExpr("*", "1 AS extra"))
    logged_metrics = {metric.metric_name for metric in tracker.runs().first().metrics}
    assert logged_metrics >= {
        prefix + name for prefix in ("val_", "test_") for name in CLASS_METRICS
    }

    model = tracker.load_model(trained.run_id)
    scored_df = model.score(raw_df.select(raw_df.columns[::-1])).select(
        key, "predicted_class", "probability"
    )
    assert_rows(scored_df, trained.answers.select(scored_df.columns), tolerance=0)
    assert model.input_example.columns == list(model.signature.inputs)
    for operation in (model.score, lambda df: train(tracker, df)):
        with pytest.raises(ValueError, match=f"missing .*{needed}"):
            operation(raw_df.drop(needed))


def test_feature_hashing_is_deterministic_and_well_distributed(folder):
    articles = folder.table("news_articles", "article_id")
    result = folder.run(features.news_hashed_features, "article_id")
    for name, hashed in result.groupby("column_name"):
        texts = articles[[name]].fillna("")
        assert hashed.index.equals(articles.index) and set(hashed.weight) == {1, -1}
        assert_function_of(hashed.weight * (hashed.slot + 1), texts)
        assert hashed.slot.nunique() >= min(texts[name].nunique(), 1024) // 2


def test_feature_vectors_have_standardized_indicator_per_category(folder):
    result = folder.run(features.news_feature_vectors, "article_id")
    articles = folder.table("news_articles", "article_id")
    train_rows = articles[articles.label.notna()]
    assert result.index.equals(articles.index)
    for indices in result.indices:
        assert (np.diff([-1, *indices, only(result.feature_count)]) > 0).all()
    for position, name in enumerate(features.CATEGORICAL_COLUMNS):
        frequency = train_rows.groupby(name, dropna=False).label.transform(
            "size"
        ) / len(train_rows)
        values = [values[position] for values in result["values"][train_rows.index]]
        assert values == pytest.approx(list(np.sqrt((1 - frequency) / frequency)))
