"""Tests for model version registration, stage transitions and loading."""

import pytest

from millrace.jobs.inputs import read_input
from millrace.preparation.numeric import FillMissing
from millrace.tracking.packaging import PackagedModel
from millrace.tracking.registry import Registry
from millrace.tracking.signature import Signature


@pytest.fixture(scope="module")
def registry(spark):
    """Register three 'team/filler' versions, each using its version number as the fill value."""
    registry = Registry.temporary(spark)
    for version in (1, 2, 3):
        with registry.tracker.start_run("fit") as run:
            run.log_model(
                PackagedModel(Signature({}, {}), [FillMissing({"x": version})])
            )
        assert registry.register("team/filler", run.run_id).version == version
    assert registry.register("other", run.run_id).version == 1
    return registry


def load_model_fill_value(registry: Registry, model_uri: str) -> int:
    return registry.load_address(model_uri).stages[0].values["x"]


def test_loads_models_by_version_and_run_id(registry):
    assert load_model_fill_value(registry, "models:/team/filler/latest") == 3
    assert load_model_fill_value(registry, "models:/team/filler/1") == 1
    assert (
        load_model_fill_value(
            registry, f"runs:/{registry.resolve('team/filler', 2).run_id}/model"
        )
        == 2
    )


def test_stage_resolves_to_highest_version_and_supports_rollback(registry):
    for version, stage, expected in [
        (2, "production", 2),
        (1, "Production", 2),
        (2, "Archived", 1),
    ]:
        registry.move("team/filler", version, stage)
        assert (
            load_model_fill_value(registry, "models:/team/filler/production")
            == expected
        )


def test_rejects_invalid_stage_version_run_and_uri(registry):
    with pytest.raises(LookupError):
        registry.load("team/filler", "Staging")
    with pytest.raises(LookupError):
        registry.move("team/filler", 4, "Staging")
    with pytest.raises(ValueError, match="unknown stage"):
        registry.move("team/filler", 1, "Retired")
    with pytest.raises(ValueError, match="has no model"):
        registry.register("team/filler", "unknown")
    with pytest.raises(ValueError, match="not a model address"):
        registry.load_address("filler")


def test_promote_best_is_idempotent(spark, data):
    events_df, runs_df = (
        read_input(spark, data, name) for name in ("registry_events", "tracking_runs")
    )
    temp_registry = Registry.temporary(spark)
    temp_registry.start_from(events_df)
    transition_count = temp_registry.promote_best(runs_df, "auc").count()
    assert transition_count and temp_registry.promote_best(runs_df, "auc").isEmpty()
    assert temp_registry.events().count() == events_df.count() + transition_count
