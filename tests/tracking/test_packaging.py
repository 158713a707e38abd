"""Tests for input validation and feature lookups in packaged models."""

import pytest

from millrace import storage
from millrace.features.lookups import FeatureLookup
from millrace.persistence import DESCRIPTION_FILE
from millrace.preparation.numeric import DenseFeatureAssembler, FillMissing
from millrace.tracking.packaging import PackagedModel
from millrace.tracking.signature import Signature
from tests.support import assert_rows

SIGNATURE = Signature({"a": "double", "b": "double"}, {"features": "array<double>"})
STAGES = [FillMissing({"a": -1, "b": -2}), DenseFeatureAssembler(["a", "b"])]


def test_score_accepts_reordered_and_extra_columns(frame):
    df = frame("features string, b int, a double", [("own", 2, None)])
    scored_df = PackagedModel(SIGNATURE, STAGES).score(df, features="answer")
    assert scored_df.first().asDict() == {
        "features": "own",
        "b": 2,
        "a": None,
        "answer": [-1, 2],
    }


@pytest.mark.parametrize(
    "schema, message",
    [
        ("a double", "missing input column: b"),
        ("a double, b string", "b is string, not double"),
        ("a double, b double, features int", "already have"),
    ],
)
def test_score_rejects_incompatible_schema(frame, schema, message):
    with pytest.raises(ValueError, match=message):
        PackagedModel(SIGNATURE, STAGES).score(frame(schema, []))


def test_load_restores_feature_lookups_and_input_example(spark, frame, store, tmp_path):
    df = frame("key int, a double", [(1, 0.5), (2, 0.5)])
    path = str(tmp_path / "model")
    store.create("extras", ["id"], frame("id int, b double", [(1, 7.0)]))
    lookups = [FeatureLookup("extras", ["b"], ["key"])]
    PackagedModel(SIGNATURE, STAGES, lookups, df).save(spark, path)

    model = PackagedModel.load(spark, path)
    scored_df = model.score(model.input_example, store)
    assert_rows(scored_df, [(1, 0.5, 7.0, [0.5, 7]), (2, 0.5, None, [0.5, -2])])
    with pytest.raises(ValueError, match="missing lookup key"):
        model.score(df.drop("key"), store)
    with pytest.raises(ValueError, match="needs their store"):
        model.score(df)


def test_load_only_instantiates_saved_subclasses(spark, tmp_path):
    # Synthetic metadata that simulates a tampered description file.
    tampered_metadata = {"object": "pathlib:Path", "fields": {}}
    storage.write_json(spark, f"{tmp_path}/{DESCRIPTION_FILE}", tampered_metadata)
    with pytest.raises(ValueError, match="is not a Saved"):
        PackagedModel.load(spark, str(tmp_path))
