"""Tests for run tracking and search."""

from datetime import datetime
from math import nan

import pytest

from millrace.tracking import search
from millrace.tracking.runs import RUN_SCHEMA, Tracker
from tests.support import assert_rows

EARLY = datetime(2022, 1, 1)
LATE = datetime(2022, 1, 2)


def test_logs_runs_with_status_and_metrics(spark):
    tracker = Tracker.temporary(spark)
    assert tracker.runs().isEmpty()
    with tracker.start_run("sweep") as parent:
        for trial_no, auc in enumerate([0.7, 0.9, 0.9, None], start=1):
            with tracker.start_run("trial", parent) as run:
                run.log_params({"trial_no": trial_no})
                run.log_metrics({"auc": auc})
        with pytest.raises(KeyError), tracker.start_run("broken"):
            raise KeyError

    runs_df = Tracker(spark, tracker.location).runs()
    assert_rows(
        runs_df.select(
            "run_name", "status", "parent_run_id", search.latest_metric("auc")
        ),
        [("sweep", "FINISHED", None, None), ("broken", "FAILED", None, None)]
        + [("trial", "FINISHED", parent.run_id, auc) for auc in (0.7, 0.9, 0.9, None)],
    )
    assert search.get_best_trial_no(runs_df, parent.run_id, "auc") == 3
    with pytest.raises(LookupError):
        search.get_best_trial_no(runs_df, "unknown", "auc")


def test_latest_metric_returns_last_finite_value(frame):
    histories = {
        0.2: [("auc", 0.9, 1, LATE), ("auc", 0.2, 2, EARLY), ("auc", nan, 3, LATE)],
        0.3: [("auc", 0.9, 1, EARLY), ("auc", 0.3, 1, LATE), ("AUC", 0.1, 9, LATE)],
        0.4: [("auc", 0.1, 0, None), ("auc", 0.4, 0, None), ("auc", 0.9, None, LATE)],
        None: None,
    }
    runs_df = frame(
        RUN_SCHEMA, [(*[None] * 8, history) for history in histories.values()]
    )
    assert [
        value for (value,) in runs_df.select(search.latest_metric("auc")).collect()
    ] == list(histories)


def test_breaks_ties_by_latest_start_time_then_smallest_run_id(frame):
    def make_run_row(run_id: str, start_time: datetime) -> tuple:
        params = [("depth", run_id), ("depth", "second")]
        return (
            run_id,
            1,
            None,
            "forest",
            "FAILED",
            start_time,
            None,
            params,
            [("auc", 0.5, 0, start_time)],
        )

    runs_df = frame(
        RUN_SCHEMA,
        [make_run_row("a", EARLY), make_run_row("c", LATE), make_run_row("b", LATE)],
    )
    top_runs_df = search.top_runs(runs_df, "auc", 2, ["depth"]).select(
        "run_rank", "run_id", "depth"
    )
    assert_rows(top_runs_df, [(1, "b", "b"), (2, "c", "c")])
    assert_rows(
        search.latest_runs(runs_df, "forest", "auc"), [(1, "b", LATE, "FAILED", 3, 0.5)]
    )
