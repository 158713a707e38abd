"""Synthetic data with a known target function, for the tree ensemble tests."""

import numpy as np
import pandas as pd

ROWS, TRAINING_ROWS = 8000, 6000


def make_rule_based_data() -> pd.DataFrame:
    """Generate data whose target depends on the interaction of a and b and on c being missing."""
    rng = np.random.default_rng(0)
    a, b, c = rng.uniform(-1, 1, (3, ROWS))
    c[rng.random(ROWS) < 0.3] = np.nan
    rule = 4 * a * b + a + 2 * np.isnan(c)
    target = rule + rng.logistic(0, 0.3, ROWS)
    columns = {
        "a": a,
        "b": b,
        "c": c,
        "rule": rule,
        "target": target,
        "label": 1 * (target > 0.5),
    }
    return pd.DataFrame({"id": range(ROWS), **columns})
