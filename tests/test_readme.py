"""Check that the README example runs as written."""

import re
from pathlib import Path

README = Path(__file__).parent.parent / "README.md"


def test_readme_example_scores_every_trip(spark, small_data, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    namespace = {"spark": spark, "data": small_data, "lake": tmp_path}
    exec(example, namespace)
    assert (
        namespace["scored"].dropna(subset=["prediction"]).count()
        == namespace["trips"].count()
    )
