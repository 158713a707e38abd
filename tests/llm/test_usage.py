"""Smoke tests for the package's README example and CLI."""

import re
from pathlib import Path

import millrace.llm
from millrace.llm.__main__ import main


def test_readme_example_builds_blocks_from_weighted_sources(spark, small_data):
    readme = Path(millrace.llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "data": small_data}
    exec(example, namespace)
    blocks = namespace["blocks"].collect()
    assert {block.source for block in blocks} == {"src0", "src1"}
    assert max(len(block.words) for block in blocks) == 512


def test_cli_writes_job_report(spark, small_data, tmp_path):
    main(["token_counts", "--data", small_data, "--output", f"{tmp_path}/report"])
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/report").count() == docs_df.count()
