"""Tests that the examples in the package README run as written."""

import re
from pathlib import Path

import pytest

import affinity.llm

EXAMPLES = re.findall(
    r"```python\n(.*?)```",
    Path(affinity.llm.__file__).with_name("README.md").read_text(),
    re.DOTALL,
)


@pytest.mark.parametrize("example", EXAMPLES, ids=range(len(EXAMPLES)))
def test_readme_example_runs(spark, data_root, tmp_path, example):
    exec(
        example,
        {
            "spark": spark,
            "data_dir": f"{data_root}/sf0.001",
            "output_dir": str(tmp_path),
        },
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.*")) > 100_000
