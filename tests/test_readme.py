"""Test that the README examples run as written."""

import re
from pathlib import Path

import pytest

EXAMPLES = re.findall(
    r"```python\n(.*?)```",
    (Path(__file__).parent.parent / "README.md").read_text(),
    re.DOTALL,
)


@pytest.mark.parametrize("example", EXAMPLES, ids=range(len(EXAMPLES)))
def test_readme_example_runs(spark, data_root, tmp_path, capsys, example):
    exec(
        example,
        {
            "spark": spark,
            "data_dir": f"{data_root}/sf0.001",
            "output_dir": str(tmp_path),
        },
    )
    assert "|" in capsys.readouterr().out
