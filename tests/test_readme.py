"""Test that the README's examples run and its query list is complete."""

import inspect
import re
import shlex
from pathlib import Path

from tillroll import cli, queries
from tillroll.sources.folder import DataFolder

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def test_every_query_is_listed_with_its_description():
    documented = dict(
        re.findall(
            r"^\| `(\w+)`(?: \*)? \| (.*) \|$",
            README.split("## Named queries")[1],
            re.MULTILINE,
        )
    )
    assert documented == {
        name: inspect.getdoc(query) for name, query in queries.get_queries().items()
    }


def test_cli_examples_parse():
    commands = re.findall(
        r"^python -m tillroll (.*)", README.replace("\\\n", ""), re.MULTILINE
    )
    assert commands
    for command in commands:
        cli.build_parser().parse_args(shlex.split(command, comments=True))


def test_python_examples_run(spark, awkward_dir, tmp_path):
    folder = DataFolder(spark, awkward_dir)
    web, shops = folder.feed_paths.values()
    paths = {
        "in/web.parquet": web,
        "in/shops.parquet": shops,
        "in/products.parquet": folder.catalog_path,
    }
    examples = "".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL))
    for example_path, actual_path in (paths | {"out": str(tmp_path)}).items():
        examples = examples.replace(f'"{example_path}"', repr(actual_path))
    exec(examples, {"spark": spark, "todays_deliveries": folder.deliveries()})
