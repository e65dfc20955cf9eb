"""Test the CLI with the example config and rules."""

import datetime
import shutil
from pathlib import Path

import pytest

from kassebog import cli

EXAMPLES = Path(__file__).parents[1] / "examples"
STATEMENT = (
    "Booking date;Amount;Title\n5 March 2025;-45,00;BAGEREN\n2025/03/31;30000;Løn\n"
)


@pytest.fixture
def home(spark, tmp_path):
    """Return a copy of the examples directory with one statement in the account inbox."""
    shutil.copytree(EXAMPLES, tmp_path, dirs_exist_ok=True)
    write_file(tmp_path / "accounts/inbox/konto-Åse-1.csv", STATEMENT)
    return tmp_path


def write_file(path, text, encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding)


def run(command, home):
    return cli.main([command, "--config", str(home / "config.yaml")])


def edit_settings(home, old, new):
    write_file(
        home / "config.yaml", (home / "config.yaml").read_text().replace(old, new)
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("paths:", "stier:", "no 'paths' section"),
        ("paths:", "paths: [", "cannot read"),
        ("spreadsheets:", "regneark:", "unknown setting"),
        ("cards/archive", "", "missing settings: card_processed_folder"),
        ("rules.yaml", "gone.yaml", "no rule list"),
    ],
)
def test_invalid_config_fails_before_modifying_files(home, caplog, old, new, complaint):
    edit_settings(home, old, new)
    paths_before = sorted(home.rglob("*"))
    assert run("household", home) == 1
    assert complaint in caplog.text and sorted(home.rglob("*")) == paths_before


def test_check_rules(home, capsys):
    assert run("check-rules", home) == 0
    write_file(
        home / "rules.yaml",
        "rules: [{conditions: [{column: Notes, operator: regex, value: (}]}]",
    )
    assert run("check-rules", home) == 1 and "bad_pattern" in capsys.readouterr().out


def test_queries_can_be_listed_and_run(spark, small_dir, tmp_path, capsys):
    assert cli.main(["queries"]) == 0 and "class_weights" in capsys.readouterr().out
    assert (
        cli.main(["query", "class_weights", small_dir, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "category",
        "n_rows",
        "weight",
    ]
