"""Household settings, passed as arguments or loaded from a YAML file."""

from __future__ import annotations

import re
from dataclasses import dataclass
from pathlib import Path

import yaml

from kassebog.errors import SettingsError
from kassebog.learning.model import MAX_TRAINING_ROWS
from kassebog.plans.inbox_job import Folders


@dataclass(frozen=True)
class Settings:
    """Job configuration. Each job requires only the settings it uses. Paths may be Spark URIs.

    ``category_file`` is a YAML rule file, or a Parquet rule table filtered by ``ruleset``.
    Card statement dates use ``run_year``, which defaults to the current year. Models are trained on
    at most ``max_training_rows`` labelled expenses.
    """

    input_folder: str | None = None
    output_folder: str | None = None
    processed_folder: str | None = None
    card_input_folder: str | None = None
    card_output_folder: str | None = None
    card_processed_folder: str | None = None
    training_folder: str | None = None
    category_file: str | None = None
    model_file: str | None = None
    use_ml_model: bool = False
    ruleset: str = "current"
    run_year: int | None = None
    spreadsheets: bool = True
    free_form_dates: bool = True
    max_training_rows: int = MAX_TRAINING_ROWS

    @classmethod
    def load(cls, path: str) -> Settings:
        """Load settings from a local YAML file with ``paths`` and ``app`` sections.

        Relative paths are resolved against the file's folder. ``training_folder``, which contains
        the label files, defaults to 'data'.
        """
        try:
            config = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
        except (OSError, UnicodeError, yaml.YAMLError) as error:
            raise SettingsError(
                f"cannot read the settings in {path}: {error}"
            ) from error
        if not isinstance(config, dict) or not isinstance(config.get("paths"), dict):
            raise SettingsError(f"{path} has no 'paths' section")
        base_dir = Path(path).resolve().parent
        raw_paths = ({"training_folder": "data"} | config["paths"]).items()
        paths = {
            name: _resolve_path(base_dir, str(value))
            for name, value in raw_paths
            if value
        }
        try:
            return cls(**paths, **(config.get("app") or {}))
        except TypeError as error:
            raise SettingsError(f"{path} has an unknown setting: {error}") from error

    def require(self, *names: str) -> list[str]:
        """Return the values of the named settings, raising ``SettingsError`` if any is missing."""
        missing = [name for name in names if not getattr(self, name)]
        if missing:
            raise SettingsError(f"missing settings: {', '.join(missing)}")
        return [getattr(self, name) for name in names]

    def account_folders(self) -> Folders:
        return Folders(
            *self.require("input_folder", "output_folder", "processed_folder")
        )

    def card_folders(self) -> Folders:
        names = ("card_input_folder", "card_output_folder", "card_processed_folder")
        return Folders(*self.require(*names))


def _resolve_path(base_dir: Path, path: str) -> str:
    return path if re.match(r"[a-z][a-z0-9+.-]+:", path) else str(base_dir / path)
