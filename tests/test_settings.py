from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from holdfast.errors import SettingsError
from holdfast.settings import DEFAULTS, CampaignConfig, Settings


def load(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    return Settings.from_toml(tmp_path / "settings.toml")


def test_example_file_matches_defaults():
    assert (
        Settings.from_toml(Path(__file__).parent.parent / "settings.example.toml")
        == DEFAULTS
    )


def test_file_overrides_only_specified_keys(tmp_path):
    settings = load(
        tmp_path,
        "seed = 7\nwindows.cutoff = 2011-03-01\ncampaign = {budget = 90, cost_sweep = [1, 2.5]}",
    )
    windows = replace(DEFAULTS.windows, cutoff=date(2011, 3, 1))
    assert settings == replace(
        DEFAULTS,
        seed=7,
        windows=windows,
        campaign=CampaignConfig(budget=90.0, cost_sweep=(1.0, 2.5)),
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("campaign.budjet = 1", "unknown campaign setting: budjet"),
        ("windows.cutoff = '2011-03-01'", "cutoff must be of type date"),
        ("windows.cutoff = 2012-01-01", "holdout_end must not lie before cutoff"),
        ("campaign.cost = 0", "every cost must be above 0"),
        ("training.search_space.max_depth = [2.5]", "max_depth must be of type int"),
        ("seed =", "cannot read settings"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load(tmp_path, text)
