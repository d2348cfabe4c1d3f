"""Test loading quality limits and gold options from a TOML file."""

import pytest

from farelake.operators.cleaning import QualityLimits
from farelake.plans.gold import GoldOptions
from farelake.settings import Settings, load_settings
from tests.support import write_lines


@pytest.fixture
def load(tmp_path):
    def write_and_load(*lines):
        write_lines(tmp_path / "settings.toml", *lines)
        return load_settings(str(tmp_path / "settings.toml"))

    return write_and_load


def test_omitted_settings_use_defaults(load):
    assert load() == Settings()
    settings = load(
        "[limits]", "passengers = [1, 8]", "[gold.payment_names]", '1 = "Card"'
    )
    assert settings.limits == QualityLimits(passengers=(1, 8))
    assert settings.options == GoldOptions(payment_names={1: "Card"})


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (["[limit]"], "Unknown"),
        (["[gold]", "precision = 3"], "Unknown"),
        (["[limits]", "passengers = 8"], "least, most"),
        (["[limits]", "latitude = [41.1, 40.4]"], "least, most"),
    ],
)
def test_invalid_settings_are_rejected(load, lines, complaint):
    with pytest.raises(ValueError, match=complaint):
        load(*lines)
