"""Driver-side period helpers and settings."""

import pytest
from boardlens.settings import Settings
from boardlens.sources import landing as ld


def test_lookback_files():
    files = ld.lookback_files("TGA", "20240330_02")
    assert files == ["20240330/TGA-20240330_00.csv", "20240330/TGA-20240330_01.csv", "20240330/TGA-20240330_02.csv"]
    evening = ld.lookback_files("TGD", "20240301_00", Settings(evening_lookback=True))
    assert evening[0] == "20240229/TGD-20240229_18.csv" and len(evening) == 7


def test_period_parsing():
    assert ld.hour_bounds("20240330_08") == (1711782000, 1711785600)
    start, end = ld.day_bounds("20240331")
    assert end - start == 23 * 3600
    for bad in ("20240331_02", "20240330_24", "2024033_08", "20240332_01"):
        with pytest.raises(ValueError):
            ld.hour_bounds(bad)


def test_settings_are_checked():
    with pytest.raises(ValueError):
        Settings(overnight="fix")
    with pytest.raises(ValueError):
        Settings(bounds="closed")
    with pytest.raises(ValueError):
        Settings(missing="ignore")
