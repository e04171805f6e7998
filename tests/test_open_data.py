import glob
import gzip
import hashlib
import hmac
import math

import pytest

import helpers
from telemetra.plans.open_data import export_open_data, shared_readings

SECRET = "made up for this test " * 5


def rows(spark):
    # Board ids that would name a person are made up.
    return helpers.readings(spark, [
        ("sensors-s2400123-SCD41-co2", 5, 700.25), ("sensors-s2400123-rpr-0521RS-Infrared", 6, math.inf),
        ("sensors-S2400123-BH1750-illumination", 7, math.nan), ("sensors--DPS310-air_pressure", -8, -math.inf),
        ("sensors-s2400123-SCD41-co2-of-somebody", 9, 1), ("sensors-s2400123-other-co2", 9, 1)])


def test_only_shared_channels_leave_under_pseudonyms(spark, tmp_path):
    path = str(tmp_path / "export")
    got = export_open_data(rows(spark), path, SECRET).collect()
    name = lambda board: hmac.new(SECRET.encode(), board.encode(), hashlib.sha256).hexdigest()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (name("s2400123"), "SCD41", "co2", 5, 700.25), (name("s2400123"), "RPR", "0521rs_infrared", 6, math.inf),
        (name("S2400123"), "BH1750", "illumination", 7, math.nan), (name(""), "DPS310", "air_pressure", -8, -math.inf)]))
    text = "".join(gzip.open(part, "rt").read() for part in glob.glob(f"{path}/*.gz"))
    assert "2400123" not in text and "made up" not in text


def test_secrets(spark):
    boards = lambda secret: {r.board for r in shared_readings(rows(spark), secret).collect()}
    assert boards("one") == boards("one") and len(boards("one")) == 3 and not boards("one") & boards("two")
    with pytest.raises(ValueError):
        shared_readings(rows(spark), "")
