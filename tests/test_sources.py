"""Connectors and renames: split layouts, landing filters, awkward headers."""

from __future__ import annotations

import os

import pytest

from canvass.operators import columns, wide
from tests import fixtures


def test_header_renames():
    assert columns.clean_header("validBallot") == "VALID_BALLOT"
    assert columns.clean_header("machineId") == "MACHINE_ID"
    assert columns.without_dots("7. DOE, J. JR.(ABC)") == "7 DOE, J JR(ABC)"
    assert columns.quoted("a`b.c") == "`a``b.c`"


def test_rename_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A.B` long, AB long")
    with pytest.raises(ValueError):
        columns.strip_header_dots(df)


def test_compressed_csv_is_dealt_to_small_files(spark, scratch):
    from canvass.sources import csv
    from tests import fixtures

    df = fixtures.long_rows(spark, [(n, 'DOE, "J"', "Senator", n, 9, None, "x", "") for n in range(50)]).coalesce(1)
    csv.write_csv(df, scratch + "/csv", "gzip", 20)
    back = csv.read_long_csv(spark, scratch + "/csv")
    assert len(back.inputFiles()) == 3 and all(f.endswith(".csv.gz") for f in back.inputFiles())
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
