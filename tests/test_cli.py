"""The command-line entry point writes new outputs and never replaces one."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from kvartal.__main__ import available_reports, main


def test_every_report_is_offered():
    reports = available_reports()
    assert "settlement_ranking" in reports and "streaming_daily_publications" in reports


def test_writes_a_new_path_and_refuses_an_existing_one(spark, data_dir, scratch_dir):
    out = scratch_dir / "ranking"
    args = ["listing_date_range", str(data_dir / "sf0.001"), "--out", str(out)]
    main(args)
    assert spark.read.parquet(str(out)).count() == 1
    with pytest.raises(AnalysisException):
        main(args)
    assert spark.read.parquet(str(out)).count() == 1
