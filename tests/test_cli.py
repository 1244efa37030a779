"""The command-line runner resolves jobs by module and name."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakecraft.__main__ import main, resolve
from lakecraft.jobs import reports


def test_resolve_names_jobs_and_rejects_others():
    assert resolve("reports.top_customers") is reports.top_customers
    with pytest.raises(SystemExit):
        resolve("top_customers")
    with pytest.raises(SystemExit):
        resolve("reports.no_such_job")


def test_main_writes_the_result(spark, folder_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "top")
    assert main(["reports.top_customers", folder_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
