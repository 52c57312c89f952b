"""The command-line runner, run in-process on the test session."""

from __future__ import annotations

import os
import shutil

import pytest

from alarmlens.__main__ import main
from alarmlens.plans import counts


def test_run_writes_a_new_folder_only(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    main(["run", "plans.counts.equipment_failed_count_table", "--data", sf_small, "--out", out])
    written = spark.read.parquet(out)
    assert written.exceptAll(counts.equipment_failed_count_table(spark, sf_small)).count() == 0
    with pytest.raises(Exception):
        main(["run", "plans.counts.equipment_failed_count_table", "--data", sf_small, "--out", out])


def test_stream_available_now(spark, sf_small, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    shutil.copy(os.path.join(sf_small, "alarm_messages.parquet"), landing)
    out = os.path.join(scratch_dir, "equipment")
    main(["stream", "--route", "equipment", "--messages", landing, "--bindings", sf_small, "--out", out,
          "--available-now"])
    assert os.path.isdir(os.path.join(out, "results")) and os.path.isdir(os.path.join(out, "late"))


def test_rejects_jobs_outside_the_job_packages():
    with pytest.raises(SystemExit):
        main(["run", "session.build_session", "--data", "/nowhere"])
