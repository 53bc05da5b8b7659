"""Session settings and the work folder."""

from __future__ import annotations

from ledgermatch.session import new_run_dir, work_root


def test_session_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_run_dirs_are_fresh_and_under_the_work_root(spark):
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b
    assert a.startswith(work_root(spark) + "/") and b.startswith(work_root(spark) + "/")
