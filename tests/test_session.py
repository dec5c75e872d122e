"""Tests for job-scoped Spark configuration overrides."""

import pytest

from ringtally.session import cap_size_settings, configured

SPLIT = "spark.sql.files.maxPartitionBytes"
BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_settings_are_restored_after_failure(spark):
    session = spark.newSession()
    session.conf.set(SPLIT, "1k")
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), configured(session, {SPLIT: 5, BATCH: 7}):
        assert [session.conf.get(SPLIT), session.conf.get(BATCH)] == ["5", "7"]
        raise InterruptedError
    assert session.conf.getAll == original_conf


def test_size_cap_never_increases_session_setting(spark):
    session = spark.newSession()
    session.conf.set(SPLIT, "1k")
    assert cap_size_settings(session, {SPLIT: 4096, BATCH: 4096}) == {
        SPLIT: 1024,
        BATCH: 4096,
    }
