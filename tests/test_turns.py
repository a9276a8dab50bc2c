"""Test that jobs wait for active lock holders and ignore stale locks."""

import os
import time
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from strata.sources import turns


def take_turn(spark, folder):
    with turns.turn(spark, str(folder)):
        return time.monotonic()


def test_lock_is_held_past_stale_timeout_and_released_on_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(turns, "TOUCH_SECONDS", 0.1)
    monkeypatch.setattr(turns, "STALE_SECONDS", 3)
    with ThreadPoolExecutor(1) as pool:
        with pytest.raises(OSError, match="made up"), turns.turn(spark, str(tmp_path)):
            waiting_job = pool.submit(take_turn, spark, tmp_path)
            assert not wait([waiting_job], timeout=4).done
            raise OSError("made up: the disk is full")
        waiting_job.result(timeout=30)
    assert not list(tmp_path.iterdir())


def test_stale_lock_file_is_ignored_but_not_deleted(spark, tmp_path):
    lock_file = tmp_path / "0-dead"
    start_time = time.monotonic()
    lock_file.touch()
    os.utime(lock_file, (0, time.time() - 2 * turns.STALE_SECONDS))
    assert take_turn(spark, tmp_path) - start_time < turns.STALE_SECONDS
    assert list(tmp_path.iterdir()) == [lock_file]
