"""Writes of one load that run at the same time."""

import threading

import pytest

from hirewright.plans.load import run_together


def test_steps_meet_and_errors_come_last(spark):
    meeting, ended = threading.Barrier(2, timeout=20), []

    def fail():
        meeting.wait()
        raise ValueError("failed")

    def end():
        meeting.wait()
        ended.append(spark.range(3).count())

    with pytest.raises(ValueError):
        run_together(spark, [fail, end])
    assert ended == [3]
