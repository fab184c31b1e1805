"""Worst-case fault injection: crash a job after a step completes but before its journal entry is written."""

from unittest import mock

from txscore.sources.journal import Journal


class Stopped(Exception):
    """Raised to simulate a crashed or killed job."""


def crash_at_step(step):
    original_write = Journal.write

    def write_or_crash(journal, step_no, record):
        if step_no == step:
            raise Stopped(f"stopped at step {step}")
        original_write(journal, step_no, record)

    return mock.patch.object(Journal, "write", write_or_crash)
