"""Fault injection helpers that simulate job crashes and executor loss."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1, after: bool = False):
    """Inject a failure before or ``after`` the ``call``-th call to a method, and expect the block to raise it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("made-up crash")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as if the executor holding them had been lost."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
