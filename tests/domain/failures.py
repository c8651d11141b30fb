"""Fault injection for testing micro-batch crash recovery."""

from collections.abc import Callable
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.building import delete_last_commit
from tillflow.streaming.carry import CrossBatchState
from tillflow.streaming.runner import StreamRun, await_queries


def run_batch_with_crashes(
    start_query: Callable[[], StreamingQuery], run: StreamRun
) -> None:
    """Run the next micro-batch three times: crash just before saving state, crash just after, then succeed."""
    crash = Mock(side_effect=OSError("crashed"))
    with patch.multiple(CrossBatchState, update=crash, replace=crash):
        with pytest.raises(StreamingQueryException, match="crashed"):
            await_queries(start_query())
    await_queries(start_query())
    delete_last_commit(run.checkpoint)
    await_queries(start_query())
