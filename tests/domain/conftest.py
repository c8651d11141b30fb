import pytest

from tests.building import StreamSource
from tillflow.schemas import MESSAGES_SCHEMA
from tillflow.sinks.topics import FileTopicSink
from tillflow.streaming.runner import StreamRun


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def source(spark, tmp_path):
    return StreamSource(spark, tmp_path / "source", MESSAGES_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopicSink(spark, str(tmp_path / "topic"))


@pytest.fixture
def output_path(tmp_path):
    return str(tmp_path / "output")
