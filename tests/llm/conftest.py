"""Check in every corpus test that executors do not need this package installed."""

import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def bare_executors(monkeypatch: pytest.MonkeyPatch) -> None:
    """Assert that pickled tasks reference no subpackage but ``llm``, the only one shipped."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, task: object) -> bytes:
        payload = original_dumps(serializer, task)
        assert not re.findall(rb"panelwise\.(?!llm)\w+", payload)
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
