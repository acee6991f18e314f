"""Tests for concurrent step execution."""

import threading
from pathlib import Path
from urllib.parse import urlparse

import pytest

from spendloom.session import map_concurrently, in_progress
from spendloom.sources.workspace import materialize, short_lived_steps


def test_result_is_available_while_other_steps_are_running(spark):
    release_event = threading.Event()
    with in_progress(
        spark, lambda name: name == "quick" or release_event.wait(30), ["slow", "quick"]
    ) as results:
        assert results["quick"]
        release_event.set()
        assert results["slow"]


def test_exception_propagates_even_if_result_is_never_accessed(spark):
    with pytest.raises(ZeroDivisionError), in_progress(
        spark, lambda divisor: 1 / divisor, [0, 1]
    ) as results:
        assert results[1] == 1


def test_short_lived_steps_cleans_up_files_from_other_threads(spark):
    with short_lived_steps(spark):
        files_per_step = map_concurrently(
            spark, lambda size: materialize(spark.range(size)).inputFiles(), [1, 2]
        )
        paths = [
            Path(urlparse(file).path) for files in files_per_step for file in files
        ]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
