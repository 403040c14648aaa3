"""Fault injection helper that fails a job at a chosen write to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from spokecast.sources import files


@contextmanager
def stop_at(table: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the first commit to ``table`` and assert that the block raises it."""
    original_write_json = files.write_json

    def write_or_fail(spark, path, document):
        should_fail = f"/{table}/" in path
        if after_commit or not should_fail:
            original_write_json(spark, path, document)
        if should_fail:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(files, "write_json", write_or_fail)
        yield
