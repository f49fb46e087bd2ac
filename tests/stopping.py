"""Fault injection that fails a job after a table's files are written but before they are committed."""

import contextlib
from collections.abc import Iterator
from unittest import mock

from paysieve.sources import files


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextlib.contextmanager
def stop_before_commit(table: str) -> Iterator[None]:
    """Raise ``Stopped`` whenever a write to ``table`` is about to be committed."""
    original_create_text = files.create_text

    def create_text_or_fail(spark, path: str, text: str) -> None:
        if f"/{table}/_versions/" in path:
            raise Stopped(table)
        original_create_text(spark, path, text)

    with mock.patch.object(files, "create_text", create_text_or_fail):
        yield
