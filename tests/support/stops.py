"""Fault injection helpers that interrupt a job after it writes rows but before it publishes them."""

from __future__ import annotations

from contextlib import contextmanager
from unittest import mock

import pytest

from tidepanel.sources.filesystem import Folder


@contextmanager
def stopped_before_publishing(table_name: str):
    """Inject a failure just before an in-place update to the table is committed."""

    def is_table_commit(folder: Folder, name: str, text: str) -> bool:
        return folder.qualified().removesuffix("/changes").endswith(f"/{table_name}")

    with stopped_at("add_text", is_table_commit):
        yield


@contextmanager
def stopped_at(method: str, condition):
    """Raise in place of the first `Folder` method call whose arguments satisfy `condition`."""
    original_method = getattr(Folder, method)

    def fail_on_match(*args):
        if condition(*args):
            raise InterruptedError("stopped by the test")
        return original_method(*args)

    with mock.patch.object(Folder, method, fail_on_match):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
