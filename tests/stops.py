"""Inject a job failure after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillbook.sources.files import Folder


@contextmanager
def stopped_before(table: str, version: int) -> Iterator[None]:
    """Fail the commit of `version` to `table` and assert that the enclosed job raises that error."""
    original_rename = Folder.rename

    def fail_at_version(folder: Folder, name: str, new_name: str) -> None:
        if new_name == f"{table}/versions/{version:010d}.json":
            raise OSError("stopped by the test")
        original_rename(folder, name, new_name)

    with (
        patch.object(Folder, "rename", fail_at_version),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
