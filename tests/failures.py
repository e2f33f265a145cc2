"""Fault injection for table writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from aeromart.sources.files import Folder


@contextmanager
def failing_writes(table: str) -> Iterator[None]:
    """Make writes to `table` fail at commit time, after the data files have been written."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            raise OSError(f"{table} is unavailable")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield
