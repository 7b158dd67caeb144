"""Fault injection helpers: fail a job at a chosen step or temporarily corrupt files."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

INJECTED_FAULT_MESSAGE = "stopped on purpose"


@contextmanager
def stopping_at(
    owner: object, method: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure just before or just after the given call to a method, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAULT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAULT_MESSAGE
    ):
        patch.setattr(owner, method, inject_fault)
        yield


@contextmanager
def corrupted(files: Iterable[Path]) -> Iterator[None]:
    """Corrupt the files for the duration of the block, so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_text("Corrupted on purpose for a test.")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
