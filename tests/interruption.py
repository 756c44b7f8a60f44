"""Fault injection for simulating a job crash in the middle of a batch."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from patronage.sources import folders


class Stopped(Exception):
    """Raised to simulate the job's process being killed."""


@contextmanager
def stopping_before(table: str, nth_batch: int) -> Iterator[None]:
    """Raise ``Stopped`` after the job has staged the table's nth batch but before it is published."""
    original_put_in_place = folders.put_in_place
    batch_counter = count(1)

    def failing_put_in_place(spark, staging_path, target_path):
        if Path(target_path).parent.name == table and next(batch_counter) == nth_batch:
            raise Stopped
        original_put_in_place(spark, staging_path, target_path)

    with patch.object(folders, "put_in_place", failing_put_in_place):
        yield
