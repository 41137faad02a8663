"""An exclusive, file-based writer lease for a folder.

A job writes a heartbeat file under ``_writers`` and acquires the lease if no other heartbeat is
active. It renews the heartbeat while running, so a killed job's lease expires without cleanup.
"""

from __future__ import annotations

import logging
import random
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4

from pyspark.sql import SparkSession

from lastro import settings
from lastro.sources.files import Folder

logger = logging.getLogger(__name__)

_RENEW_SECONDS = 5
_EXPIRY_SECONDS = 60


class WarehouseBusyError(RuntimeError):
    """Raised when a job times out waiting for the writer lease."""


@contextmanager
def writer_lease(spark: SparkSession, root: str) -> Iterator[None]:
    """Wait for the exclusive writer lease on ``root`` and hold it until the context exits."""
    writers = Folder(spark, f"{root}/_writers")
    writer_id = uuid4().hex
    deadline = time.monotonic() + settings.get_writer_timeout(spark)
    while not _try_acquire_lease(writers, writer_id):
        if time.monotonic() >= deadline:
            raise WarehouseBusyError(f"Another job is writing to {root}")
        time.sleep(random.uniform(0.1, 1))

    finished = Event()
    heartbeat_thread = Thread(
        target=_renew_lease, args=(writers, writer_id, finished), daemon=True
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        finished.set()
        heartbeat_thread.join()
        writers.remove_temporary()


def _try_acquire_lease(writers: Folder, own: str) -> bool:
    writers.make_temporary(own)
    writers.touch(f"{own}/alive")
    heartbeats = writers.times("*/alive")
    now = heartbeats.pop(writers.path(f"{own}/alive"))
    if all(now - renewed_at > _EXPIRY_SECONDS for renewed_at in heartbeats.values()):
        return True
    writers.remove_temporary()
    return False


def _renew_lease(writers: Folder, own: str, finished: Event) -> None:
    while not finished.wait(_RENEW_SECONDS):
        try:
            writers.touch(f"{own}/alive")
        except Exception:
            logger.exception("Could not renew the lease in %s", writers.root)
