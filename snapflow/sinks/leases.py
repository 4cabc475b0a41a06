"""Leases that keep two jobs from writing to one table at the same time.

New rows are numbered after the largest stored number, so two loads that read
the table at once would give the same numbers.  A job that writes therefore
holds the table's lease from its first look at the table to its last write.

A lease is an empty file in a hidden folder of the table whose name tells when
it ends.  A job leaves its own file first and then looks for others; if a
living one is there, it takes its own back and tries again later.  Whoever
sees no other holds the lease, so at most one does, and nothing more is asked
of the storage than that written files can be listed.  The holder renews its
lease while it works; the lease of a job that died ends by itself.
"""

from __future__ import annotations

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from snapflow.shared_files import create_empty, names_in, remove_own
from snapflow.sources.catalog import table_location

LEASE_SECONDS = 600.0
FOLDER = "_leases"


class LeaseTaken(RuntimeError):
    """Another job holds the lease."""


class Lease:
    """A claim on ``folder`` that is renewed until it is released."""

    def __init__(self, spark: SparkSession, folder: str, seconds: float):
        self._spark, self._folder, self._seconds = spark, folder, seconds
        self._token = uuid.uuid4().hex
        self._ends, self._file = 0.0, ""
        self._done = threading.Event()
        self._renewer = threading.Thread(target=self._renew, daemon=True)

    def _claim(self) -> None:
        earlier, ends = self._file, time.time() + self._seconds
        file = f"{self._folder}/{int(ends * 1000):015d}-{self._token}"
        create_empty(self._spark, file)
        self._ends, self._file = ends, file
        if earlier:
            remove_own(self._spark, earlier)

    def _rivals(self) -> list[str]:
        now = time.time() * 1000
        return [name for name in names_in(self._spark, self._folder)
                if not name.endswith(self._token) and int(name.split("-")[0]) > now]

    def _renew(self) -> None:
        while not self._done.wait(self._seconds / 3):
            self._claim()

    def take(self) -> bool:
        """Try once to get the lease."""
        self._claim()
        if self._rivals():
            self._withdraw()
            return False
        self._renewer.start()
        return True

    def _withdraw(self) -> None:
        remove_own(self._spark, self._file)
        self._file = ""

    def release(self) -> None:
        self._done.set()
        self._renewer.join()
        self._withdraw()

    def check(self) -> None:
        """Raise if the lease ended, because renewing it failed or this machine stood still."""
        if time.time() >= self._ends:
            raise LeaseTaken(f"the lease in {self._folder} ended while its job was running")


@contextmanager
def table_lease(spark: SparkSession, table: str, wait_seconds: float = 0.0,
                seconds: float = LEASE_SECONDS) -> Iterator[Lease]:
    """Hold the lease of ``table``; call ``check()`` on it right before writing.

    Another job's lease is waited for up to ``wait_seconds``, then
    :class:`LeaseTaken` is raised.  A lease that is not renewed ends after
    ``seconds``, by the clocks of the machines, which should agree to a few seconds.
    """
    folder = f"{table_location(spark, table).rstrip('/')}/{FOLDER}"
    lease, deadline = Lease(spark, folder, seconds), time.time() + wait_seconds
    while not lease.take():
        pause = random.uniform(0.2, 2.0)
        if time.time() + pause > deadline:
            raise LeaseTaken(f"another job is writing to {table}")
        time.sleep(pause)
    try:
        yield lease
    finally:
        lease.release()
