"""A log of a stored table's states, which alone decides which of its files count.

Data files are written first, each time into a new folder. Then one small file
names all folders that now make up the table. Nothing is ever moved or
replaced, so this holds on object stores, too, where moving a folder copies its
files one by one. A job that stops midway leaves folders that no state names,
and a state file cut short is skipped for the one before it.

One job at a time may change a table; any number may read it.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tripzones.sources import fs


class CommitLog:
    """Numbered states in the files ``<folder>/<number>.json``; the newest complete one holds."""

    def __init__(self, spark: SparkSession, folder: str, empty: dict):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.empty = empty
        self._known: tuple[int, dict] | None = None

    def latest(self) -> tuple[int, dict]:
        """The newest number and the state that holds (listed once, then tracked)."""
        if self._known is None:
            self._known = self._read_latest()
        return self._known

    def _read_latest(self) -> tuple[int, dict]:
        numbers = sorted((int(n[:-5]) for n in fs.child_names(self.spark, self.folder) if n.endswith(".json") and n[:-5].isdigit()), reverse=True)
        for number in numbers:
            try:
                return numbers[0], json.loads(fs.read_text(self.spark, self._file(number)))
            except json.JSONDecodeError:
                continue
        return max(numbers, default=0), dict(self.empty)

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"

    def commit(self, state: dict) -> None:
        """Make ``state`` the one that holds; fails if another job has changed the table since ``latest``."""
        number = self.latest()[0] + 1
        try:
            fs.create_text(self.spark, self._file(number), json.dumps(state, sort_keys=True))
        except Py4JJavaError as e:
            if fs.exists(self.spark, self._file(number)):
                raise FileExistsError(f"another job has written {self._file(number)}") from e
            raise
        self._known = (number, state)


def new_part(folder: str, label: str) -> str:
    """A folder name that no earlier attempt has used."""
    return f"{folder.rstrip('/')}/{label}{uuid.uuid4().hex[:12]}"
