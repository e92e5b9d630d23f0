"""Atomic writes backed by a commit log.

Each write goes to its own directory under ``data/`` and becomes visible only once an empty marker file in
``commits/`` references it, so an interrupted job has no effect. Nothing is overwritten or deleted, so
earlier versions remain available for auditing. Concurrent writers to the same location are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from wattsettle.storage.folders import Folder

# Extracts a row's write number from its file path as a sortable string. Empty for files outside the commit log.
WRITE_NUMBER_EXPR = (
    "regexp_extract(_metadata.file_path, '/([0-9]{10})-[0-9a-f]{32}/[^/]+$', 1)"
)

_OVERWRITE = "whole"
_APPEND = "added"


class _Commit(NamedTuple):
    number: str
    kind: str
    write_id: str
    folder: str


class CommitLog:
    """A log of the committed writes at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self._data = f"{location}/data"
        self._markers = Folder(spark, f"{location}/commits")

    def write_ids(self) -> list[str]:
        """Return the IDs of all committed writes, oldest first."""
        return [commit.write_id for commit in self._commits()]

    def folders(self, initial_paths: Sequence[str] = ()) -> list[str]:
        """Replay the log on top of ``initial_paths`` and return the active data directories, oldest first."""
        active_paths = list(initial_paths)
        for commit in self._commits():
            if commit.kind == _OVERWRITE:
                active_paths.clear()
            active_paths.append(f"{self._data}/{commit.folder}")
        return active_paths

    def folder_of(self, write_id: str) -> str | None:
        """Return the data directory for ``write_id``, or None if it has not been committed."""
        matching_paths = (
            f"{self._data}/{commit.folder}"
            for commit in self._commits()
            if commit.write_id == write_id
        )
        return next(matching_paths, None)

    def commit(
        self,
        write_fn: Callable[[str], None],
        replaces_all: bool,
        write_id: str | None = None,
        prefix: str = "",
    ) -> str:
        """Write to a new directory with ``write_fn``, commit it and return its path.

        Idempotent per ``write_id``: if it is already committed, skip the write and return the existing path.
        """
        if write_id is not None:
            if not re.fullmatch(r"[A-Za-z0-9_-]+", write_id):
                raise ValueError(
                    f"A write id holds only letters, digits, '_' and '-', not {write_id!r}."
                )
            if existing_path := self.folder_of(write_id):
                return existing_path
        write_number = f"{max((int(commit.number) for commit in self._commits()), default=0) + 1:010d}"
        dir_name = f"{prefix}{write_number}-{uuid.uuid4().hex}"
        write_fn(f"{self._data}/{dir_name}")
        marker = _Commit(
            write_number,
            _OVERWRITE if replaces_all else _APPEND,
            write_id or dir_name,
            dir_name,
        )
        self._markers.touch(".".join(marker))
        return f"{self._data}/{dir_name}"

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split("."))
            for name in self._markers.names()
            if name[0].isdigit()
        ]
