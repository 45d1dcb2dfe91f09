"""Opt-in expiry of superseded versions, for streams and other runs that publish a table repeatedly.

A run deletes only the folders it created. Versions left by earlier runs are listed by
:func:`helixrisk.plans.housekeeping.list_superseded`, for cleanup with the storage system's own tools.
"""

import posixpath
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from helixrisk.errors import InvalidInputError

# Keep the current version, plus the previous one for readers that started before the latest commit.
KEEP_VERSIONS = 2


def canonical_folder_path(table: str, relative_path: str) -> str:
    """Resolve ``relative_path`` against a table's qualified path, so a folder has the same path from any table."""
    return posixpath.normpath(f"{table}/{relative_path}")


def validate_keep_versions(keep_versions: int) -> int:
    """Return ``keep_versions``, or raise if it would not retain the current version."""
    if keep_versions < 1:
        raise InvalidInputError("At least one version of each table must be kept.")
    return keep_versions


class VersionRetention:
    """Expires a run's versions once they are neither among a table's last ``keep_versions`` nor a dependency of one."""

    def __init__(self, keep_versions: int):
        max_versions = validate_keep_versions(keep_versions)
        self._recent: dict[str, deque[set[str]]] = defaultdict(
            lambda: deque(maxlen=max_versions)
        )
        self._removers: dict[str, Callable[[], None]] = {}
        self._lock = Lock()

    def published(
        self,
        table: str,
        version: str,
        dependencies: Iterable[str],
        delete_fn: Callable[[], None] | None,
    ) -> None:
        """Record ``version`` as the current version of ``table`` and delete any versions that expire as a result."""
        with self._lock:
            self._recent[table].append(
                {
                    canonical_folder_path(table, path)
                    for path in (version, *dependencies)
                }
            )
            if delete_fn:
                self._removers[canonical_folder_path(table, version)] = delete_fn
            retained = set().union(
                *(folders for versions in self._recent.values() for folders in versions)
            )
            for folder in sorted(self._removers.keys() - retained):
                self._removers.pop(folder)()


current_expiry: ContextVar[VersionRetention | None] = ContextVar(
    "current_expiry", default=None
)


@contextmanager
def expiring(keep_versions: int = KEEP_VERSIONS) -> Iterator[None]:
    """Enable expiry for versions published inside the block, or later by a stream started in it."""
    token = current_expiry.set(VersionRetention(keep_versions))
    try:
        yield
    finally:
        current_expiry.reset(token)
