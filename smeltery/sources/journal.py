"""Commit log for atomic updates to small metadata, such as a table's current file list."""

import json
from bisect import bisect_left

from smeltery.runtime.paths import SharedPath


class CommitLog:
    """A folder of immutable, versioned JSON files. The highest version is the current state."""

    def __init__(self, folder: SharedPath):
        self._folder = folder

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version and its entry, or ``(0, None)`` if the log is empty."""
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_missing
            )
            - 1
        )
        return version, (
            json.loads(self._entry(version).read_text()) if version else None
        )

    def add(self, base_version: int, entry: dict) -> None:
        """Commit ``entry`` as the next version. Raises ``FileExistsError`` if ``base_version`` is stale."""
        self._entry(base_version + 1).create_text(json.dumps(entry))

    def _is_missing(self, version: int) -> bool:
        return not self._entry(version).exists()

    def _entry(self, version: int) -> SharedPath:
        return self._folder / f"{version:010d}.json"
