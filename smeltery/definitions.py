"""Reference implementations of the jobs in plain DuckDB SQL.

Each job has a file of the same name in the adjacent ``sql`` directory. The queries favour clarity over
speed, and the tests compare each job against them. ``{{name}}`` inlines another file as a subquery.
"""

import re
from collections.abc import Sequence
from pathlib import Path

LIBRARY_DIR = Path(__file__).parent


class SqlDefinitions:
    """Registry of the SQL files under ``search_dirs``, keyed by file stem."""

    def __init__(self, search_dirs: Sequence[Path] = (LIBRARY_DIR,)):
        self._files = {
            file.stem: file
            for directory in search_dirs
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Render the query ``name`` as a self-contained statement over the input tables."""
        template = self._files[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{self.statement(match[1])})", template
        )
