"""A commit log for persisting small amounts of job state between steps or runs."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from tellerflow.sources.folders import Folder

ENTRIES_PER_PAGE = 64


@dataclass(frozen=True)
class CommitLog:
    """Numbered, immutable JSON entries written atomically to ``folder``.

    Entries are grouped into pages, so finding the latest takes only two small directory listings.
    """

    folder: Folder

    def get(self, entry_id: int) -> Any | None:
        entry = self._entry(entry_id)
        return (
            json.loads(entry.read_bytes()) if entry_id >= 0 and entry.exists() else None
        )

    def put(self, entry_id: int, content: Any) -> None:
        self._entry(entry_id).write_bytes(json.dumps(content).encode())

    def newest(self) -> int:
        """Return the highest entry ID, or -1 if the log is empty."""
        for page in reversed(self.folder.children("page-")):
            if entries := page.children("entry-"):
                return int(entries[-1].name.removeprefix("entry-"))
        return -1

    def _entry(self, entry_id: int) -> Folder:
        return (
            self.folder
            / f"page-{entry_id // ENTRIES_PER_PAGE:010d}"
            / f"entry-{entry_id:012d}"
        )
