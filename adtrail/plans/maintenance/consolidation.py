"""Compaction of the many small writes that a long-running stream leaves in a table."""

import logging
from dataclasses import dataclass

from adtrail.sources.tables import SMALL_WRITE_BYTES, Snapshot, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Merge:
    """Compaction of a snapshot of a table's small writes. Larger writes aren't read; concurrent appends are safe."""

    table: Table
    writes: Snapshot

    @classmethod
    def begin(cls, table: Table, below_bytes: int = SMALL_WRITE_BYTES) -> "Merge":
        return cls(table, table.small_writes(below_bytes))

    def finish(self) -> int:
        """Replace the small writes with one write of evenly sized files, and return the number of writes compacted."""
        if len(self.writes.folders) < 2:
            return 0
        num_files_before = len(self.table.read().inputFiles())
        self.table.replace(self.table.read(self.writes).hint("rebalance"), self.writes)
        logger.info(
            "%s had %d files and now has %d",
            self.table.path,
            num_files_before,
            len(self.table.read().inputFiles()),
        )
        return len(self.writes.folders)


def merge_small_writes(table: Table, below_bytes: int = SMALL_WRITE_BYTES) -> int:
    """Compact the writes smaller than ``below_bytes``, and return the number of writes compacted."""
    return Merge.begin(table, below_bytes).finish()
