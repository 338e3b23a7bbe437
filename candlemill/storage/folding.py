"""Automatic compaction for frequently written tables, such as streaming sinks."""

from pyspark.sql import DataFrame

from candlemill.storage.table import Table
from candlemill.storage.versions import WriteMode, Version, compaction_size


class CompactingTable(Table):
    """A table with tiered compaction: every 16th version merges the previous 15, recursively.

    After n writes, a reader opens at most 15 versions per hexadecimal digit of n, and each row has
    been rewritten at most once per digit. A long-running job deletes its own superseded versions at
    the next compaction, which gives readers a grace period of 15 writes.
    """

    def draft(self, df: DataFrame, mode: WriteMode, label: str = "") -> Version:
        """Write an unpublished version, running compaction first if it is due."""
        if mode is not WriteMode.REPLACE:
            self._fold_if_due()
        return super().draft(df, mode, label)

    def _fold_if_due(self) -> None:
        live = self.versions.live()
        number = live[-1].number + 1 if live else 1
        to_compact = [v for v in live if v.number > number - compaction_size(number)]
        if to_compact:
            self.versions.remove_own(self.versions.superseded_versions())
            mode = (
                WriteMode.REPLACE
                if to_compact[0].effect is WriteMode.REPLACE
                else WriteMode.FOLD
            )
            df, layout = self._scan(to_compact)
            # Keep the last label so that a restarted job can tell the write was committed.
            compacted = self._write(
                df, self.versions.new(mode, to_compact[-1].label), layout
            )
            self.versions.note_replaced(
                compacted, self.versions.replaced_by(*to_compact)
            )
            self.publish(compacted)
