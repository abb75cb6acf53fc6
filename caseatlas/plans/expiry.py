"""Find and delete superseded data left by repeated loads."""

from collections.abc import Mapping

from caseatlas.locations import Location
from caseatlas.session import ScratchSpace
from caseatlas.sinks.day_table import DayTable
from caseatlas.sinks.quarantine import Quarantine
from caseatlas.sinks.versioned_table import VersionedTable
from caseatlas.streaming.status import StatusLog

Stores = Mapping[str, DayTable | Quarantine | StatusLog | VersionedTable]


def superseded(stores: Stores) -> list[tuple[str, Location]]:
    """List each store's replaced day partitions and old versions without modifying anything.

    These directories are safe to delete once all queries that started before their replacement
    have finished. Commit records for streaming batches are excluded.
    """
    return [
        (name, path) for name, store in stores.items() for path in store.superseded()
    ]


def expire(stores: Stores, scratch: ScratchSpace) -> int:
    """Delete the directories listed by ``superseded`` and return their count.

    The stores must be under the directory created by ``scratch``. For stores elsewhere, pass the
    list to the storage owner.
    """
    directories = superseded(stores)
    for _, path in directories:
        scratch.remove(path)
    return len(directories)
