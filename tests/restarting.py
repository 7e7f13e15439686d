"""Test helper for simulating a streaming query crash."""

from __future__ import annotations

from pathlib import Path

from tillhouse.sources.tables import Table


def delete_last_commit(table: Table) -> None:
    """Delete the latest checkpoint commit so that the last micro-batch is replayed on restart.

    This simulates a crash after the batch was written but before it was committed.
    """
    commits_dir = Path(str(table.folder), "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
