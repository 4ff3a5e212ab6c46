"""Helpers for simulating the checkpoint state left by a crash."""

from pathlib import Path


def delete_last_commits(lake_dir: Path) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in lake_dir.glob("progress/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
