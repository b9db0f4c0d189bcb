"""Simulate a crash by modifying a completed job's checkpoint."""

from pathlib import Path

from blockwait.streaming.job import Job


def delete_last_commit(job: Job) -> None:
    """Simulate a crash between writing a batch and committing it, so the batch is replayed on restart."""
    commits_dir = Path(job.folder.path) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
