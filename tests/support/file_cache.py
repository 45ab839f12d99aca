"""A file-backed fake Redis client that can be shared across worker processes."""

from pathlib import Path


class FileCache:
    """Stores each entry in a file named after its key."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir(exist_ok=True)

    def mget(self, keys: list[str]) -> list[str | None]:
        return [
            path.read_text() if path.exists() else None
            for path in (self.folder / key for key in keys)
        ]

    def mset(self, entries: dict[str, str]) -> None:
        for key, value in entries.items():
            (self.folder / key).write_text(value)

    def close(self) -> None:
        pass
