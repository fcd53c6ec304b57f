"""Helpers for writing job input to, and reading job output from, local directories."""

from pathlib import Path


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_part_files(folder: Path) -> list[str]:
    """Return the contents of the Spark part files, sorted by file name."""
    return [
        part_file.read_bytes().decode() for part_file in sorted(folder.glob("part-*"))
    ]
