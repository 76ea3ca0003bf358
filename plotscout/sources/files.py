"""File access from inside tasks, on any file system that Arrow supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem


class FileSystemCache:
    """Opens paths as `runtime.qualified` spells them, keeping one connection per file system."""

    def __init__(self) -> None:
        self._local = LocalFileSystem()
        self._roots: dict[tuple[str, str], tuple[FileSystem, str]] = {}

    def resolve(self, path: str) -> tuple[FileSystem, str]:
        """The file system of a path, and the path on it."""
        scheme, host, rest = re.fullmatch(
            r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.DOTALL
        ).groups()
        if scheme in (None, "file"):
            return self._local, rest
        if (scheme, host) not in self._roots:
            uri = f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
            self._roots[scheme, host] = FileSystem.from_uri(uri)
        files, root = self._roots[scheme, host]
        return files, root.rstrip("/") + rest

    def open(self, path: str) -> pa.NativeFile | None:
        """The file for random access, or None if there is no such file."""
        files, name = self.resolve(path)
        try:
            return files.open_input_file(name)
        except FileNotFoundError:
            return None

    def is_folder(self, path: str) -> bool:
        files, name = self.resolve(path)
        return files.get_file_info(name).type == FileType.Directory

    def entries(self, folder: str) -> list[tuple[str, bool]]:
        """The name of each entry of a folder, and whether it is a folder too."""
        files, name = self.resolve(folder)
        entries = files.get_file_info(FileSelector(name))
        return [
            (entry.base_name, entry.type == FileType.Directory) for entry in entries
        ]

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Writes a whole file, so that a lost or repeated task never leaves half of one."""
        files, name = self.resolve(path)
        files.create_dir(posixpath.dirname(name))
        draft = f"{posixpath.dirname(name)}/.{uuid.uuid4().hex}"
        with files.open_output_stream(
            draft, compression=None, buffer_size=1 << 16
        ) as stream:
            stream.writelines(chunks)
        files.move(draft, name)
