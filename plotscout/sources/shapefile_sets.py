"""Open the component files of a shapefile set, matching extensions case-insensitively."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from itertools import product

from plotscout.sources.files import FileSystemCache
from plotscout.sources.shapefile_format import Shapefile, parse_cpg_encoding

BINARY_FILES = ("shp", "shx", "dbf")
TEXT_FILES = ("prj", "cpg")


@cache
def _get_case_variants(extension: str) -> tuple[str, ...]:
    """Return every case variant of an extension, with the common lower and upper case first."""
    variants = map("".join, product(*zip(extension, extension.upper())))
    return tuple(dict.fromkeys([extension, extension.upper(), *variants]))


@contextmanager
def set_contents(location: str, files: FileSystemCache) -> Iterator[dict]:
    """Yield a set's open binary file handles and text file contents, keyed by extension."""
    with ExitStack() as exit_stack:
        components = {}
        for extension in (*BINARY_FILES, *TEXT_FILES):
            candidates = (
                files.open(f"{location}.{variant}")
                for variant in _get_case_variants(extension)
            )
            if (file := next(filter(None, candidates), None)) is not None:
                exit_stack.enter_context(file)
                components[extension] = (
                    file.read().decode(errors="replace")
                    if extension in TEXT_FILES
                    else file
                )
        yield components


def describe_missing_files(components: dict) -> str:
    return ", ".join(
        extension for extension in BINARY_FILES if extension not in components
    )


def open_shapefile_set(components: dict) -> Shapefile:
    """Parse the set's headers, raising ValueError for a missing file or an unknown code page."""
    if missing := describe_missing_files(components):
        raise ValueError(f"no file {missing}")
    if not (encoding := parse_cpg_encoding(components.get("cpg"))):
        raise ValueError(f"unknown code page {components['cpg']}")
    return Shapefile(components["shp"], components["shx"], components["dbf"], encoding)
