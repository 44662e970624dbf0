"""Binary files that tasks write to and read from a folder all executors share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str):
    """Write a whole file or none.

    The content goes to a name of its own and takes the final name at the end,
    so a task that dies leaves no half-written file and a repeated task
    replaces its own earlier one.
    """
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    try:
        with system.open_output_stream(draft) as out:
            yield out
        system.move(draft, path)
    except BaseException:
        if system.get_file_info(draft).type != fs.FileType.NotFound:
            system.delete_file(draft)
        raise


def open_file(uri: str):
    """Open a file for random reads; a local one is memory-mapped."""
    import pyarrow as pa

    system, path = locate(uri)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
