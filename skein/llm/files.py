"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs


def new_file(folder: str, suffix: str) -> str:
    """A name in ``folder`` that no other task or attempt uses.

    A task that is tried again writes another file.  Readers take their file
    names from the rows that finished tasks returned, so a file left by a lost
    attempt is never read.
    """
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def create(path: str):
    """An output stream at a path or URI that PyArrow's file systems know."""
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def open_file(path: str):
    """A random-access input file at a path or URI that PyArrow's file systems know."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
