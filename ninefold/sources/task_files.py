"""Write files with custom names, which Spark's writers do not support. Runs on executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

# Maps a task's record batches to one (relative path, content chunks) pair per output file.
FileGenerator = Callable[
    [Iterable[pa.RecordBatch]], Iterable[tuple[str, Iterable[bytes]]]
]


def one_file_per_row(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterable[bytes]]]:
    """Yield one file per row from its ``name`` and ``content`` columns. Implements `FileGenerator`."""
    for batch in batches:
        for name, content in zip(
            batch["name"].to_pylist(), batch["content"].to_pylist()
        ):
            yield name, [content]


def write_files(
    batches: Iterable[pa.RecordBatch], folder_uri: str, make_files: FileGenerator
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically and yield its name. Safe if a task fails or runs twice."""
    file_system, root = fs.FileSystem.from_uri(folder_uri)
    for name, chunks in make_files(batches):
        parent_dir = f"{root}/{name}".rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        file_system.create_dir(parent_dir)
        with file_system.open_output_stream(temp_path) as file:
            for chunk in chunks:
                file.write(chunk)
        file_system.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"name": [name]})
