"""Queues of numbers that overflow into the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow.fs as pafs


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return pafs.FileSystem.from_uri(uri)


class RadixQueue:
    """A priority queue for keys 0 to 255 that only hands out keys in one direction.

    Values of one key come out in the order they went in. Beyond ``limit`` bytes,
    new values are written to a file each and deleted once read.
    """

    def __init__(self, folder: str, limit: int):
        self.folder, self.limit, self.held = folder, limit, 0
        self.queues: list[deque[np.ndarray | str]] = [deque() for _ in range(256)]

    def put(self, key: int, values: np.ndarray) -> None:
        if not len(values):
            return
        if self.held + values.nbytes > self.limit and len(values) > 4096:
            fs, path = open_folder(self.folder)
            fs.create_dir(path, recursive=True)
            name = f"{path}/{uuid.uuid4().hex}.queue"
            with fs.open_output_stream(name) as out:
                out.write(values.tobytes())
            self.queues[key].append(name)
        else:
            self.held += values.nbytes
            self.queues[key].append(values)

    def put_each(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Queue every value under its own key."""
        counts = np.bincount(keys, minlength=256)
        ends, values = np.cumsum(counts), values[np.argsort(keys, kind="stable")]
        for key in np.flatnonzero(counts).tolist():
            self.put(key, values[ends[key] - counts[key] : ends[key]])

    def take(self, key: int, backwards: bool = False) -> Iterator[np.ndarray]:
        """Hand out the key's values in stretches, those added meanwhile included."""
        queue = self.queues[key]
        end, next_ = (-1, queue.pop) if backwards else (0, queue.popleft)
        while queue:
            parts = []
            while queue and not isinstance(queue[end], str):
                parts.append(next_())
            if parts:
                values = np.concatenate(parts[::-1] if backwards else parts)
                self.held -= values.nbytes
            else:
                fs, _ = open_folder(self.folder)
                name = next_()
                with fs.open_input_stream(name) as file:
                    values = np.frombuffer(file.read(), np.int32)
                fs.delete_file(name)
            yield values[::-1] if backwards else values
