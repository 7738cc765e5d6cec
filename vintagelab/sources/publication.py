"""Versions of a table that are published at once, kept for a while and then removed.

A version is written to a folder of its own. It goes live when a manifest that
names it is renamed into place, which is one atomic step: readers take the newest
manifest and see the old version or the new one, never a mixture, and a run that
fails before that changes nothing. The manifest also names the older versions that
are kept, so that reads begun on them can finish.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from vintagelab.sources import store


@dataclass(frozen=True)
class Version:
    label: str
    path: str


def versions(spark: SparkSession, root: str) -> list[Version]:
    """The versions that readers may use, the live one first."""
    folder = f"{root.rstrip('/')}/manifests"
    fs, path = store._fs(spark, folder)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    names = [n for n in names if n.endswith(".json") and not n.startswith(".")]
    if not names:
        return []
    text = spark.read.text(f"{folder}/{names[-1]}", wholetext=True).first()[0]
    return [Version(**v) for v in json.loads(text)]


class Publisher:
    """Publishes versions under ``root`` and keeps the newest ``keep`` of them.

    Only folders that this object wrote are ever removed. Expired versions of
    earlier runs leave the manifest, and ``left_behind`` names their folders.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        if keep < 1:
            raise ValueError("at least the live version must be kept")
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep
        self.written: set[str] = set()
        self.left_behind: list[str] = []

    def publish(self, write: Callable[[str], None], label: str) -> Version:
        """Let ``write`` fill a new folder, make it the live version, and let the oldest ones expire."""
        new = store.new_version()
        version = Version(label, f"{self.root}/data/{new}")
        self.written.add(version.path)
        write(version.path)
        known = [version, *versions(self.spark, self.root)]
        store.write_text_at_once(self.spark, f"{self.root}/manifests", f"{new}.json", json.dumps([asdict(v) for v in known[: self.keep]]))
        for old in known[self.keep :]:
            self._expire(old)
        return version

    def _expire(self, old: Version) -> None:
        if old.path in self.written:
            fs, path = store._fs(self.spark, old.path)
            fs.delete(path, True)
            self.written.discard(old.path)
        else:
            self.left_behind.append(old.path)
