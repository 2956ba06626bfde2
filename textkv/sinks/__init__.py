"""Sinks: plain text, one directory per key, one named file per key, per-row actions."""

from textkv.sinks.named_files import read_manifest, read_named_files, write_named_files

__all__ = [ "read_manifest", "read_named_files",
            "write_named_files"]
