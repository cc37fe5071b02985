"""Binary files in the shared folder, written and read by tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file named by a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))
