"""Filesystem utilities that complement Spark's readers and accept the same paths."""

import os
import re

from pyarrow import fs

_URI = re.compile(r"([a-z][a-z0-9]+):(//[^/]*)?(/.*)", re.DOTALL)


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a filesystem and the path within it."""
    uri_match = _URI.fullmatch(path)
    scheme, authority, fs_path = (
        uri_match.groups("//") if uri_match else ("file", "", os.path.abspath(path))
    )
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}/"
    )
    return filesystem, root.rstrip("/") + fs_path


def strip_scheme_and_authority(path: str) -> str:
    """Return the absolute path without the URI scheme and authority."""
    uri_match = _URI.fullmatch(path)
    return os.path.abspath(uri_match[3] if uri_match else path)


def mounted_path(path: str) -> str:
    """Return the local filesystem path, for libraries that can only open local files."""
    filesystem, fs_path = open_filesystem(path)
    if not isinstance(filesystem, fs.LocalFileSystem):
        raise ValueError(
            f"{path} must be on a file system that is mounted on every executor"
        )
    return fs_path


def list_data_files(path: str) -> list[str]:
    """List the files under ``path`` recursively, skipping hidden ones such as markers and checksums.

    Returns just ``path`` if it is a file, or an empty list if it does not exist.
    """
    path = path.rstrip("/")
    filesystem, fs_path = open_filesystem(path)
    if filesystem.get_file_info(fs_path).is_file:
        return [path]
    file_infos = filesystem.get_file_info(
        fs.FileSelector(fs_path, recursive=True, allow_not_found=True)
    )
    relative_paths = [
        info.path.removeprefix(fs_path) for info in file_infos if info.is_file
    ]
    return sorted(
        path + name for name in relative_paths if not re.search("/[._]", name)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
