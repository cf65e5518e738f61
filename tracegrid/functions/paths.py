"""Conversions between a file's site and logical path and its storage location in a directory tree.

The top-level directory identifies the site. Two rules keep every file readable and inside the tree:

* A path that does not start with its site's directory is stored under an extra ``site=<site>`` directory.
* Characters that Hadoop rejects (``:``), or that hide a file from Spark or allow path traversal (a leading ``_`` or
  ``.``), are percent-encoded.
"""

from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracegrid.functions.numbers import ColumnOrName, as_column

_SITE_PARTITION_PREFIX = "site="
_ESCAPES = {"%": "%25", ":": "%3A", "(?<![^/])_": "%5F", r"(?<![^/])\.": "%2E"}


def _escape(path: ColumnOrName) -> Column:
    escaped = as_column(path)
    for pattern, replacement in _ESCAPES.items():
        escaped = F.regexp_replace(escaped, pattern, replacement)
    return escaped


def _url_decode(text: Column) -> Column:
    # Escape plus signs first: url_decode uses form encoding, which decodes them as spaces.
    return F.url_decode(F.regexp_replace(text, r"\+", "%2B"))


def _unescape(location: Column) -> Column:
    return _url_decode(F.regexp_replace(location, "%(?!25|3A|5F|2E|2F)", "%25"))


def _escape_name(name: ColumnOrName) -> Column:
    return F.regexp_replace(_escape(name), "/", "%2F")


def path_to_location(site: ColumnOrName, path: ColumnOrName) -> Column:
    """Convert a site and logical path to a storage location. Ordinary paths are returned unchanged."""
    site_dir = F.concat(_escape_name(site), F.lit("/"))
    path = _escape(path)
    return F.when(path.startswith(site_dir), path).otherwise(
        F.concat(F.lit(_SITE_PARTITION_PREFIX), site_dir, path)
    )


def name_to_location(site: ColumnOrName, subdirs: Column, name: ColumnOrName) -> Column:
    """Build a storage location from a site, subdirectories and file name."""
    return F.concat_ws("/", _escape_name(site), subdirs, _escape_name(name))


def site_from_location(location: ColumnOrName) -> Column:
    """Extract the site from a storage location."""
    return _unescape(
        F.regexp_extract(location, rf"\A(?:{_SITE_PARTITION_PREFIX})?([^/]*)", 1)
    )


def site_from_folder(name: str) -> str:
    """Extract the site from a top-level directory name."""
    return unquote(name.removeprefix(_SITE_PARTITION_PREFIX))


def path_from_location(location: ColumnOrName) -> Column:
    """Extract the logical path from a storage location."""
    return _unescape(
        F.regexp_replace(location, rf"\A{_SITE_PARTITION_PREFIX}[^/]*/", "")
    )


def name_from_location(location: ColumnOrName) -> Column:
    """Extract the file name from a storage location."""
    return _unescape(F.substring_index(location, "/", -1))
