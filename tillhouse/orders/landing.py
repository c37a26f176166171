"""Recursively read raw lines from the order files in a landing folder.

Spark treats files whose names start with ``_`` or ``.`` as temporary and skips them. Such files must
land under the name returned by ``encode_landing_name``; ``list_skipped_files`` finds those that did not.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substr,
    try_url_decode,
    url_decode,
    when,
)

from tillhouse.operators.ranking import with_row_number
from tillhouse.sources.files import SharedPath
from tillhouse.sources.tables import file_stream_options

HIDDEN_FILE_GLOB = "{_*,.*,*._COPYING_}"
ESCAPED_NAME_PATTERN = r"^~~((?:[\w.~-]|%[0-9A-F]{2})*)~~\d*$"


def encode_landing_name(name: str, part: int = 0) -> str:
    """Encode a file name so Spark will read it. The ``source_file`` column holds the decoded original name.

    A large file can be delivered in multiple parts, numbered from 0, which share the same ``source_file``.
    """
    is_safe_name = not part and re.fullmatch(
        r"[A-Za-z0-9][\w.-]*(?<!_)", name, re.ASCII
    )
    return name if is_safe_name else f"~~{quote(name, safe='')}~~{part or ''}"


def relative_source_path(
    spark: SparkSession, landing_dir: str, path_col: str, file_col: str
) -> Column:
    """Return a file's path relative to ``landing_dir``, with its original name. Paths outside it stay absolute."""
    root = SharedPath(spark, landing_dir).absolute().uri.rstrip("/") + "/"
    path = concat(regexp_extract(path_col, "(?s).*/", 0), file_col)
    return when(path.startswith(root), substr(path, lit(len(root) + 1))).otherwise(path)


def list_skipped_files(spark: SparkSession, landing_dir: str) -> list[str]:
    """List the folders and non-empty files in ``landing_dir`` that Spark skips because of their names."""
    return [
        path
        for path in SharedPath(spark, landing_dir).find(HIDDEN_FILE_GLOB)
        if not path.endswith(".crc")
    ]


def read_lines(spark: SparkSession, landing_dir: str, *extra_cols: Column) -> DataFrame:
    """Read every landed line as ``line_text``, with its ``source_file`` and full ``source_path``."""
    return spark.read.text(landing_dir, recursiveFileLookup=True).select(
        *_line_columns(), *extra_cols
    )


def stream_lines(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_lines``, but return a stream that processes each file once."""
    reader = spark.readStream.options(**file_stream_options(max_files_per_batch))
    return reader.text(landing_dir, recursiveFileLookup=True).select(*_line_columns())


def read_numbered_lines(
    spark: SparkSession, landing_dir: str, with_path: bool = False
) -> DataFrame:
    """Read landed lines with a 1-based ``line_no`` per file, producing the ``order_landing`` table.

    Large files are split into blocks, each read in order by one task. Files with the same name in different
    subfolders share one line number sequence, unless ``with_path`` sets ``source_file`` to the full path.
    """
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    file_col = "source_path" if with_path else "source_file"
    lines = read_lines(spark, landing_dir, sort_key.alias("place")).selectExpr(
        f"{file_col} AS source_file", "line_text", "place"
    )
    numbered = with_row_number(lines, ["place"], "line_no", by=["source_file"])
    return numbered.selectExpr("source_file", "int(line_no) AS line_no", "line_text")


def _line_columns() -> list[Column]:
    # Spark returns URI-encoded names, where a plus sign is literal and must not be decoded as a space.
    encoded_cols = "_metadata.file_name", "_metadata.file_path"
    name, path = (
        url_decode(replace(column, lit("+"), lit("%2B"))) for column in encoded_cols
    )
    unescaped = try_url_decode(regexp_extract(name, ESCAPED_NAME_PATTERN, 1))
    original_name = when(unescaped != "", unescaped).otherwise(name)
    return [
        original_name.alias("source_file"),
        path.alias("source_path"),
        col("value").alias("line_text"),
    ]
