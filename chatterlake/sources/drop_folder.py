"""Read folders of JSON Lines files as ``(file_path, line_text)`` rows, with paths relative to the folder."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.sources import files

ANY_FOLDER = "**/"
BYTE_ORDER_MARK = "\ufeff"

_HIDDEN_FOLDER_PATTERN = re.compile(r"(?:\A|/)(?:_[^/=]*|\.[^/]*|[^/]*\._COPYING_)/\Z")

# Disable Hadoop's globbing and local checksum files: both treat a colon in a file name as a URI scheme separator.
_LITERAL_PATH_OPTIONS = {
    "__globPaths__": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class FileSet:
    """Glob patterns that select one feed's files. They are case-sensitive, and ``*`` matches within one path segment.

    ``folders`` are relative to the drop folder and end in a slash: '' is the root, and ``ANY_FOLDER`` matches at
    any depth. ``excluded`` lists file names to skip.
    """

    name: str
    folders: Sequence[str] = (ANY_FOLDER,)
    excluded: Sequence[str] = ()

    def holds(self, path_col: str = "file_path") -> Column:
        """Return a predicate that is true when the relative path in ``path_col`` matches this file set."""
        return F.col(path_col).rlike(rf"\A{self._pattern()}\z")

    def find(self, spark: SparkSession, folder: str) -> Iterator[str]:
        """Return the relative paths of the matching files in a drop folder."""
        matches = re.compile(self._pattern()).fullmatch
        return filter(
            matches,
            (
                subfolder + name
                for subfolder, names in files.walk(spark, folder)
                for name in names
            ),
        )

    def _pattern(self) -> str:
        folders = "|".join(
            "(?s:.*/)?" if folder == ANY_FOLDER else _glob_to_regex(folder)
            for folder in self.folders
        )
        exclusions = "".join(
            rf"(?!{re.escape(name)}(?![^/]))" for name in self.excluded
        )
        return f"(?:{folders}){exclusions}{_glob_to_regex(self.name)}"


CHAT_FILES = FileSet("chat_*.jsonl")
VIEWER_FILES = FileSet(
    "viewers_*.jsonl", ("", "data/", "_inbox/partner-*/data/"), ("viewers_demo.jsonl",)
)


def _glob_to_regex(pattern: str) -> str:
    return "[^/]*".join(map(re.escape, pattern.split("*")))


def read_lines(spark: SparkSession, folder: str, file_set: FileSet) -> DataFrame:
    """Read the files in ``file_set`` as one row per line, including the ``file_size``.

    Large files are split; ``offset`` is the start of the input split containing the line. A leading byte order mark
    is stripped from each file's first line.
    """
    # Spark skips hidden folders such as '_inbox' unless their paths are passed explicitly.
    hidden = [
        subfolder
        for subfolder, _ in files.walk(spark, folder)
        if _HIDDEN_FOLDER_PATTERN.search(subfolder)
    ]
    return read_paths(
        spark, folder, ["", *hidden], pathGlobFilter=file_set.name
    ).filter(file_set.holds())


def read_paths(
    spark: SparkSession, folder: str, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read lines from files or folders relative to ``folder``, with the same schema as :func:`read_lines`."""
    root = files.qualify_path(spark, folder)
    reader = spark.read.options(
        **_LITERAL_PATH_OPTIONS, **options, recursiveFileLookup=True, lineSep="\n"
    )
    root_depth = len([segment for segment in root.split("/") if segment])
    relative_path_sql = (
        rf"regexp_replace(_metadata.file_path, r'\A([^/]++/++){{{root_depth}}}', '')"
    )
    return reader.text([f"{root}/{path}" for path in paths]).selectExpr(
        f"url_decode(replace({relative_path_sql}, '+', '%2B')) AS file_path",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS offset",
        "value AS line_text",
    )


def strip_byte_order_mark(archive_df: DataFrame) -> DataFrame:
    """Strip the leading byte order mark from each archived file's first line, as reading the file would."""
    strip_sql = f"IF(line_no = 1 AND startswith(line_text, '{BYTE_ORDER_MARK}'), substring(line_text, 2), line_text)"
    return archive_df.withColumn("line_text", F.expr(strip_sql))
