"""Posts from landed JSON-lines files.

A relay drops files with one post envelope per line into a landing folder.
Each line is parsed exactly as a bus message is; bad lines, empty lines and
comments give no post, and a trailing carriage return is white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from postpulse.operators.parse import parse_posts


def parse_landed_lines(lines: DataFrame, line_col: str = "line",
                       keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """The flat post table of landed lines, keeping each post's file and line."""
    return parse_posts(lines, value_col=line_col, keep=keep)
