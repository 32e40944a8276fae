"""Human-readable progress reports for jobs.

Reports are written to the ``roamrank.report`` logger, or to stderr if the application has not
configured logging.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from roamrank import parallel

_DISPLAY_DIGITS = 7
_MAX_DISPLAY_ROWS = 1_000

_log = logging.getLogger(__name__)
_log.setLevel(logging.INFO)


def emit(text: str) -> None:
    """Log ``text``, falling back to stderr if no log handler is configured."""
    if _log.hasHandlers():
        _log.info(text)
    else:
        print(text, file=sys.stderr)


def log_metrics(title: str, **values: object) -> None:
    """Log metrics as ``name=value`` pairs on one line."""
    emit(
        f"{title}: "
        + ", ".join(f"{name}={_format_value(value)}" for name, value in values.items())
    )


def schema(title: str, df: DataFrame) -> None:
    """Log each column's name, type and nullability."""
    rows = [
        (field.name, field.dataType.simpleString(), field.nullable)
        for field in df.schema
    ]
    emit(_grid(title, ("column", "type", "nullable"), rows))


def log_table(title: str, df: DataFrame, max_rows: int = _MAX_DISPLAY_ROWS) -> None:
    """Log the first ``max_rows`` rows of ``df``."""
    emit(render(title, df, max_rows))


def log_tables(dfs_by_title: Mapping[str, DataFrame]) -> None:
    """Evaluate several DataFrames concurrently and log them in input order."""
    spark = next(iter(dfs_by_title.values())).sparkSession
    for text in parallel.map_concurrently(
        spark, lambda title: render(title, dfs_by_title[title]), dfs_by_title
    ):
        emit(text)


def render(title: str, df: DataFrame, max_rows: int = _MAX_DISPLAY_ROWS) -> str:
    """Format the first ``max_rows`` rows of ``df`` as a text table, with a note if truncated."""
    rows = df.take(max_rows + 1)
    text = _grid(title, df.columns, rows[:max_rows])
    return text if len(rows) <= max_rows else f"{text}\n  (first {max_rows} rows)"


def _grid(title: str, header: Sequence[str], rows: Sequence[Sequence[object]]) -> str:
    cells = [header, *[list(map(_format_value, row)) for row in rows]]
    widths = [min(max(map(len, column)), 60) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, row, widths)).rstrip() for row in cells]
    return "\n  ".join([f"{title}:", *lines])


def _format_value(value: object) -> str:
    if isinstance(value, float):
        return str(float(f"{value:.{_DISPLAY_DIGITS}g}"))
    return "null" if value is None else str(value)
