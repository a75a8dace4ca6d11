"""Which files a table's rows come from, to tell changed inputs from unchanged ones."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored_files(rows: DataFrame) -> set[str] | None:
    """Path, size and time of every file behind ``rows``, each as one text; ``None`` if
    they don't come straight from files. No visit column is read for it."""
    columns = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    try:
        files = rows.select(*columns).distinct()
    except AnalysisException as err:
        if not (err.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        return None
    return {r[0] for r in files.select(F.to_json(F.struct(*files.columns))).collect()}


def rows_of_files(rows: DataFrame, files: Iterable[str]) -> DataFrame:
    """The rows of the given files; Spark leaves the others unopened."""
    return rows.where(F.col("_metadata.file_path").isin([json.loads(f)["file_path"] for f in files]))
