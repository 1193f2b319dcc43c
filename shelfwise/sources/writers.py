"""Writers for exports and tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)

# Formats the report writer accepts, by name in any case.
REPORT_FORMATS = ("CSV", "PARQUET", "JSON")
WRITE_MODES = ("overwrite", "append", "errorifexists", "ignore")

# Shuffle partitions of a rebalanced write. Spark joins small ones into tasks as they are, but cuts those above its
# advisory size by where their rows came from, and every piece then writes to every folder the partition holds.
REBALANCE_PARTITIONS = 2000


def write_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    header: bool = True,
    tasks: int | None = None,
) -> None:
    """Write ``df`` to ``path``.

    ``overwrite`` replaces what the folder held; ``append`` adds files next to
    the existing ones. With ``partition_by`` rows are first spread on the
    partition columns so that each partition folder gets few files instead of
    one per task: by default with an adaptive rebalance, which sizes tasks by
    bytes and splits only a hot folder over several tasks; with ``tasks``, by a
    plain hash over that many tasks, for small inputs with many folders,
    where the cost is per folder rather than per byte. CSV is written with
    text kept exactly (no trimming) and, by default, a header line.
    """
    fmt = format.lower()
    if fmt.upper() not in REPORT_FORMATS:
        raise ValueError(f"unsupported format {format!r}; expected one of {REPORT_FORMATS}")
    if mode not in WRITE_MODES:
        raise ValueError(f"unsupported mode {mode!r}; expected one of {WRITE_MODES}")
    if not isinstance(path, str) or not path:
        raise ValueError("an output path is required")
    cols = list(partition_by)
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"partition columns not in the table: {unknown}")
    if cols:
        df = df.repartition(tasks, *cols) if tasks else df.hint("rebalance", REBALANCE_PARTITIONS, *cols)
    writer = df.write.mode(mode).format(fmt)
    if cols:
        writer = writer.partitionBy(*cols)
    if fmt == "csv":
        writer = (
            writer.option("header", header)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.save(path)


def write_report(
    df: DataFrame,
    format: str,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    tasks: int | None = None,
) -> None:
    """Report writer: CSV, PARQUET or JSON by name in any case, replacing ``path``.

    Arguments are checked before anything is written: an unknown format, a
    missing table or an empty path raise ``ValueError``. Write errors are
    logged and re-raised.
    """
    if not isinstance(format, str) or format.upper() not in REPORT_FORMATS:
        raise ValueError(f"unsupported format {format!r}; expected one of {REPORT_FORMATS}")
    if not isinstance(df, DataFrame):
        raise ValueError("a DataFrame is required")
    if not isinstance(path, str) or not path:
        raise ValueError("an output path is required")
    try:
        write_table(df, path, format.lower(), mode=mode, partition_by=partition_by, tasks=tasks)
    except Exception:
        logger.exception("failed to write %s report to %s", format.upper(), path)
        raise
    logger.info("wrote %s report to %s", format.upper(), path)
