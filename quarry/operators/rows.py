"""Projections, filters, casts and row-level clean-up."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions._cols import as_col




def select_columns(df: DataFrame, cols) -> DataFrame:
    """Pick and reorder columns by name, by 0-based position or by expression."""
    picked = [F.col(df.columns[c]) if isinstance(c, int) else as_col(c) for c in cols]
    return df.select(*picked)




def rename_columns(df: DataFrame, mapping: Mapping[str | int, str]) -> DataFrame:
    """Rename by name or by 0-based position."""
    named = {df.columns[k] if isinstance(k, int) else k: v for k, v in mapping.items()}
    return df.withColumnsRenamed(named)




def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Convert columns. Text is trimmed first; malformed values become NULL
    unless ``strict``, in which case they fail the job."""
    dtypes = dict(df.dtypes)
    exprs = {}
    for name, type_ in types.items():
        c = F.col(name)
        if dtypes[name] == "string" and type_ != "string":
            c = F.trim(c)
        exprs[name] = c.cast(type_) if strict else c.try_cast(type_)
    return df.withColumns(exprs)




def filter_like(df: DataFrame, col: str, pattern: str, negate: bool = False) -> DataFrame:
    """Case-sensitive SQL ``LIKE``. Negated, NULL rows are dropped as well."""
    cond = F.col(col).like(pattern)
    return df.filter(~cond if negate else cond)


def drop_nulls(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Rows with no NULL in ``subset`` (every column by default)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Seeded Bernoulli sample of rows read from Parquet files: each row kept
    independently with probability ``fraction``. A hash of the seed, the
    file's path and the row's place in it decides, so the same seed and files
    give the same rows however the files are split into tasks."""
    draw = F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index")
    return df.filter(F.pmod(draw, F.lit(1 << 32)) < F.lit(int(fraction * (1 << 32))))
