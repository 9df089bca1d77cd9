"""Column-level operators: typing, renaming, name cleaning and batch labels.

Every operator here is a single projection, so Catalyst folds it into the scan
stage and column pruning still reaches the Parquet reader.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.partitions import decode_path_value

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def lenient_cast(c: Column, source: T.DataType, target: T.DataType | str) -> Column:
    """Cast that gives NULL instead of failing, keeping the row.

    Text to an integer type ignores surrounding spaces and truncates a fraction
    toward zero (' 12' gives 12, '1.5' gives 1), as non-ANSI casts do; the text
    is read as a decimal first because an ANSI cast refuses the fraction. Text to
    a timestamp must be written ``yyyy-MM-dd HH:mm:ss``; a plain cast would also
    take a lone time or year and fill in the rest.
    """
    target_type = T._parse_datatype_string(target) if isinstance(target, str) else target
    if isinstance(source, T.StringType) and isinstance(target_type, _INTEGRAL):
        return F.trim(c).try_cast("decimal(38,18)").try_cast(target_type)
    if isinstance(source, T.StringType) and isinstance(target_type, (T.DecimalType, T.FloatType, T.DoubleType)):
        return F.trim(c).try_cast(target_type)
    if isinstance(source, T.StringType) and isinstance(target_type, T.TimestampType):
        return F.try_to_timestamp(F.trim(c), F.lit("yyyy-MM-dd HH:mm:ss"))
    return c.try_cast(target_type)


def rename_cast(df: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Cast, then rename, listed columns in place; other columns stay in order.

    Rules apply in sequence, so a rule may name a column by the new name an
    earlier rule gave it. No rules means no change. Failed casts give NULL.
    """
    for column, new_name, type_name in rules:
        if column not in df.columns:
            raise ValueError(f"rename_cast: no column {column!r}")
        source = df.schema[column].dataType
        projection = [
            lenient_cast(F.col(c), source, type_name).alias(new_name) if c == column else F.col(c)
            for c in df.columns
        ]
        df = df.select(*projection)
    return df


def conform(df: DataFrame, contract: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Keep only the contract's columns, cast and aliased, in contract order.

    ``contract`` holds (source column, output name, type); one source column may
    feed several outputs. Values that do not fit the type become NULL.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[lenient_cast(F.col(src), schema[src], type_name).alias(out) for src, out, type_name in contract]
    )


_SEPARATORS = re.compile(r"[ \t\n,;{}()=]+")


def sanitized_names(names: Sequence[str]) -> list[str]:
    """Names with separators turned into '_', blanks filled and duplicates numbered.

    Runs of space, tab, newline or , ; { } ( ) = become one '_'; runs of '_'
    collapse; outer '_' are stripped; an empty name becomes column_<position>;
    a name equal, ignoring case, to an earlier one gets _1, _2, ... Case is kept.
    """
    out: list[str] = []
    seen: set[str] = set()
    for position, name in enumerate(names):
        clean = re.sub(r"_+", "_", _SEPARATORS.sub("_", name)).strip("_")
        if not clean:
            clean = f"column_{position}"
        candidate, n = clean, 0
        while candidate.lower() in seen:
            n += 1
            candidate = f"{clean}_{n}"
        seen.add(candidate.lower())
        out.append(candidate)
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its sanitized name; rows are unchanged."""
    return df.toDF(*sanitized_names(df.columns))


# Accented lower-case letters folded to their base letter when normalising headers.
_FOLD_FROM = "çãáàâéêèíîìóõôòúùû"
_FOLD_TO = "caaaaeeeiiioooouuu"


def normalized_name(name: str) -> str:
    """Lower case, spaces to '_', '.', '/', '(' and ')' removed, accents folded."""
    lowered = name.lower().replace(" ", "_")
    lowered = re.sub(r"[./()]", "", lowered)
    return lowered.translate(str.maketrans(_FOLD_FROM, _FOLD_TO))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header name."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def stamp_batch(df: DataFrame, label: str, batch: str) -> DataFrame:
    """Set the label column to the run id on every row, replacing any value."""
    if label in df.columns:
        return df.withColumn(label, F.lit(batch))
    return df.select("*", F.lit(batch).alias(label))


def batch_from_path(df: DataFrame, label: str) -> DataFrame:
    """Take the label from the ``label=value`` folder of each row's file.

    Only used when the files lack the column; a column already stored is kept.
    Rows from files outside any such folder get ''. ``df`` must come straight
    from a file scan so that ``_metadata`` is available.
    """
    if label in df.columns:
        return df
    raw = F.regexp_extract(F.col("_metadata.file_path"), f"/{re.escape(label)}=([^/]*)/", 1)
    return df.select("*", decode_path_value(raw, twice=True).alias(label))
