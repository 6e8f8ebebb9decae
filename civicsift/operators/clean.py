"""Cleaning operators: header case, missing tokens, trimming, dates, ids, dedupe.

Each step is one projection (or one aggregation for deduplication), so a whole
cleaning chain compiles into a single scan-project stage plus at most one
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicsift.functions.datetime import parse_created_at
from civicsift.functions.text import strip_parenthesised, trim_ws
from civicsift.operators.ids import dense_index, keep_ids, number_in_file_order
from civicsift.sources.tables import SRC_FILE, SRC_ROW, nullify_tokens

# Columns by which a contact is known again in a later extract.
SAME_CONTACT = ["place_id", "first_name", "last_name", "emails"]


def lowercase_headers(df: DataFrame) -> DataFrame:
    """Lower-case every column name; fail if two names would collide."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        dupes = sorted({c for c in lowered if lowered.count(c) > 1})
        raise ValueError(f"column names collide after lower-casing: {dupes}")
    return df.toDF(*lowered)


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim leading/trailing Unicode white space from string columns.

    White-space-only text becomes ``''``; NULL stays NULL; idempotent.
    """
    cols = columns if columns is not None else string_columns(df, (SRC_FILE,))
    return df.withColumns({c: trim_ws(c) for c in cols}) if cols else df


def with_created_text(df: DataFrame, src: str = "created_at") -> DataFrame:
    """Add ``created_at_text``: the raw value without parenthesised spans, trimmed."""
    return df.withColumn("created_at_text", strip_parenthesised(src))


def parse_created(df: DataFrame, src: str = "created_at", dst: str = "created_at") -> DataFrame:
    """Replace (or add) ``dst`` with the lenient UTC parse of ``src``."""
    return df.withColumn(dst, parse_created_at(src))


def dedupe(df: DataFrame) -> DataFrame:
    """Drop whole-row duplicates; NULL equals NULL.

    One hash aggregation on all columns, partially applied before the shuffle.
    """
    return df.dropDuplicates()


def add_surrogate_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Number rows 1..N in input order, unless ``id_col`` is already present.

    ``df`` must carry the input-order columns of
    ``read_extract(..., with_order=True)``.
    """
    if id_col in df.columns:
        return df.drop(SRC_FILE, SRC_ROW)
    return number_in_file_order(df, id_col=id_col)


def _prepare_contacts(raw: DataFrame) -> DataFrame:
    df = lowercase_headers(raw)
    df = nullify_tokens(df, string_columns(df, (SRC_FILE,)))
    if "created_at" in df.columns:
        df = parse_created(df)
    return trim_strings(df)


def clean_contacts(raw: DataFrame, *, dedupe_first: bool = False) -> DataFrame:
    """The cleaned contacts table.

    Steps: lower-case headers, missing tokens to NULL, parse ``created_at``,
    trim strings, number rows in input order, drop whole-row duplicates.

    Because numbering comes before deduplication, repeated input rows get
    distinct ids and all survive; the deduplication of freshly numbered rows
    is therefore skipped (it could not remove anything).  When the extract
    brings its own ``id`` column, duplicates are removed as usual.

    ``dedupe_first=True`` removes duplicates before numbering: ids are then
    1..M in the input order of each distinct row's first occurrence.

    ``raw`` must come from ``read_extract(..., with_order=True)``.
    """
    has_id = "id" in [c.lower() for c in raw.columns]
    df = _prepare_contacts(raw)
    if has_id:
        rest = [c for c in df.columns if c not in ("id", SRC_FILE, SRC_ROW)]
        return dedupe(df.select(F.col("id").cast("bigint").alias("id"), *rest))
    if not dedupe_first:
        return add_surrogate_ids(df)
    positioned = number_in_file_order(df, id_col="_pos")
    cols = [c for c in positioned.columns if c != "_pos"]
    firsts = positioned.groupBy(*cols).agg(F.min("_pos").alias("_pos"))
    return dense_index(firsts, ["_pos"]).drop("_pos")


def clean_next_contacts(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """The cleaned contacts of the next extract, under the ids that ``stored`` contacts already have.

    A contact is known by its :data:`SAME_CONTACT` columns after cleaning; see
    :func:`civicsift.operators.ids.keep_ids`.  ``raw`` must come from
    ``read_extract(..., with_order=True)`` and has no ids of its own.
    """
    positioned = number_in_file_order(_prepare_contacts(raw), id_col="_position")
    return keep_ids(positioned, stored, SAME_CONTACT, "_position")


def clean_table(raw: DataFrame) -> DataFrame:
    """Generic cleaning: lower-case headers, tokens to NULL, trim strings, dedupe."""
    df = lowercase_headers(raw)
    df = nullify_tokens(df, string_columns(df))
    df = trim_strings(df)
    return dedupe(df)


def clean_entities(raw: DataFrame) -> DataFrame:
    """Cleaned entities: rows equal after trimming collapse; place_id may repeat."""
    return clean_table(raw)


def clean_techstacks(raw: DataFrame) -> DataFrame:
    """Cleaned technologies: one row per distinct (place_id, name, type)."""
    return clean_table(raw)


def clean_mapping(raw: DataFrame) -> DataFrame:
    """Cleaned CRM mapping: ids trimmed (case kept), duplicates removed."""
    return clean_table(raw)
