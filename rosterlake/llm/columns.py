"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_LONG = 2**63 - 1


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def seniority() -> Column:
    """Return ``doc_id`` as a sort key for document precedence, with null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG))


def text_version_hash() -> Column:
    """Hash the text to distinguish rows with the same ``doc_id`` but different content."""
    return F.xxhash64(F.col("text").cast("string"))


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Stop the optimizer from inlining an expensive expression into filters and projections."""
    return F.explode(F.array(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_doc_results(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left-join the ``found`` column of ``results`` to ``docs`` as ``output_col``.

    ``results`` must have at most one row per ``seniority`` and ``version``.
    """
    id_col = unique_column_name(docs, "seniority")
    version_col = unique_column_name(docs, "version")
    renamed = results.select("seniority", "version", "found").toDF(
        id_col, version_col, output_col
    )
    join_condition = [
        seniority() == F.col(id_col),
        text_version_hash() == F.col(version_col),
    ]
    return docs.join(renamed, join_condition, "left").drop(id_col, version_col)
