"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory.
All but the last return only the columns of ``documents``. Empty input produces empty output, and
texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.columns import WORD_PATTERN
from rosterlake.llm.encoding import tokenizer_path
from rosterlake.llm.language import identify_language
from rosterlake.llm.lines import dedup_lines
from rosterlake.llm.mixing import mix_sources, tempered_weights
from rosterlake.llm.packing import split_into_pieces, pack_best_fit
from rosterlake.llm.queries import BYTE_END_ID, BYTE_TOKENIZER, MIX_EXPONENT, read_table
from rosterlake.llm.simhash import drop_near_duplicates
from rosterlake.llm.trigrams import fit_text_model
from rosterlake.llm.workspace import Workspace, materialize_result

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents without a confident prediction.

    The model is trained on the existing labels and corrects wrong or null ones. Texts that are
    null, empty or have no letters are dropped. Null ids, null sources and duplicates are allowed.
    """
    identified = identify_language(docs, fit_text_model(docs), host=F.col("source"))
    return (
        identified.filter("kept")
        .withColumn("lang", F.col("language"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines and drop documents left with no words as a result.

    ``n_chars`` is recomputed. Null and empty texts pass through, and duplicate rows get the same
    result. Rows with a null id have the lowest priority for keeping a line.
    """
    deduped = dedup_lines(docs)
    filtered = deduped.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return filtered.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster, choosing the lowest id.

    Null and empty texts form a single cluster. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch using temperature-scaled source weights.

    Upsampled copies keep their id. Null counts as one source; sources with no text are excluded.
    """
    return mix_sources(docs, tempered_weights(MIX_EXPONENT)).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning ``token_ids``, ``sequence_id``, ``offset`` per chunk.

    Every copy of a document is packed. A null or empty text yields only the end token.
    """
    return pack_best_fit(
        split_into_pieces(docs, tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID)
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_duplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
