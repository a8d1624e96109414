"""Queries that run the corpus operators with production settings on full tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm import markup
from rosterlake.llm.columns import sanitize_text, words
from rosterlake.llm.encoding import tokenizer_path
from rosterlake.llm.language import identify_language
from rosterlake.llm.lines import dedup_lines
from rosterlake.llm.mixing import mix_sources, tempered_weights
from rosterlake.llm.packing import split_into_pieces, pack_best_fit
from rosterlake.llm.quality import classify_quality
from rosterlake.llm.search import quantize, top_inner_products
from rosterlake.llm.simhash import simhash_groups
from rosterlake.llm.substrings import dedup_substrings
from rosterlake.llm.token_counts import count_tokens
from rosterlake.llm.token_files import read_token_files, write_token_files
from rosterlake.llm.trigrams import fit_text_model
from rosterlake.storage import new_temp_path

# Tokenizer files and their end-of-document token ids.
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1

# Weight each source by the square root of its size.
MIX_EXPONENT = 0.5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID)
    return pack_best_fit(_replace_ids_with_checksum(pieces))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality verdict and rejecting rule, if any."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return classify_quality(docs, labels)


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (``doc_id``) and web page (``page_id``).

    Document language labels train the text model but are not used as features at prediction time.
    Documents use their source as the host; pages get host and declared language from URL and HTML.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        markup.extract_visible_text(F.col("html")).alias("text"),
        markup.extract_host(F.col("url")).alias("host"),
        markup.extract_declared_language(F.col("html")).alias("declared"),
    )
    texts = docs.selectExpr("doc_id", "text", "source AS host")
    texts = texts.unionByName(pages, allowMissingColumns=True)
    predictions = identify_language(
        texts, fit_text_model(docs), F.col("host"), F.col("declared")
    )
    return predictions.select("doc_id", "page_id", "language", "confidence", "kept")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each paragraph of each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with large sources downsampled and small sources upsampled."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), tempered_weights(MIX_EXPONENT)
    )


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a remaining-text digest."""
    docs = dedup_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.array_join(words(sanitize_text()), " "), 256)
    return docs.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(docs, output_dir, tokenizer_path(WORD_TOKENIZER), WORD_END_ID)
    return _replace_ids_with_checksum(read_token_files(spark, output_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbors of every 20th embedding, after quantizing to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
