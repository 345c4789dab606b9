"""Jobs that run each operator over its full input table with the corpus build settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.chat_digests import digest_chats
from lotledger.llm.chat_trees import format_chats
from lotledger.llm.embedding_links import link_embeddings
from lotledger.llm.inputs import read_corpus_table, repartition_small_scan, word_count
from lotledger.llm.jaccard import jaccard_join
from lotledger.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from lotledger.llm.licenses import scan_licenses
from lotledger.llm.mixing import mix_sources
from lotledger.llm.packing import compute_packing_layout
from lotledger.llm.quality import QualityModel, quality_score, train_quality_model
from lotledger.llm.site_templates import extract_main_text
from lotledger.llm.top_products import quantize_vector, top_inner_products
from lotledger.workspace import materialize

MIN_QUALITY_SCORE = 0.7

# Source weights cycle through 5, 2 and 1. The target size of the mix is 1.5 times the corpus size.
MIX_CONFIG = {"weights": (5, 2, 1), "total_share": 1.5, "max_repeats": 2}


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared license and the locations of the matches."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select(
        "doc_id", "license", "license_score", "license_matches"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the exact top ``k`` matches for vector ids divisible by ``query_stride``, as ground truth for an index.

    Components are rounded down to multiples of 1/64, so scores are integers and the ranking is machine-independent.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize_vector("embedding", 64)
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k
    )


def corpus_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on ``documents``, holding out 20% of them."""
    return train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~_is_language_holdout())
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` marks rows excluded from training, for model evaluation."""
    language = identify_language(corpus_language_model(spark, data_dir))
    docs = repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumn("language", language)
    held_out = _is_language_holdout().alias("held_out")
    return docs.select(
        "doc_id", held_out, F.col("language.lang").alias("lang_pred"), "language.score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked, directly or transitively, by a five-word shingle Jaccard similarity of at least 0.75."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def chat_prefix_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``conversations`` into token prefix trees for training."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def audit_chat_formatting(turns: DataFrame) -> DataFrame:
    """Format and materialize conversations, then compute digests of the trees read back from storage."""
    return digest_chats(materialize(format_chats(turns)))


def mixed_document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources and report each document's word count (``size``) and words sampled into the mix (``taken``).

    ``source_size`` and ``target`` describe the document's ``source``. Only sizes are mixed, so no text is shuffled.
    """
    docs = repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = mix_sources(
        doc_sizes, **MIX_CONFIG, size=F.col("size"), identity=["doc_id", "size"]
    )

    combined = doc_sizes.withColumn("drawn", F.lit(False)).union(
        mix.rows.select("document.*", F.lit(True))
    )
    counts = combined.groupBy(*doc_sizes.columns).agg(
        F.expr("count_if(NOT drawn) AS rows"), F.expr("count_if(drawn) AS draws")
    )
    per_row = counts.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    sources = F.broadcast(mix.sources.withColumnRenamed("source", "name"))
    return per_row.join(sources, F.expr("source <=> name")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * draws div rows AS taken",
        "source",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 1,024-token sequences as possible."""
    return compute_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality classifier on ``documents`` and ``labels``, holding out 25% of the documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. ``held_out`` marks rows excluded from training, for model evaluation."""
    score = quality_score(corpus_quality_model(spark, data_dir))
    docs = repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))
    scored = docs.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9, and keep one per cluster."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def _is_language_holdout() -> Column:
    return _assign_fold(5).eqNullSafe(0)


def _is_quality_holdout() -> Column:
    return _assign_fold(4).eqNullSafe(2)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
