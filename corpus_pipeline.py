"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the previous stage's full output. ``sf_dir`` is the
directory of input tables used to train the two filter models. All stages but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from lotledger.llm.inputs import read_corpus_table, repartition_small_scan
from lotledger.llm.jaccard import drop_near_duplicates
from lotledger.llm.jobs import (
    MIN_QUALITY_SCORE,
    MIX_CONFIG,
    corpus_language_model,
    corpus_quality_model,
)
from lotledger.llm.language import identify_language
from lotledger.llm.mixing import mix_sources
from lotledger.llm.packing import compute_packing_layout
from lotledger.llm.quality import quality_score
from lotledger.workspace import new_scratch_path, scratch_space, store

# Accept a language only if it is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text.

    If there are no labelled training examples, all documents are kept.
    """
    model = corpus_quality_model(spark, sf_dir)
    return (
        repartition_small_scan(docs).filter(quality_score(model) >= MIN_QUALITY_SCORE)
        if model.examples
        else docs
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or doesn't confidently match a corpus language.

    A document's own ``lang`` value is ignored. If there are no labelled training examples, all documents are kept.
    """
    model = corpus_language_model(spark, sf_dir)
    return (
        repartition_small_scan(docs).filter(
            identify_language(model).score >= MIN_LANGUAGE_SCORE
        )
        if model.languages
        else docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest id in each near-duplicate cluster. Rows with a null id or text are kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target. A document sampled twice yields two rows with one id."""
    return mix_sources(docs, **MIX_CONFIG).rows.select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text counts as empty, and duplicates are all packed."""
    return compute_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<root>/<stage name>`` and read back, and its intermediate data is
    then deleted. ``root`` defaults to a new directory under the shared directory.
    """
    root = root or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = store(
                stage(spark, docs, sf_dir), f"{root}/{name}", compression="zstd"
            )
    return docs
