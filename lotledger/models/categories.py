"""A decision tree classifier that predicts a property's building category from its numeric features.

Features are bucketized, and the tree is trained on the distinct bucket combinations, weighted by sale count. This bounds
the training set size regardless of the number of sales. The tree's inputs are binary threshold features, so Spark needs
no random sampling to find splits, and the fitted tree does not depend on partitioning.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.analytics.published import published_sales
from lotledger.functions.text import category_code
from lotledger.reports import Run
from lotledger.workspace import materialize, require_replaceable, store

# Inclusive lower bounds of each feature's buckets, starting with bucket 1.
BAND_STARTS = {
    "residential_units": (1, 2, 3, 4, 10, 20, 40),
    "commercial_units": (1, 2, 3, 5, 10),
    "total_units": (1, 2, 3, 4, 10),
    "land_square_feet": (1, 2_500, 5_000),
    "gross_square_feet": (1, 1_900, 2_600, 5_000, 12_000, 30_000),
    "year_built": (1, 1945, 1965, 1975),
    "tax_class_at_time_of_sale": (1, 2, 3, 4),
    "sale_price": (500_000, 1_000_000),
    "has_apartment": (1,),
}

_MAX_DEPTH = 10
_MIN_LEAF_FRACTION = 0.0002


def known_code() -> Column:
    """Return the two-digit prefix of a sale's category, or null if it has none."""
    return F.when(category_code().rlike("^[0-9]{2}"), category_code())


def bucketize_features(sales: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Select ``passthrough_cols`` and each feature's bucket index. Nulls map to bucket 0."""
    features_df = sales.withColumn(
        "has_apartment", (F.trim("apartment_number") != "").cast("int")
    )
    bucket_cols = [
        F.zeroifnull(
            sum((F.col(name) >= threshold).cast("int") for threshold in thresholds)
        ).alias(name)
        for name, thresholds in BAND_STARTS.items()
    ]
    return features_df.select(*passthrough_cols, *bucket_cols)


def fit_classifier(training_df: DataFrame, model_dir: str) -> None:
    """Fit the decision tree on bucketized sales labeled with ``known_code``, and save it to ``model_dir``."""
    weighted_df = materialize(
        training_df.groupBy(
            *BAND_STARTS, F.col("known_code").cast("double").alias("label")
        ).count()
    )
    if weighted_df.isEmpty():
        raise ValueError("there are no sales with a known category to learn from")
    tree = DecisionTreeClassifier(
        weightCol="count",
        maxDepth=_MAX_DEPTH,
        minWeightFractionPerNode=_MIN_LEAF_FRACTION,
    )
    threshold_features = _build_threshold_features()
    stages = [
        VectorAssembler(inputCols=list(threshold_features), outputCol="features"),
        tree,
    ]
    model = Pipeline(stages=stages).fit(
        weighted_df.select("*", *threshold_features.values())
    )
    require_replaceable(training_df.sparkSession, model_dir)
    model.write().overwrite().save(model_dir)


def predict_codes(sales: DataFrame, model_dir: str) -> DataFrame:
    """Score bucketized sales with the saved model, adding a ``predicted_code`` column."""
    scored = PipelineModel.load(model_dir).transform(
        sales.select("*", *_build_threshold_features().values())
    )
    code = F.lpad(F.col("prediction").cast("int").cast("string"), 2, "0")
    return scored.select(*sales.columns, code.alias("predicted_code"))


def classify_categories(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    last_training_year: int = 2020,
    published: str | None = None,
) -> DataFrame:
    """Train and save a category classifier, then predict categories for unlabeled sales.

    Sales after ``last_training_year`` are also scored as a holdout set, and their accuracy is reported by category.
    """
    run = Run(spark, "classify_categories", root)
    is_training = (F.col("sale_year") <= last_training_year) & known_code().isNotNull()
    passthrough_cols = [
        "row_id",
        known_code().alias("known_code"),
        is_training.alias("is_example"),
    ]
    sales = materialize(
        bucketize_features(
            published_sales(spark, data_dir, stored=published), *passthrough_cols
        )
    )
    scoring_df = sales.filter(~F.col("is_example"))
    if sales.isEmpty():
        return scoring_df.select(
            "row_id", "known_code", F.col("known_code").alias("predicted_code")
        )

    model_dir = run.path("models/categories")
    fit_classifier(sales.filter("is_example"), model_dir)
    predictions = predict_codes(scoring_df, model_dir).select(
        "row_id", "known_code", "predicted_code"
    )
    stored = store(predictions, run.path("prod/suggested_categories"))

    is_correct = (F.col("predicted_code") == F.col("known_code")).cast("int")
    by_category = stored.filter(F.isnotnull("known_code")).groupBy("known_code")
    run.report_rows(
        "accuracy_by_category",
        by_category.agg(
            F.count("*").alias("sales"), F.avg(is_correct).alias("accuracy")
        ),
    )
    return stored


def _build_threshold_features() -> dict[str, Column]:
    """Build a ``feature >= threshold`` indicator for each bucket boundary, with ML metadata marking it as binary."""
    binary_metadata = {"ml_attr": {"type": "binary"}}
    return {
        f"{name}_from_{threshold}": (F.col(name) > bucket)
        .cast("double")
        .alias(f"{name}_from_{threshold}", metadata=binary_metadata)
        for name, thresholds in BAND_STARTS.items()
        for bucket, threshold in enumerate(thresholds)
    }
