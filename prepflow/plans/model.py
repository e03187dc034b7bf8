"""Difficulty predicted from recipe text where durations are missing or invalid.

Records whose durations convert give labelled examples (easy, medium,
hard); ingredients and description are tokenised and hashed into term
frequencies, weighted by IDF, and a multinomial logistic regression is
trained on them with Spark ML.  Records whose total is NULL get a predicted
difficulty.  Training and scoring are distributed Spark ML stages; nothing is
collected to the driver beyond the model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.plans.tables import archive_recipes
from prepflow.session import work_path

LABELS = ("easy", "medium", "hard")


def text_column() -> F.Column:
    return F.lower(F.concat_ws(" ", F.coalesce("ingredients", F.lit("")), F.coalesce("description", F.lit(""))))


def difficulty_text_pipeline(num_features: int = 1 << 18, max_iter: int = 30) -> Pipeline:
    """Tokenise, hash, weight and classify ``text`` into ``difficulty``."""
    indexer = StringIndexer(inputCol="difficulty", outputCol="label", stringOrderType="alphabetAsc")
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01)
    return Pipeline(stages=[indexer, tokens, tf, idf, lr])


def train_difficulty_model(labelled: DataFrame) -> PipelineModel:
    """Fit the pipeline on rows with ``text`` and a known ``difficulty``."""
    return difficulty_text_pipeline().fit(labelled)


def predict_difficulty(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_difficulty`` (a label string) to rows with ``text``; their own difficulty is not looked at."""
    indexer, *stages = model.stages
    scored = PipelineModel(stages).transform(rows)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_difficulty", labels=indexer.labels)
    return to_label.transform(scored)


def _archive_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and difficulty of every archived record, parsed once and stored, since each fitted stage reads them again."""
    records = archive_recipes(
        spark, data_dir, keep=("source_id", "fetch_id", "line_no"), fields=("url", "ingredients", "description", "prepTime", "cookTime")
    )
    path = work_path(spark, "recipe-texts")
    records.select("source_id", "fetch_id", "line_no", "url", "difficulty", text_column().alias("text")).write.parquet(path)
    return spark.read.parquet(path)


def difficulty_from_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on records with valid durations; predict for those whose durations are missing or invalid."""
    records = _archive_texts(spark, data_dir)
    known = F.col("difficulty").isin(*LABELS)
    scored = predict_difficulty(train_difficulty_model(records.where(known)), records.where(~known))
    return scored.select("source_id", "fetch_id", "line_no", "url", "predicted_difficulty")


def held_out_accuracy(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    """Accuracy on the labelled records of a fifth of the urls, and that of always guessing the commonest label.

    All records of a recipe fall on one side of the split, so that the model is not tested on texts it has seen.
    """
    labelled = _archive_texts(spark, data_dir).where(F.col("difficulty").isin(*LABELS))
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    train = labelled.where(~held)
    commonest = train.groupBy("difficulty").count().orderBy(F.desc("count"), "difficulty").first()["difficulty"]
    scored = predict_difficulty(train_difficulty_model(train), labelled.where(held))
    share = lambda hit: F.coalesce(F.avg(hit.cast("double")), F.lit(0.0))
    return tuple(scored.agg(share(F.col("predicted_difficulty") == F.col("difficulty")), share(F.col("difficulty") == commonest)).first())
