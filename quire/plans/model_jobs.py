"""Jobs of the chapter-importance classifier: split, assemble, train, score and evaluate."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import features as feat
from quire.operators import forest
from quire.session import materialize, work_path
from quire.sources.tables import read_table, spread

SEED = 42


def labelled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labelled_features")


def split_rows(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Every labelled feature row with a reproducible 70/10/20 train/validation/test split."""
    return forest.split_rows(labelled_features(spark, base_dir), seed=seed)


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine features of each complete labelled row as an ordered array of doubles."""
    return forest.assemble(labelled_features(spark, base_dir))


def _usable_split(df: DataFrame, seed: int, keys=None) -> DataFrame:
    """Complete labelled rows with their split, computed once for training and scoring."""
    return materialize(forest.split_rows(forest.complete_rows(df), seed=seed, keys=keys))


def _train(df: DataFrame, seed: int):
    return forest.train_forest(df.filter(F.col("split") == "train"), seed=seed)


def train_forest(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Train the 8-tree, depth-3 forest on the train split; one row per tree (tree, depth, nodes)."""
    rows = _usable_split(labelled_features(spark, base_dir), seed)
    return forest.forest_trees(_train(rows, seed), spark)


def _held_out_predictions(df: DataFrame, seed: int, keys=None) -> DataFrame:
    """Held-out rows scored by a forest trained on the train rows.

    With no training rows there is no model: held-out rows get NULL probability and prediction.
    """
    rows = _usable_split(df, seed, keys)
    held_out = rows.filter(F.col("split").isin(*forest.HELD_OUT))
    if rows.filter(F.col("split") == "train").isEmpty():
        return held_out.select(
            *held_out.columns,
            F.lit(None).cast("double").alias("probability"),
            F.lit(None).cast("double").alias("prediction"),
        )
    return forest.predict(_train(rows, seed), held_out)


def predict_chapters(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Held-out labelled rows scored by the forest: probability of importance and predicted class."""
    scored = _held_out_predictions(labelled_features(spark, base_dir), seed)
    return scored.select(
        "book", "chapter_id", "chapter_title", "importance", "split", "probability", "prediction"
    )


def held_out_auc(scored: DataFrame, score: str = "probability") -> DataFrame:
    """(split, rows, auc) for the validation and test splits; empty or one-class splits get NULL."""
    spark, scored = scored.sparkSession, materialize(scored.select("split", score, forest.LABEL))
    splits = spark.createDataFrame([(s,) for s in forest.HELD_OUT], "split string")
    counts = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    areas = forest.auc(scored, score, by=("split",)).select("split", "auc")
    return (
        splits.join(counts, "split", "left")
        .join(areas, "split", "left")
        .select("split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "auc")
    )


def forest_holdout_auc(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """ROC AUC of the forest's probabilities on the validation and test splits."""
    return held_out_auc(_held_out_predictions(labelled_features(spark, base_dir), seed))


def forest_training_run(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Train on the labelled feature sheet and report hold-out AUC for validation and test."""
    return forest_holdout_auc(spark, base_dir, seed)


def score_auc(spark: SparkSession, base_dir: str, score: str = "avg_sentence_length") -> DataFrame:
    """ROC AUC of one feature column used as a score for importance: (positives, negatives, auc)."""
    result = forest.auc(labelled_features(spark, base_dir), score)
    return result.select("positives", "negatives", "auc")


def labelled_chapter_training(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """From chapter texts and hand labels: features, agreed labels, split by (book, row_no), train, AUC."""
    chapters = read_table(spark, base_dir, "chapter_texts")
    labels = read_table(spark, base_dir, "chapter_labels")
    labelled = feat.labelled_chapter_features(chapters, labels)
    return held_out_auc(_held_out_predictions(labelled, seed, keys=("book", "row_no")))


def unlabelled_chapter_scores(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Importance of every chapter without an agreed label, by a forest trained on all chapters that have one."""
    chapters = spread(read_table(spark, base_dir, "chapter_texts"))
    rows = materialize(feat.features_with_labels(chapters, read_table(spark, base_dir, "chapter_labels")))
    scored = forest.score_unlabelled(rows, seed=seed)
    return scored.select("book", "row_no", "chapter_id", "chapter_title", "probability", "prediction")


def label_review(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """The hand labels by how much a forest trained on other books doubts them, the most doubtful first."""
    judged = forest.doubts(labelled_features(spark, base_dir), seed=seed)
    return judged.select("book", "chapter_id", "chapter_title", "importance", "doubt").orderBy(F.col("doubt").desc_nulls_last())


def forest_selection(spark: SparkSession, base_dir: str, trees=(8, 16, 32), depths=(3, 5, 7), seed: int = SEED,
                     out_dir: str | None = None) -> DataFrame:
    """Validation AUC of forests of several sizes and depths, and the test AUC of the best, which is saved.

    The chosen model lies in the folder ``model`` of ``out_dir``; the test rows are scored with the model loaded from there.
    """
    rows = _usable_split(labelled_features(spark, base_dir), seed)
    train, validation = (rows.filter(F.col("split") == split) for split in ("train", "validation"))
    combinations = [(n, depth) for n in sorted(trees) for depth in sorted(depths)]
    areas, models = {}, {}
    if not train.isEmpty() and validation.select(forest.LABEL).distinct().count() == 2:
        scored = None
        for n, depth in combinations:
            models[n, depth] = forest.train_forest(train, num_trees=n, max_depth=depth, seed=seed)
            found = forest.predict(models[n, depth], validation).select(
                F.lit(n).alias("trees"), F.lit(depth).alias("depth"), "probability", forest.LABEL)
            scored = found if scored is None else scored.unionAll(found)
        areas = {(r.trees, r.depth): r.auc for r in forest.auc(scored, "probability", by=("trees", "depth")).collect()}
    best = max(areas, key=lambda c: (areas[c], -c[0], -c[1]), default=None)
    test_area = None
    if best:
        path = f"{out_dir or work_path(spark, 'forest_selection')}/model"
        models[best].save(path)
        test = forest.predict(PipelineModel.load(path), rows.filter(F.col("split") == "test"))
        test_area = forest.auc(test, "probability").first().auc
    result = [(n, depth, areas.get((n, depth)), (n, depth) == best, test_area if (n, depth) == best else None) for n, depth in combinations]
    return spark.createDataFrame(result, "trees int, depth int, validation_auc double, chosen boolean, test_auc double")
