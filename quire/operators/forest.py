"""Splitting, training and scoring the chapter-importance random forest, and exact ROC AUC."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.positions import running_total
from quire.session import materialize

# The nine model features, in vector order: six name counts, then three length statistics.
FEATURES = (
    "maren", "tobin", "ysolt", "corvane", "skarn", "hadrek",
    "word_count", "sentence_count", "avg_sentence_length",
)
LABEL = "importance"
SPLITS = ("train", "validation", "test")
HELD_OUT = ("validation", "test")

# Partitions of the training layout. They are the same for every input, so the same rows and seed grow the same
# trees on any cluster, and a few more rows change no more than they have to.
TRAIN_PARTITIONS = 64


def _row_hash(df: DataFrame, cols, seed: int):
    cols = list(cols)
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], *[F.isnull(c) for c in cols])


def split_rows(
    df: DataFrame, weights=(0.7, 0.1, 0.2), seed: int = 42, keys=None, names=SPLITS, column: str = "split",
    method: str = "hash",
) -> DataFrame:
    """Add ``split``: a seeded pseudo-random assignment by a hash of the key columns.

    The hash of ``keys`` (all columns when None) decides, so the assignment does not depend on
    partitioning or row order and never on the label unless it is a key. Identical rows share a split.
    ``method="random"`` uses ``randomSplit`` instead, whose assignment changes with partitioning.
    """
    if method == "random":
        parts = df.randomSplit(list(weights), seed)
        tagged = [p.withColumn(column, F.lit(name)) for p, name in zip(parts, names)]
        out = tagged[0]
        for p in tagged[1:]:
            out = out.unionByName(p)
        return out
    keys = [c for c in df.columns if c != LABEL] if keys is None else list(keys)
    u = F.pmod(_row_hash(df, keys, seed), F.lit(1_000_000)) / F.lit(1_000_000.0)
    total = float(sum(weights))
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    choice = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        choice = F.when(u < F.lit(edge), F.lit(name)).otherwise(choice)
    return df.withColumn(column, choice)


def complete_rows(df: DataFrame, features=FEATURES, label: str | None = LABEL) -> DataFrame:
    """Rows with every feature (and the label, when given) present."""
    cols = list(features) + ([label] if label else [])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def assemble(df: DataFrame, features=FEATURES, keep=("book", "chapter_id", "chapter_title", LABEL)) -> DataFrame:
    """(keep..., features): the nine features as an ordered array of doubles; incomplete rows dropped."""
    return complete_rows(df, features, None).select(
        *keep, F.array(*[F.col(c).cast("double") for c in features]).alias("features")
    )


def forest_pipeline(
    features=FEATURES, label: str = LABEL, num_trees: int = 8, max_depth: int = 3, seed: int = 42
) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestClassifier(
        labelCol=label,
        featuresCol="features",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=1,
        subsamplingRate=0.6,
        featureSubsetStrategy="log2",
        impurity="gini",
        maxBins=32,
        seed=seed,
    )
    return Pipeline(stages=[assembler, forest])


def train_forest(
    train: DataFrame,
    features=FEATURES,
    label: str = LABEL,
    num_trees: int = 8,
    max_depth: int = 3,
    seed: int = 42,
    partitions: int = TRAIN_PARTITIONS,
) -> PipelineModel:
    """Fit the assembler and random forest on complete training rows.

    Bootstrap sampling in MLlib depends on partitioning and row order, so rows are first laid out
    deterministically: hashed into a fixed number of partitions and sorted within them.
    """
    rows = complete_rows(train, features, label).select(*features, F.col(label).cast("double").alias(label))
    h = _row_hash(rows, rows.columns, seed)
    laid_out = rows.withColumn("_h", h).repartition(partitions, "_h").sortWithinPartitions("_h", *rows.columns)
    return forest_pipeline(features, label, num_trees, max_depth, seed).fit(laid_out.drop("_h"))


def forest_trees(model: PipelineModel, spark) -> DataFrame:
    """(tree, depth, nodes) for each tree of a fitted forest pipeline (model metadata)."""
    forest = model.stages[-1]
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(forest.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def predict(model: PipelineModel, df: DataFrame, features=FEATURES) -> DataFrame:
    """Input columns plus probability (of class 1) and prediction (1.0 when probability > 0.5)."""
    scored = model.transform(complete_rows(df, features, None))
    prob = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))  # no class 1 among the labels
    return scored.select(
        *df.columns, prob.alias("probability"), F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )


def doubts(df: DataFrame, by: str = "book", folds: int = 5, features=FEATURES, label: str = LABEL, seed: int = 42) -> DataFrame:
    """Complete labelled rows with ``doubt``: how likely the opposite label is by a forest that never saw their book.

    The books are dealt into ``folds`` parts in turn, and each part is judged by a forest trained on the others, so any
    two books are enough. With a single book there is nothing to learn from, and the doubt is NULL.
    """
    books = running_total(df.select(by).distinct().withColumn("_one", F.lit(1)), [by], "_one", "_place")
    rows = materialize(complete_rows(df, features, label).join(books.select(by, (F.col("_place") % folds).alias("_fold")), by))
    judged = rows.limit(0).withColumn("probability", F.lit(None).cast("double"))
    used = sorted(row[0] for row in rows.select("_fold").distinct().collect())
    for fold in used:
        own = rows.filter(F.col("_fold") == fold)
        if len(used) > 1:
            model = train_forest(rows.filter(F.col("_fold") != fold), features, label, seed=seed)
            judged = judged.unionByName(predict(model, own, features).drop("prediction"))
        else:
            judged = own.withColumn("probability", F.lit(None).cast("double"))
    doubt = F.when(F.col(label) == 1, 1 - F.col("probability")).otherwise(F.col("probability"))
    return judged.select(*df.columns, doubt.alias("doubt"))


def score_unlabelled(df: DataFrame, features=FEATURES, label: str = LABEL, seed: int = 42) -> DataFrame:
    """The rows without a label, scored by a forest trained on all labelled ones: input columns, probability, prediction.

    A row that lacks a feature has NULL for both, as have all rows if there is nothing to train on. If all labels are
    equal, that label is everybody's probability. ``df`` is read more than once, so callers materialize it.
    """
    unlabelled = df.filter(F.col(label).isNull())
    known = complete_rows(df, features, label)
    lowest, highest = known.agg(F.min(label), F.max(label)).first()
    if lowest != highest:
        scored = predict(train_forest(known, features, label, seed=seed), unlabelled, features)
    else:
        scored = complete_rows(unlabelled, features, None).withColumn("probability", F.lit(lowest).cast("double")).withColumn(
            "prediction", F.when(F.col("probability").isNotNull(), (F.col("probability") > 0.5).cast("double")))
    lacking = F.greatest(*(F.col(c).isNull() for c in features))
    nothing = F.lit(None).cast("double")
    return scored.unionByName(unlabelled.filter(lacking).withColumn("probability", nothing).withColumn("prediction", nothing))


def auc(df: DataFrame, score: str, label: str = LABEL, by=()) -> DataFrame:
    """(by..., positives, negatives, auc): exact ROC AUC of ``score`` for a 0/1 ``label``.

    AUC is the share of (positive, negative) pairs in which the positive scores higher, ties counting
    half; NULL when a class is missing. Without ``by`` there is always one row. Rows are first reduced to one per
    distinct score; how many positives score higher is a running total over these, taken range by range.
    """
    rows = df.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    per_score = rows.groupBy(*by, F.col(score).cast("double").alias("_s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_p"), F.count(F.when(F.col(label) == 0, 1)).alias("_n"))
    placed = running_total(per_score, [*by, F.col("_s").desc()], "_p", "_above")
    # The running total goes over all groups; what lies before a group is taken off again.
    sums = placed.groupBy(*by).agg(
        F.coalesce(F.sum("_p"), F.lit(0)).alias("positives"), F.coalesce(F.sum("_n"), F.lit(0)).alias("negatives"),
        F.sum(F.col("_n") * (F.col("_above") + 0.5 * F.col("_p"))).alias("_wins"), F.min("_above").alias("_before"))
    wins = F.col("_wins") - F.col("_before").cast("double") * F.col("negatives")
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return sums.select(*by, "positives", "negatives",
                       F.when(both, wins / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"))
