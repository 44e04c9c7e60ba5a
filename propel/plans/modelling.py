"""Accessory propensity model: preprocessing, boosted trees, scoring and evaluation."""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from ..functions.dates import add_months
from ..operators import features, metrics, models, ranking, sampling
from ..operators.preprocess import FREQUENCY_SPLITS, UNITS_SPLITS, MaxFillImputer, lowercase_columns
from ..session import ensure_checkpoint_dir, join_path, output_root, scratch_path
from ..sources import files
from ..sources.sinks import replace_table
from ..sources.tables import read_table
from .formula_reports import score_table
from .scoring_data import MODEL_ID, RUN_DATE, publish_scoring_features, scoring_accounts, scoring_features
from .training_data import INPUTS, REPORT_MONTH, model_features

KEYS = list(ACCOUNT_KEYS)
MODEL_NAME = "accessory_gbt"
FEATURE_TABLE = "scoring_features_pm0412"
SCORE_TABLE = "accessory_scores"


def _inputs(spark, source_dir):
    return [read_table(spark, source_dir, n) for n in ("purchases", "accounts", "account_snapshot")]


def training_rows(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Model training table with ``label`` = acc_flag, NULL read as 0 (a double)."""
    purchases, accounts, snapshot = _inputs(spark, source_dir)
    df = lowercase_columns(model_features(purchases, accounts, snapshot, month))
    return df.withColumn("label", F.coalesce(F.col("acc_flag"), F.lit(0)).cast("double"))


def scoring_input(spark: SparkSession, source_dir: str, run_date=RUN_DATE, model_id: str = MODEL_ID) -> DataFrame:
    """Scoring features of the run, computed from the raw tables, with recency/frequency features."""
    purchases, accounts, snapshot = _inputs(spark, source_dir)
    return with_recency(scoring_features(accounts, purchases, snapshot, run_date, model_id), purchases, run_date)


def with_recency(scoring: DataFrame, purchases: DataFrame, run_date=RUN_DATE) -> DataFrame:
    """A scoring feature table plus recency/frequency features of its accounts."""
    recency = features.recency_frequency_features(scoring, purchases, run_date)
    return lowercase_columns(scoring.join(recency, KEYS, "left"))


def model_path(spark: SparkSession, name: str = MODEL_NAME) -> str:
    return join_path(output_root(spark), "models", name)


def train_gbt(train: DataFrame, seed: int = 42):
    """Fit preprocessing on the training rows, oversample, fit boosted trees.

    Returns the combined pipeline model and the rebalanced, preprocessed rows.
    """
    ensure_checkpoint_dir(train.sparkSession)  # boosted trees cut lineage every 12 iterations
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    prep = models.account_preprocessing().fit(train)
    prepared = prep.transform(train)
    balanced = sampling.oversample_minority(prepared, "label", seed=seed)
    balanced = models.sized_partitions(balanced).persist(StorageLevel.MEMORY_AND_DISK)
    num_categories = len(prep.stages[-1].labels)
    gbt = models.fit_gbt(balanced, num_categories)
    return models.combine(prep, gbt), balanced


def fit_report(model: PipelineModel, rows: DataFrame, split: str, prepared: bool = False) -> DataFrame:
    """rows, positives, AUC of the probability and of the class, and accuracy for one split."""
    scored = (models.score(PipelineModel(stages=model.stages[3:]), rows) if prepared
              else models.score(model, rows))
    scored = scored.select(F.col("label").cast("int").alias("label"), "prob",
                           F.col("prediction").cast("int").alias("pred"), F.lit(1).alias("_k"))
    # Feeds three aggregates; score once.
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    soft = metrics.auc(scored, "label", "prob", ["_k"])
    hard = metrics.auc(scored, "label", "pred", ["_k"]).select("_k", F.col("auc").alias("auc_hard"))
    acc = scored.groupBy("_k").agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg((F.col("label") == F.col("pred")).cast("double")).alias("accuracy"))
    return (acc.join(soft, "_k").join(hard, "_k")
            .select(F.lit(split).alias("split"), "rows", F.col("positives").cast("bigint"), "auc",
                    "auc_hard", "accuracy"))


def class_mix(df: DataFrame, label_col: str, stage: str) -> DataFrame:
    counts = df.groupBy(F.col(label_col).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    from pyspark.sql import Window
    # At most two rows, so the global window runs over a bounded set.
    return counts.select(F.lit(stage).alias("stage"), "label", "row_count",
                         (100.0 * F.col("row_count") / F.sum("row_count").over(Window.partitionBy())).alias("pct"))


def training_fingerprint(spark: SparkSession, source_dir: str, month) -> str:
    """What a model was trained on: the input tables as they are now, and the month."""
    return files.input_fingerprint(spark, source_dir, INPUTS, month=month)


def train_and_save(spark: SparkSession, source_dir: str, month=REPORT_MONTH, path: str | None = None,
                   mix_table: str = "gbt_class_mix") -> DataFrame:
    """Train the accessory model, save it (overwriting an older one) and report its fit.

    The class mix before and after rebalancing is published as
    ``mix_table``.  Returns one report row per split:
    ``train_resampled`` and ``train`` (the unsampled training rows).
    """
    path = path or model_path(spark)
    train = training_rows(spark, source_dir, month)
    model, balanced = train_gbt(train)
    model.write().overwrite().save(path)
    files.write_text(spark, path + ".trained_on.json", training_fingerprint(spark, source_dir, month))
    replace_table(class_mix(train, "label", "before").unionByName(class_mix(balanced, "label", "after")),
                  mix_table)
    report = fit_report(model, balanced, "train_resampled", prepared=True).unionByName(
        fit_report(model, train, "train"))
    return spark.createDataFrame(report.collect(), report.schema)


def gbt_train_and_save(spark: SparkSession, source_dir: str) -> DataFrame:
    return train_and_save(spark, source_dir)


def load_model(spark: SparkSession, path: str | None = None) -> PipelineModel:
    return PipelineModel.load(path or model_path(spark))


def ensure_model(spark: SparkSession, source_dir: str, path: str | None = None,
                 month=REPORT_MONTH, mix_table: str = "gbt_class_mix") -> PipelineModel:
    """Load the saved model; train and save it first when none was trained on these inputs.

    A model is reused only when the record saved beside it names the same
    input folder, month and input sizes and time stamps.
    """
    path = path or model_path(spark)
    if files.read_text(spark, path + ".trained_on.json") != training_fingerprint(spark, source_dir, month):
        train_and_save(spark, source_dir, month, path=path, mix_table=mix_table)
    return load_model(spark, path)


def publish_scores(spark: SparkSession, model: PipelineModel, scoring: DataFrame,
                   table: str = SCORE_TABLE) -> DataFrame:
    """Score, rank into deciles and centiles fitted on the batch, flag and publish."""
    scored = models.score(model, scoring).withColumn("_cls", F.col("prediction"))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return replace_table(score_table(scored, "prob", "_cls"), table)
    finally:
        scored.unpersist()


def score_feature_table(spark: SparkSession, source_dir: str, feature_table: str = FEATURE_TABLE,
                        table: str = SCORE_TABLE, run_date=RUN_DATE) -> DataFrame:
    """Score a published feature table with the saved model and replace the score table ``table``.

    Only the recency/frequency features are computed here, from the purchases in ``source_dir``.
    """
    purchases = read_table(spark, source_dir, "purchases")
    scoring = with_recency(spark.table(feature_table), purchases, run_date)
    return publish_scores(spark, ensure_model(spark, source_dir), scoring, table)


def batch_score_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish June 2024's scoring features, score that table and replace the score table."""
    publish_scoring_features(spark, source_dir, table=FEATURE_TABLE)
    return score_feature_table(spark, source_dir)


def model_roundtrip_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the fitted model, reload it in a new session and compare every probability."""
    train = training_rows(spark, source_dir)
    model, _ = train_gbt(train)
    path = model_path(spark, MODEL_NAME + "_roundtrip")
    model.write().overwrite().save(path)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    # Both models score the same stored rows, so the features are computed once.
    rows = scratch_path(spark, "roundtrip-input")
    scoring_input(spark, source_dir).write.parquet(rows)
    a = models.score(model, spark.read.parquet(rows)).select(*KEYS, F.col("prob").alias("_a"))
    b = models.score(reloaded, fresh.read.parquet(rows)).select(*KEYS, F.col("prob").alias("_b"))
    j = a.join(b, KEYS, "full")
    return j.agg(F.count(F.lit(1)).alias("rows_compared"),
                 F.coalesce(F.max(F.abs(F.col("_a") - F.col("_b"))), F.lit(0.0)).alias("max_abs_diff"))


def score_labelled(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``label, prob, pred`` of labelled rows."""
    return models.score(model, rows).select(
        F.col("label").cast("int").alias("label"), "prob", F.col("prediction").cast("int").alias("pred"))


def evaluation(scored: DataFrame) -> DataFrame:
    """Class mix, classification metrics, AUC and decile lift of scored rows: ``section, name, class_label, value``."""
    mix = (class_mix(scored, "label", "scored")
           .select(F.lit("class_mix").alias("section"), F.lit("pct").alias("name"),
                   F.col("label").cast("string").alias("class_label"), F.col("pct").alias("value")))
    report = metrics.classification_report(scored, "label", "pred")
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("name"), F.col(m).cast("double").alias("value"))
                                   for m in ("precision", "recall", "f1", "support")])).alias("_m")
    classes = report.select(F.lit("classification").alias("section"), measures, F.col("class_name").alias("class_label")) \
        .select("section", "_m.name", "class_label", "_m.value")
    auc = metrics.auc(scored.withColumn("_k", F.lit(1)), "label", "prob", ["_k"]).select(
        F.lit("ranking").alias("section"), F.lit("auc").alias("name"),
        F.lit(None).cast("string").alias("class_label"), F.col("auc").alias("value"))
    lift = ranking.lift_table(ranking.quantile_bucket(scored, "prob", 10, "decile", relative_error=1e-4, base=0),
                              "decile", "label").select(
        F.lit("lift").alias("section"), F.lit("lift").alias("name"),
        F.col("decile").cast("string").alias("class_label"), F.col("lift").alias("value"))
    return mix.unionByName(classes).unionByName(auc).unionByName(lift)


def model_evaluation_report(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    """How a model trained on the month before ``month`` does on its own rows and on those of ``month``.

    The saved model of that earlier month is loaded, or trained first where
    there is none for these inputs.  Long format: ``split, section, name,
    class_label, value`` with the splits ``train`` and ``unseen``.
    """
    earlier = add_months(month, -1)
    name = f"{MODEL_NAME}_{earlier:%Y%m}"
    model = ensure_model(spark, source_dir, model_path(spark, name), earlier, mix_table=f"{name}_class_mix")
    reports = []
    for split, rows_month in (("train", earlier), ("unseen", month)):
        scored = score_labelled(model, training_rows(spark, source_dir, rows_month)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            report = evaluation(scored).select(F.lit(split).alias("split"), "section", "name", "class_label", "value")
            # A few dozen rows, kept as values so that the scored rows can be released.
            reports.append(spark.createDataFrame(report.collect(), report.schema))
        finally:
            scored.unpersist()
    return reports[0].unionByName(reports[1])


# ---------------------------------------------------------------------------
# Preprocessing reports

def recency_max_fill_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training maxima used to fill missing recency values at scoring time."""
    fitted = MaxFillImputer(inputCols=models.RECENCY_COLUMNS).fit(training_rows(spark, source_dir))
    return spark.createDataFrame(list(fitted.fill_values().items()), "column_name string, fill_value double")


def recency_max_approx(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Approximate maxima (1.0 quantile, relative error 1e-5) over the scoring accounts."""
    purchases, accounts, _ = _inputs(spark, source_dir)
    base = scoring_accounts(accounts, run_date)
    rec = features.recency_frequency_features(base, purchases, run_date)
    cols = models.RECENCY_COLUMNS
    values = rec.select(*[F.col(c).cast("double").alias(c) for c in cols]).approxQuantile(cols, [1.0], 1e-5)
    return spark.createDataFrame([(c, float(v[0]) if v else None) for c, v in zip(cols, values)],
                                 "column_name string, approx_max double")


def fixed_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixed left-closed bins of the two count features of the training table."""
    from pyspark.ml.feature import Bucketizer

    b = Bucketizer(splitsArray=[FREQUENCY_SPLITS, UNITS_SPLITS], inputCols=models.BIN_INPUTS,
                   outputCols=models.BIN_OUTPUTS, handleInvalid="keep")
    rows = training_rows(spark, source_dir).withColumns({c: F.col(c).cast("double") for c in models.BIN_INPUTS})
    return b.transform(rows).select(*KEYS, *models.BIN_OUTPUTS)


def category_index_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area index by descending training frequency, ties by code; unseen codes get the next slot."""
    from pyspark.ml.feature import StringIndexer

    rows = training_rows(spark, source_dir)
    model = StringIndexer(inputCol="area_cd", outputCol="area_idx", handleInvalid="keep",
                          stringOrderType="frequencyDesc").fit(rows)
    counts = rows.where(F.col("area_cd").isNotNull()).groupBy("area_cd").agg(F.count(F.lit(1)).alias("frequency"))
    index = spark.createDataFrame([(v, float(i)) for i, v in enumerate(model.labels)], "area_cd string, area_idx double")
    return counts.join(index, "area_cd").select("area_cd", "frequency", "area_idx")


def preprocess_fit_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preprocessing fitted on June 2024 training rows, saved, and applied unchanged to the scoring accounts."""
    path = model_path(spark, "account_preprocessing")
    models.account_preprocessing().fit(training_rows(spark, source_dir)).write().overwrite().save(path)
    prep = PipelineModel.load(path)
    out = prep.transform(scoring_input(spark, source_dir))
    return out.select(*KEYS, *features.SNAPSHOT_COLUMNS, "rev_last_2yr_purchase", *models.RECENCY_COLUMNS,
                      *models.BIN_OUTPUTS, "area_idx")


def minority_oversample(spark: SparkSession, source_dir: str) -> DataFrame:
    """June 2024 training rows with buyers drawn with replacement to match non-buyers (seed 42)."""
    rows = training_rows(spark, source_dir)
    cols = [c if c != "acc_flag" else "label" for c in rows.columns if c != "label"]
    return sampling.oversample_minority(rows, "label", seed=42).select(*cols)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _training_table_sql():
    from .training_data import MODEL_FEATURE_TABLE_SQL

    return MODEL_FEATURE_TABLE_SQL


RECENCY_MAX_FILL_VALUES_SQL = (
    "WITH t AS (" + _training_table_sql() + ") "
    "SELECT 'recency_acc_dig' AS column_name, max(recency_acc_dig)::DOUBLE AS fill_value FROM t "
    "UNION ALL SELECT 'recency_dig_2yr', max(recency_dig_2yr)::DOUBLE FROM t "
    "UNION ALL SELECT 'acc_recency_mf', max(acc_recency_mf)::DOUBLE FROM t")

_BIN_SQL = ("CASE WHEN {c} IS NULL THEN NULL " + " ".join(
    "WHEN {c} < %s THEN %d.0" % (edge, i) for i, edge in enumerate([0, 1, 2])) + " ELSE 3.0 END")
_UNITS_BIN_SQL = ("CASE WHEN {c} IS NULL THEN NULL " + " ".join(
    "WHEN {c} < %s THEN %d.0" % (edge, i) for i, edge in enumerate([0, 1, 2, 3])) + " ELSE 4.0 END")

FIXED_BINS_SQL = (
    "SELECT cust_id, acct_num, (" + _BIN_SQL.format(c="freq_acc_upg_acc_2yrs") + ")::DOUBLE AS freq_acc_upg_acc_2yrs_bkt, "
    "(" + _UNITS_BIN_SQL.format(c="tot_accssry_purchase") + ")::DOUBLE AS tot_accssry_purchase_bkt "
    "FROM (" + _training_table_sql() + ") t")

CATEGORY_INDEX_FIT_SQL = (
    "SELECT area_cd, frequency, (row_number() OVER (ORDER BY frequency DESC, area_cd) - 1)::DOUBLE AS area_idx "
    "FROM (SELECT area_cd, count(*)::BIGINT AS frequency FROM (" + _training_table_sql() + ") t "
    "WHERE area_cd IS NOT NULL GROUP BY area_cd) g")


def _preprocess_sql():
    from .scoring_data import SCORING_FEATURES_MONTH_SQL
    from .training_data import _RECENCY_SQL

    return (
        "WITH t AS (" + _training_table_sql() + "), "
        "mx AS (SELECT max(recency_acc_dig) AS a, max(recency_dig_2yr) AS b, max(acc_recency_mf) AS c FROM t), "
        "idx AS (SELECT area_cd, row_number() OVER (ORDER BY frequency DESC, area_cd) - 1 AS i FROM "
        "(SELECT area_cd, count(*) AS frequency FROM t WHERE area_cd IS NOT NULL GROUP BY area_cd) g), "
        "n AS (SELECT count(*) AS k FROM idx), "
        "s AS (" + SCORING_FEATURES_MONTH_SQL + "), "
        "rf AS (" + _RECENCY_SQL.format(base="s") + ") "
        "SELECT s.cust_id, s.acct_num, s.total_lines_on_acct, s.acct_active_loan_cnt, s.acct_tenure_mths, "
        "s.rev_last_2yr_purchase, coalesce(rf.recency_acc_dig::DOUBLE, mx.a)::DOUBLE AS recency_acc_dig, "
        "coalesce(rf.recency_dig_2yr::DOUBLE, mx.b)::DOUBLE AS recency_dig_2yr, "
        "coalesce(rf.acc_recency_mf::DOUBLE, mx.c)::DOUBLE AS acc_recency_mf, "
        "(" + _BIN_SQL.format(c="rf.freq_acc_upg_acc_2yrs") + ")::DOUBLE AS freq_acc_upg_acc_2yrs_bkt, "
        "(" + _UNITS_BIN_SQL.format(c="s.tot_accssry_purchase") + ")::DOUBLE AS tot_accssry_purchase_bkt, "
        "coalesce(idx.i, n.k)::DOUBLE AS area_idx "
        "FROM s LEFT JOIN rf USING (cust_id, acct_num) LEFT JOIN idx ON idx.area_cd = s.area_cd, mx, n")


PREPROCESS_FIT_APPLY_SQL = _preprocess_sql()
