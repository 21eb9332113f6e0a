"""Crowdfunding campaign jobs: profile, clean, vectorise, split and classify.

The raw table is read with an explicit all-text schema, so every cast is an explicit,
tolerant step (malformed numbers become NULL rather than failing the job). Cleaning is
a single scan with no shuffle. About 70% of campaigns share one country; nothing here
groups or joins on country except the small category index, whose groups are
pre-aggregated in every task.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.casts import int_from_text
from quarry.functions.text import strip_ws
from quarry.operators import aggregates as ag
from quarry.operators import cleaning as cl
from quarry.operators import features as fe
from quarry.operators import ml
from quarry.session import cut_lineage, job_dir, run_dir
from quarry.sources import all_text_schema, csv_fields, read_table, scan_csv, write_parquet

RAW_COLUMNS = ["project_id", "name", "desc", "goal", "keywords", "disable_communication", "country",
               "currency", "deadline", "state_changed_at", "created_at", "launched_at",
               "backers_count", "final_status"]
RAW_SCHEMA = all_text_schema(RAW_COLUMNS)
# Known only after the outcome: never used as model input.
LEAKING = ["backers_count", "state_changed_at"]
NUMBERS = ["goal", "backers_count", "final_status"]
INTEGERS = ["goal", "deadline", "state_changed_at", "created_at", "launched_at", "backers_count", "final_status"]
CASTS = ["goal", "deadline", "created_at", "launched_at", "final_status"]

MIN_DF = 55
SPLIT_SEED = 0
TEST_SHARE = 0.10


def raw_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw campaigns table, every column read as text."""
    return read_table(spark, data_dir, "campaigns", RAW_SCHEMA)


def load_campaigns(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Campaigns from CSV files in typed columns, with the names of the number columns that can't be read.

    Whole numbers are read as such. Any other record comes back as it stands in the file and is
    cast with tolerance, so 12.7 gives 12. Records that still hold an unreadable number are written
    to the table ``rejected`` with their numbers as received, all others to ``accepted``. A record
    with too many or too few fields is rejected with ``record`` among its columns.
    """
    base = out_dir or job_dir(spark, "campaign_load")
    schema = ", ".join(f"`{c}` {'int' if c in INTEGERS else 'string'}" for c in RAW_COLUMNS)
    read = cut_lineage(scan_csv(spark, path, schema, unread="record"))
    read = read.withColumn("received", csv_fields(F.col("record"), RAW_COLUMNS, "damage"))
    numbers = {c: F.coalesce(F.col(c), int_from_text(F.col("received")[c])) for c in INTEGERS}
    unreadable = [F.when(number.isNull() & (strip_ws(F.col("received")[c]) != ""), c) for c, number in numbers.items()]
    bad = F.concat_ws(",", *unreadable, F.when(F.col("received")["damage"].isNotNull(), "record"))
    read = read.withColumn("bad_columns", F.when(bad != "", bad))
    received = [F.col("received")[c].alias(c) if c in INTEGERS else F.col(c) for c in RAW_COLUMNS]
    typed = [numbers.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS]
    write_parquet(read.where("bad_columns is null").select(*typed), f"{base}/accepted")
    write_parquet(read.where("bad_columns is not null").select(*received, "bad_columns"), f"{base}/rejected")
    accepted = spark.read.parquet(f"{base}/accepted").withColumn("bad_columns", F.lit(None).cast("string"))
    return accepted.unionByName(cl.cast_columns(spark.read.parquet(f"{base}/rejected"), INTEGERS))


PROFILE_CAMPAIGNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type, "
    f"count(\"{c}\")::BIGINT AS non_null, count(*)::BIGINT AS rows FROM campaigns"
    for i, c in enumerate(RAW_COLUMNS)) + ")"


def profile_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, position, type and non-null count (one scan)."""
    return ag.profile_table(raw_campaigns(spark, data_dir))


def _duck_int(c: str) -> str:
    """DuckDB form of the tolerant integer cast, for the oracle SQL."""
    t = f"regexp_replace(\"{c}\", '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


DESCRIBE_CAMPAIGN_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v)::BIGINT AS n, avg(v)::DOUBLE AS mean, "
    f"stddev_samp(v)::DOUBLE AS stddev, min(v)::INTEGER AS min, max(v)::INTEGER AS max "
    f"FROM (SELECT {_duck_int(c)} AS v FROM campaigns)" for c in NUMBERS)


def describe_campaign_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of goal, backers and status as integers."""
    casted = cl.cast_columns(raw_campaigns(spark, data_dir).select(*NUMBERS), NUMBERS)
    return ag.describe_columns(casted, NUMBERS, "int")


CAMPAIGN_VALUE_COUNTS_SQL = """
SELECT country, currency, count(*)::BIGINT AS rows FROM campaigns GROUP BY country, currency
"""


def campaign_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of raw (country, currency) pairs, highest first."""
    return ag.value_counts(raw_campaigns(spark, data_dir), ["country", "currency"])


def _casted(raw: DataFrame) -> DataFrame:
    return fe.duration_features(cl.cast_columns(raw, CASTS), "created_at", "launched_at", "deadline")


def clean_strict(raw: DataFrame, finished: bool = True) -> DataFrame:
    """Strict variant: repaired codes, lower-cased text, durations >= 0 and goal > 0 required.

    Keeps campaigns with a known outcome, or with ``finished=False`` those without one.
    """
    df = _casted(raw).withColumns({
        "country2": cl.repair_shifted_value("country", "currency", "False"),
        "currency2": cl.null_invalid_codes("currency", 3),
    })
    known = F.coalesce(F.col("final_status").isin(0, 1), F.lit(False))
    df = df.where((known if finished else ~known)
                  & (F.col("days_campaign") >= 0) & (F.col("hours_prepa") >= 0) & (F.col("goal") > 0))
    df = df.withColumns({"name": F.lower("name"), "desc": F.lower("desc"), "keywords": F.lower("keywords")})
    df = df.withColumn("text", fe.combine_text(["name", "desc", "keywords"], lower=False, skip_nulls=True))
    df = cl.fill_missing(df, {"country2": "unknown", "currency2": "unknown"})
    return df.select("project_id", "name", "desc", "goal", "keywords", "final_status", "country2",
                     "currency2", "days_campaign", "hours_prepa", "text")


def clean_lenient(raw: DataFrame) -> DataFrame:
    """Lenient variant: fills before filtering, keeps raw codes and case, checks country length."""
    df = _casted(raw).withColumns({
        "country2": cl.repair_shifted_value("country", "currency", "False", length=2),
        "currency2": cl.null_invalid_codes("currency", 3),
    })
    df = df.where(F.col("final_status").isin(0, 1))
    df = df.withColumn("text", fe.combine_text(["name", "desc", "keywords"], lower=False, skip_nulls=False))
    df = cl.fill_missing(df, {"goal": -1, "days_campaign": -1, "hours_prepa": -1.0,
                              "country2": "unknown", "currency2": "unknown"})
    df = df.where(F.col("hours_prepa") >= 0)
    return df.select("project_id", "name", "desc", "goal", "keywords", "country", "currency",
                     "final_status", "country2", "currency2", "days_campaign", "hours_prepa", "text")


def _duck_cast_cte() -> str:
    cols = ", ".join(f"{_duck_int(c)} AS {c}_i" for c in CASTS)
    return (f"r AS (SELECT *, {cols} FROM campaigns), "
            "d AS (SELECT *, (floor(deadline_i / 86400) - floor(launched_at_i / 86400))::INTEGER AS days_campaign, "
            "sign(launched_at_i - created_at_i) * ((abs(launched_at_i::BIGINT - created_at_i) * 1000 + 1800) // 3600) "
            "/ 1000.0 AS hours_prepa FROM r)")


PREPARE_CAMPAIGNS_STRICT_SQL = f"""
WITH {_duck_cast_cte()}
SELECT project_id, lower(name) AS name, lower("desc") AS "desc", goal_i AS goal, lower(keywords) AS keywords,
  final_status_i AS final_status,
  coalesce(CASE WHEN country = 'False' THEN currency ELSE country END, 'unknown') AS country2,
  coalesce(CASE WHEN currency IS NOT NULL AND length(currency) <> 3 THEN NULL ELSE currency END, 'unknown') AS currency2,
  days_campaign, hours_prepa,
  concat_ws(' ', lower(name), lower("desc"), lower(keywords)) AS text
FROM d WHERE final_status_i IN (0, 1) AND days_campaign >= 0 AND hours_prepa >= 0 AND goal_i > 0
"""

PREPARE_CAMPAIGNS_LENIENT_SQL = f"""
WITH {_duck_cast_cte()}
SELECT * FROM (
SELECT project_id, name, "desc", coalesce(goal_i, -1) AS goal, keywords, country, currency,
  final_status_i AS final_status,
  coalesce(CASE WHEN country = 'False' THEN currency
                WHEN country IS NOT NULL AND length(country) <> 2 THEN NULL ELSE country END, 'unknown') AS country2,
  coalesce(CASE WHEN currency IS NOT NULL AND length(currency) <> 3 THEN NULL ELSE currency END, 'unknown') AS currency2,
  coalesce(days_campaign, -1) AS days_campaign, coalesce(hours_prepa, -1) AS hours_prepa,
  name || ' ' || "desc" || ' ' || keywords AS text
FROM d WHERE final_status_i IN (0, 1)) WHERE hours_prepa >= 0
"""


def prepared_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict prepared table, lazily (not written)."""
    return clean_strict(raw_campaigns(spark, data_dir))


def _write_prepared(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = out_dir or job_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare_campaigns_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw campaigns (strict variant) and write the prepared table, replacing earlier ones."""
    return _write_prepared(spark, prepared_strict(spark, data_dir), "campaigns_strict", out_dir)


def prepare_campaigns_lenient(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw campaigns (lenient variant) and write the prepared table, replacing earlier ones."""
    return _write_prepared(spark, clean_lenient(raw_campaigns(spark, data_dir)), "campaigns_lenient", out_dir)


def campaign_tfidf_terms(spark: SparkSession, data_dir: str, min_df: int = MIN_DF) -> DataFrame:
    """TF-IDF weight of every vocabulary term (in >= 55 documents) of every prepared text.

    Repeated campaign rows are separate documents, so each row gets its own document id.
    """
    docs = prepared_strict(spark, data_dir).select(
        "project_id", "text", F.monotonically_increasing_id().alias("_doc"))
    rows = fe.tf_idf_terms(docs, "_doc", "text", min_df, keep=["project_id"],
                           stop_words=fe.default_stop_words(spark))
    return rows.select("project_id", "term", "tf", "weight")


CAMPAIGN_CATEGORY_INDEX_SQL = f"""
WITH p AS ({PREPARE_CAMPAIGNS_STRICT_SQL}),
v AS (SELECT 'country2' AS column_name, country2 AS value FROM p
      UNION ALL SELECT 'currency2', currency2 FROM p),
c AS (SELECT column_name, value, count(*)::BIGINT AS rows FROM v GROUP BY column_name, value)
SELECT column_name, value, rows,
  (row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1)::INTEGER AS index FROM c
"""


def category_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value, rows, index)``: values ranked by frequency, ties by value.

    The same order as a frequency-ranked string indexer. Counting is a partial
    aggregate; the window only ranks the distinct values.
    """
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                         for c in cols])))
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def campaign_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked index of the country and currency codes of the prepared campaigns."""
    return category_index(prepared_strict(spark, data_dir), ["country2", "currency2"])


def with_side(df: DataFrame, key: str = "project_id", seed: int = SPLIT_SEED,
              test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``side``: 'test' for about ``test_share`` of keys, decided by (key, seed) alone."""
    u = ml.keyed_fraction(F.col(key), seed)
    return df.withColumn("side", F.when(u < test_share, F.lit("test")).otherwise(F.lit("train")))


def split_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable ~90/10 train/test assignment of the prepared campaigns, keyed by project."""
    return with_side(prepared_strict(spark, data_dir)).select("project_id", "side")


REG_GRID = [1e-7, 1e-5, 1e-3, 1e-1]
MIN_DF_GRID = [55.0, 75.0, 95.0]


def train_campaign_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              reg_grid: list[float] | None = None, min_df_grid: list[float] | None = None
                              ) -> DataFrame:
    """Tune and fit the text-and-codes logistic classifier, then score held-out campaigns.

    The twelve grid points (regularisation x minimum document frequency) are compared by
    weighted F1 on a 70/30 split of the training rows. The fitted model, the test-set
    weighted F1 (with the majority-label baseline) and the confusion counts are written
    under ``out_dir``.
    """
    base = out_dir or run_dir(spark, "campaign_classifier")
    prepared = with_side(prepared_strict(spark, data_dir)).withColumn(
        "label", F.col("final_status").cast("double"))
    prepared = prepared.persist()
    train, test = prepared.where(F.col("side") == "train"), prepared.where(F.col("side") == "test")

    pipe, stages = ml.text_classifier_pipeline("text", ["country2", "currency2"],
                                               ["days_campaign", "hours_prepa", "goal"], "label")
    text_grid = [{stages["counts"].minDF: n} for n in min_df_grid or MIN_DF_GRID]
    model_grid = [{stages["lr"].regParam: reg} for reg in reg_grid or REG_GRID]
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="f1")
    model, scores = ml.tune_holdout(pipe, text_grid, model_grid, train, evaluator, "project_id", ratio=0.7)
    model.write().overwrite().save(f"{base}/model")

    scored = model.transform(test).select(
        "project_id", F.col("final_status").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        ml.positive_probability("probability").alias("probability"))
    scored = scored.persist()
    ml.confusion_matrix(scored).write.mode("overwrite").parquet(f"{base}/confusion")
    majority = train.groupBy("final_status").count().orderBy(F.col("count").desc(), "final_status").limit(1)
    f1 = ml.weighted_f1(scored).first()["f1"]
    baseline = ml.majority_f1(scored, "label", majority.select("final_status").scalar()).first()["f1"]
    report = {"weighted_f1": f1, "majority_f1": baseline,
              "validation_f1": scores,
              "best_reg": model.stages[-1].getRegParam(), "best_min_df": model.stages[2].getMinDF()}
    spark.createDataFrame([(json.dumps(report),)], "value string").write.mode("overwrite").text(f"{base}/report")
    prepared.unpersist()
    return scored


def score_open_campaigns(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Chance of success of every campaign without a known outcome, one row per project.

    ``model_dir`` is a folder that :func:`train_campaign_classifier` wrote; without it, a model
    is trained on the finished campaigns and saved first. Scores come from the saved model.
    """
    base = model_dir or run_dir(spark, "campaign_classifier")
    if model_dir is None:
        train_campaign_classifier(spark, data_dir, base).unpersist()
    model = PipelineModel.load(f"{base}/model")
    scored = model.transform(clean_strict(raw_campaigns(spark, data_dir), finished=False))
    chance = scored.groupBy("project_id").agg(F.max(ml.positive_probability("probability")).alias("probability"))
    return chance.select("project_id", (F.col("probability") > 0.3).cast("int").alias("prediction"), "probability")
