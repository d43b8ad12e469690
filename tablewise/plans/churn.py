"""Subscriber churn: probabilities, a mixed naive Bayes model on a
repeatable hash split, evaluation, ROC analysis and a budget-limited
retention campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import hash_unit, is_decimal_text, parse_decimal_text
from tablewise.operators import classify as C
from tablewise.operators import decisions as D
from tablewise.operators.experiments import conditional_probability, rate_by_group
from tablewise.session import new_folder
from tablewise.sources.files import write_snapshot
from tablewise.sources.tables import read_table

CATEGORICAL = ["gender", "Partner", "InternetService", "Contract", "PaperlessBilling",
               "PaymentMethod"]
NUMERIC = ["tenure", "MonthlyCharges", "TotalCharges"]
CLV, SUCCESS, COST, BUDGET = 2000, 0.4, 300, 50000


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers whose TotalCharges parses as a number after trimming, with
    TotalCharges as a double and ``label`` = 1 for churned."""
    s = read_table(spark, data_dir, "subscribers")
    s = s.where(is_decimal_text("TotalCharges"))
    return (s.withColumn("TotalCharges", parse_decimal_text("TotalCharges"))
             .withColumn("label", (F.col("Churn") == "Yes").cast("int")))


def with_split(df: DataFrame, seed: int = 42, test: float = 0.2) -> DataFrame:
    """'test' when md5('<seed>:' || customerID) maps below ``test``."""
    u = hash_unit(F.concat(F.lit(f"{seed}:"), F.col("customerID")))
    return df.withColumn("split", F.when(u < test, "test").otherwise("train"))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall share of churned subscribers."""
    s = subscribers(spark, data_dir)
    return s.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("churned")) \
            .withColumn("p_churn", F.coalesce(F.try_divide(F.col("churned").cast("double"),
                                                            F.col("n")), F.lit(0.0)))


VALID_SQL = """
WITH s AS (SELECT *, CAST(trim(TotalCharges) AS DOUBLE) AS tc, (Churn = 'Yes') AS e FROM subscribers
           WHERE regexp_full_match(trim(TotalCharges), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?'))
"""

CHURN_RATE_SQL = VALID_SQL + """
SELECT COUNT(*)::BIGINT AS n, COUNT(*) FILTER (WHERE e)::BIGINT AS churned,
       COALESCE(COUNT(*) FILTER (WHERE e) / NULLIF(COUNT(*), 0), 0.0) AS p_churn FROM s
"""

def conditions() -> dict:
    """The named subscriber conditions (exact text matches)."""
    return {
        "month_to_month": F.col("Contract") == "Month-to-month",
        "tenure_lt_12": F.col("tenure") < 12,
        "fiber_optic": F.col("InternetService") == "Fiber optic",
        "electronic_check": F.col("PaymentMethod") == "Electronic check",
    }


def conditional_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(churn | condition) for several named conditions, one pass."""
    return conditional_probability(subscribers(spark, data_dir), F.col("label") == 1, conditions())


CONDITIONAL_CHURN_SQL = VALID_SQL + """
SELECT 'month_to_month' AS condition, COUNT(*)::BIGINT AS n, COUNT(*) FILTER (WHERE e)::BIGINT AS churned,
       COUNT(*) FILTER (WHERE e) / NULLIF(COUNT(*), 0) AS p FROM s WHERE Contract = 'Month-to-month'
UNION ALL SELECT 'tenure_lt_12', COUNT(*), COUNT(*) FILTER (WHERE e), COUNT(*) FILTER (WHERE e) / NULLIF(COUNT(*), 0) FROM s WHERE tenure < 12
UNION ALL SELECT 'fiber_optic', COUNT(*), COUNT(*) FILTER (WHERE e), COUNT(*) FILTER (WHERE e) / NULLIF(COUNT(*), 0) FROM s WHERE InternetService = 'Fiber optic'
UNION ALL SELECT 'electronic_check', COUNT(*), COUNT(*) FILTER (WHERE e), COUNT(*) FILTER (WHERE e) / NULLIF(COUNT(*), 0) FROM s WHERE PaymentMethod = 'Electronic check'
"""


def joint_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn estimate for month-to-month fibre subscribers assuming
    independence, its lift, and the observed rate."""
    s = subscribers(spark, data_dir)
    e = F.col("label") == 1
    a = F.col("Contract") == "Month-to-month"
    b = F.col("InternetService") == "Fiber optic"
    agg = s.agg(F.count(F.lit(1)).alias("n"), F.count_if(e).alias("ne"),
                F.count_if(a).alias("na"), F.count_if(a & e).alias("nae"),
                F.count_if(b).alias("nb"), F.count_if(b & e).alias("nbe"),
                F.count_if(a & b).alias("nab"), F.count_if(a & b & e).alias("nabe"))

    def r(x, y):
        return F.try_divide(F.col(x).cast("double"), F.col(y))

    out = agg.select(r("ne", "n").alias("p_e"), r("nae", "na").alias("p_e_a"),
                     r("nbe", "nb").alias("p_e_b"), r("nabe", "nab").alias("observed"))
    out = out.withColumn("joint_estimate", F.try_divide(F.col("p_e_a") * F.col("p_e_b"), F.col("p_e")))
    out = out.withColumn("lift", F.try_divide(F.col("joint_estimate"), F.col("p_e")))
    return out.select("p_e", "p_e_a", "p_e_b", "joint_estimate", "lift", "observed")


JOINT_LIFT_SQL = VALID_SQL + """,
t AS (SELECT e, COALESCE(Contract = 'Month-to-month', FALSE) AS a, COALESCE(InternetService = 'Fiber optic', FALSE) AS b FROM s),
p AS (SELECT AVG(COALESCE(e, FALSE)::INT) AS p_e, AVG(COALESCE(e, FALSE)::INT) FILTER (WHERE a) AS p_e_a,
             AVG(COALESCE(e, FALSE)::INT) FILTER (WHERE b) AS p_e_b, AVG(COALESCE(e, FALSE)::INT) FILTER (WHERE a AND b) AS observed FROM t)
SELECT p_e, p_e_a, p_e_b, p_e_a * p_e_b / NULLIF(p_e, 0) AS joint_estimate,
       p_e_a * p_e_b / NULLIF(p_e * p_e, 0) AS lift, observed FROM p
"""

FEATURES_BY_RATE = ["Contract", "InternetService", "PaymentMethod", "SeniorCitizen",
                    "PaperlessBilling"]


def churn_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate for every level of each of several features."""
    return rate_by_group(subscribers(spark, data_dir), F.col("label") == 1, FEATURES_BY_RATE)


CHURN_RATE_BY_FEATURE_SQL = VALID_SQL + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS level, COUNT(*)::BIGINT AS n, "
    f"COUNT(*) FILTER (WHERE e)::BIGINT AS churned, COUNT(*) FILTER (WHERE e) / COUNT(*) AS rate "
    f"FROM s GROUP BY {f}" for f in FEATURES_BY_RATE)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the categorical columns, from 0 in value order."""
    return C.encode_categories(subscribers(spark, data_dir), CATEGORICAL)


ENCODE_CATEGORIES_SQL = VALID_SQL + ", v AS (" + "\nUNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM s WHERE {c} IS NOT NULL"
    for c in CATEGORICAL) + """)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split by a hash of customerID."""
    return with_split(subscribers(spark, data_dir)).select("customerID", "split")


SPLIT_SQL = """
CASE WHEN CAST(('0x' || substr(md5('42:' || customerID), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
     THEN 'test' ELSE 'train' END"""

TRAIN_TEST_SPLIT_SQL = VALID_SQL + "SELECT customerID, " + SPLIT_SQL + " AS split FROM s"


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    s = with_split(subscribers(spark, data_dir))
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed naive Bayes parameters fitted on the train split, stored as a new
    snapshot for later scoring and read back from it."""
    train, _ = _split(spark, data_dir)
    model = C.naive_bayes_fit(train, "label", CATEGORICAL, NUMERIC)
    return write_snapshot(model, new_folder(spark, "naive-bayes-model"))


NAIVE_BAYES_FIT_SQL = VALID_SQL + """,
t AS (SELECT *, CAST(e AS INTEGER) AS c FROM s WHERE """ + SPLIT_SQL + """ = 'train'),
n AS (SELECT c, COUNT(*) AS nc FROM t GROUP BY c),
v AS (""" + "\nUNION ALL ".join(
    f"SELECT c, '{f}' AS feature, {f} AS value FROM t" for f in CATEGORICAL) + """)
SELECT 'prior' AS kind, c AS class, NULL::VARCHAR AS feature, NULL::VARCHAR AS value,
       nc / (SELECT SUM(nc) FROM n) AS prior, NULL::DOUBLE AS likelihood, NULL::DOUBLE AS mean,
       NULL::DOUBLE AS std FROM n
UNION ALL
SELECT 'categorical', v.c, feature, value, NULL, COUNT(*) / ANY_VALUE(nc), NULL, NULL
FROM v JOIN n USING (c) GROUP BY v.c, feature, value
UNION ALL """ + "\nUNION ALL ".join(
    f"SELECT 'numeric', c, '{f}', NULL, NULL, NULL, AVG({'tc' if f == 'TotalCharges' else f}), "
    f"STDDEV_SAMP({'tc' if f == 'TotalCharges' else f}) FROM t GROUP BY c" for f in NUMERIC)


def scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split(spark, data_dir)
    model = C.naive_bayes_fit(train, "label", CATEGORICAL, NUMERIC)
    return C.naive_bayes_predict(test, model, CATEGORICAL, NUMERIC)


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and predicted class of each test subscriber."""
    return scored_test(spark, data_dir).select(
        "customerID", F.col("label").alias("actual"), "p_churn", F.col("predicted").cast("int"))


def naive_bayes_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix and metrics of the mixed model on the test split."""
    return C.classification_metrics(scored_test(spark, data_dir), "label", "predicted")


def gaussian_nb_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on category codes and numerics, evaluated."""
    s = subscribers(spark, data_dir)
    codes = C.encode_categories(s, CATEGORICAL)
    coded = with_split(C.apply_codes(s, codes, CATEGORICAL))
    feats = [c + "_code" for c in CATEGORICAL] + NUMERIC
    train = coded.where(F.col("split") == "train")
    test = coded.where(F.col("split") == "test")
    pred = C.gaussian_nb(train, test, "label", feats)
    return C.classification_metrics(pred, "label", "predicted")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the mixed model's scores on the test split."""
    return C.roc_curve(scored_test(spark, data_dir), "label", "p_churn")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve, ties counting one half."""
    return C.roc_auc(scored_test(spark, data_dir), "label", "p_churn")


def _with_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_test(spark, data_dir)
    return s.withColumn("ev", D.expected_value(F.col("p_churn"), CLV, SUCCESS, COST))


def expected_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected value of a retention offer for each test subscriber."""
    return _with_ev(spark, data_dir).select("customerID", "p_churn", "ev")


def risk_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, expected loss and gain in four value-by-risk quadrants."""
    return D.risk_value_segments(scored_test(spark, data_dir), "p_churn", "MonthlyCharges",
                                 CLV, SUCCESS, COST)


def budget_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test subscribers the budget reaches, best expected value first."""
    t = D.budget_targets(_with_ev(spark, data_dir), "ev", "customerID", BUDGET, COST)
    return t.select("rank", "customerID", "ev").orderBy("rank")


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, expected profit and high-risk coverage of the campaign."""
    scored = _with_ev(spark, data_dir)
    targets = D.budget_targets(scored, "ev", "customerID", BUDGET, COST)
    return D.campaign_summary(scored, targets, "p_churn", "customerID")


def sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign size and total EV across success, cost and CLV scenarios."""
    return D.sensitivity_grid(scored_test(spark, data_dir), "p_churn", budget=BUDGET)


def churn_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end churn job: clean, split, fit, score, evaluate and target.

    Writes the cleaning report, the model parameters, the test scores, the
    evaluation metrics and the target list under a new folder; returns the
    target list."""
    root = new_folder(spark, "churn_campaign")
    raw = read_table(spark, data_dir, "subscribers")
    clean = subscribers(spark, data_dir)
    spark.createDataFrame([(raw.count() - clean.count(),)], "rows_dropped bigint") \
         .write.parquet(f"{root}/cleaning_report")
    s = with_split(clean)
    model = write_snapshot(C.naive_bayes_fit(s.where(F.col("split") == "train"), "label",
                                             CATEGORICAL, NUMERIC), f"{root}/model")
    scored = C.naive_bayes_predict(s.where(F.col("split") == "test"), model, CATEGORICAL, NUMERIC)
    scored = scored.withColumn("ev", D.expected_value(F.col("p_churn"), CLV, SUCCESS, COST))
    scored = write_snapshot(scored.select("customerID", "label", "p_churn", "predicted", "ev",
                                          "MonthlyCharges"), f"{root}/scores")
    C.classification_metrics(scored, "label", "predicted").write.parquet(f"{root}/metrics")
    targets = D.budget_targets(scored, "ev", "customerID", BUDGET, COST)
    return write_snapshot(targets.select("rank", "customerID", "p_churn", "ev"),
                          f"{root}/targets").orderBy("rank")
