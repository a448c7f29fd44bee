"""Jobs over the rating-model prediction log: evaluation, voting, alerts, trends.

Each logged row holds one model's class probabilities for a location in
the order Inadequate, Requires improvement, Good, Outstanding.  A
*prediction run* is the set of one location's rows whose consecutive
``predicted_at`` differ by at most one second (the models of one scoring
pass); runs are voted by averaging probabilities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.functions.dates import as_date, as_timestamp, lit_date, lit_timestamp, utc_date
from carepipe.functions.ratings import CLASS_ORDER, POOR_RATINGS, current_rating
from carepipe.operators.asof import asof_join
from carepipe.operators.dedupe import latest_per_key
from carepipe.operators.ranking import weight_below
from carepipe.plans.locations import AS_OF, latest_locations
from carepipe.sources.files import read_or_none
from carepipe.sources.tables import Tables

DAY = "2026-12-31"
RUN_GAP_SECONDS = 1.0
N_CLASSES = len(CLASS_ORDER)


def argmax_class(probs: list[Column]) -> Column:
    """Name of the class with the largest probability; ties go to the earlier class."""
    top = F.greatest(*probs)
    expr = None
    for name, p in zip(CLASS_ORDER, probs):
        expr = F.when(p == top, F.lit(name)) if expr is None else expr.when(p == top, F.lit(name))
    return expr


def class_index(c: Column) -> Column:
    """0-based index of a class name in CLASS_ORDER (null when not a class)."""
    expr = None
    for i, name in enumerate(CLASS_ORDER):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr


def _probs(col="class_probabilities"):
    return [F.col(col)[i] for i in range(N_CLASSES)]


def labelled(predictions: DataFrame) -> DataFrame:
    """Rows with a known actual rating and their argmax prediction."""
    return (predictions.where(F.col("actual_rating").isNotNull())
            .withColumn("predicted_rating", argmax_class(_probs())))


# ---------------------------------------------------------------- per-model evaluation

def confusion_matrix(predictions: DataFrame) -> DataFrame:
    return (labelled(predictions).groupBy("model_name", "actual_rating", "predicted_rating")
            .agg(F.count(F.lit(1)).alias("count")))


CONFUSION_MATRIX_SQL = """
WITH p AS (SELECT model_name, actual_rating, class_probabilities AS c,
                  greatest(class_probabilities[1], class_probabilities[2], class_probabilities[3], class_probabilities[4]) AS m
           FROM rating_predictions WHERE actual_rating IS NOT NULL)
SELECT model_name, actual_rating,
       CASE WHEN c[1] = m THEN 'Inadequate' WHEN c[2] = m THEN 'Requires improvement'
            WHEN c[3] = m THEN 'Good' ELSE 'Outstanding' END AS predicted_rating,
       count(*) AS count
FROM p GROUP BY ALL
"""


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Accuracy, macro/weighted P/R/F1 and log loss per model.

    Rows are reduced to a confusion table (models x classes x classes rows)
    plus a log-loss sum; every metric is computed from that small table.
    """
    rows = labelled(predictions)
    idx = class_index(F.col("actual_rating"))
    p_actual = F.when(idx.isNotNull(), F.element_at("class_probabilities", idx + 1))
    rows = rows.withColumn("row_loss", -F.log(F.greatest(p_actual, F.lit(1e-15))))
    cm = (rows.groupBy("model_name", "actual_rating", "predicted_rating")
          .agg(F.count(F.lit(1)).alias("n"), F.sum("row_loss").alias("loss"), F.count("row_loss").alias("n_loss")))
    aggs = [F.sum("n").alias("rows"), F.sum(F.when(F.col("actual_rating") == F.col("predicted_rating"), F.col("n"))
                                           .otherwise(0)).alias("correct"),
            F.sum("loss").alias("loss"), F.sum("n_loss").alias("n_loss")]
    for i, c in enumerate(CLASS_ORDER):
        a, p = F.col("actual_rating") == c, F.col("predicted_rating") == c
        aggs += [F.sum(F.when(a & p, F.col("n")).otherwise(0)).alias(f"tp{i}"),
                 F.sum(F.when(~a & p, F.col("n")).otherwise(0)).alias(f"fp{i}"),
                 F.sum(F.when(a & ~p, F.col("n")).otherwise(0)).alias(f"fn{i}"),
                 F.sum(F.when(a, F.col("n")).otherwise(0)).alias(f"sup{i}")]
    per = cm.groupBy("model_name").agg(*aggs)

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    for i in range(N_CLASSES):
        tp, fp, fn = F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")
        per = (per.withColumn(f"prec{i}", ratio(tp, tp + fp)).withColumn(f"rec{i}", ratio(tp, tp + fn)))
        per = per.withColumn(f"f1{i}", ratio(2 * F.col(f"prec{i}") * F.col(f"rec{i}"),
                                             F.col(f"prec{i}") + F.col(f"rec{i}")))
    support = sum(F.col(f"sup{i}") for i in range(N_CLASSES))
    return per.select(
        "model_name", "rows",
        (F.col("correct") / F.col("rows")).alias("accuracy"),
        (sum(F.col(f"prec{i}") for i in range(N_CLASSES)) / N_CLASSES).alias("macro_precision"),
        (sum(F.col(f"rec{i}") for i in range(N_CLASSES)) / N_CLASSES).alias("macro_recall"),
        (sum(F.col(f"f1{i}") for i in range(N_CLASSES)) / N_CLASSES).alias("macro_f1"),
        ratio(sum(F.col(f"f1{i}") * F.col(f"sup{i}") for i in range(N_CLASSES)), support).alias("weighted_f1"),
        F.try_divide(F.col("loss"), F.col("n_loss").cast("double")).alias("log_loss"),
        *[F.col(f"rec{i}") for i in range(N_CLASSES)])


def _classification_metrics_sql(select_tail: str) -> str:
    per_class = []
    for i, c in enumerate(CLASS_ORDER):
        per_class.append(f"""
  count(*) FILTER (WHERE actual_rating = '{c}' AND predicted_rating = '{c}') AS tp{i},
  count(*) FILTER (WHERE actual_rating <> '{c}' AND predicted_rating = '{c}') AS fp{i},
  count(*) FILTER (WHERE actual_rating = '{c}' AND predicted_rating <> '{c}') AS fn{i},
  count(*) FILTER (WHERE actual_rating = '{c}') AS sup{i}""")
    metrics = []
    for i in range(N_CLASSES):
        metrics.append(f"""
  coalesce(tp{i}::DOUBLE / nullif(tp{i} + fp{i}, 0), 0) AS prec{i},
  coalesce(tp{i}::DOUBLE / nullif(tp{i} + fn{i}, 0), 0) AS rec{i}""")
    f1 = ", ".join(f"coalesce(2 * prec{i} * rec{i} / nullif(prec{i} + rec{i}, 0), 0) AS f1{i}" for i in range(N_CLASSES))
    return f"""
WITH p AS (SELECT model_name, actual_rating, class_probabilities AS c,
                  greatest(class_probabilities[1], class_probabilities[2], class_probabilities[3], class_probabilities[4]) AS m
           FROM rating_predictions WHERE actual_rating IS NOT NULL),
q AS (SELECT model_name, actual_rating,
             CASE WHEN c[1] = m THEN 'Inadequate' WHEN c[2] = m THEN 'Requires improvement'
                  WHEN c[3] = m THEN 'Good' ELSE 'Outstanding' END AS predicted_rating,
             -ln(greatest(CASE actual_rating WHEN 'Inadequate' THEN c[1] WHEN 'Requires improvement' THEN c[2]
                               WHEN 'Good' THEN c[3] WHEN 'Outstanding' THEN c[4] END, 1e-15)) AS loss
      FROM p),
a AS (SELECT model_name, count(*) AS rows, count(*) FILTER (WHERE actual_rating = predicted_rating) AS correct,
             avg(loss) AS log_loss, {','.join(per_class)}
      FROM q GROUP BY model_name),
b AS (SELECT *, {','.join(metrics)} FROM a),
c AS (SELECT *, {f1} FROM b)
{select_tail}
"""


CLASSIFICATION_METRICS_SQL = _classification_metrics_sql("""
SELECT model_name, rows, correct::DOUBLE / rows AS accuracy,
       (prec0 + prec1 + prec2 + prec3) / 4 AS macro_precision,
       (rec0 + rec1 + rec2 + rec3) / 4 AS macro_recall,
       (f10 + f11 + f12 + f13) / 4 AS macro_f1,
       coalesce((f10 * sup0 + f11 * sup1 + f12 * sup2 + f13 * sup3) / nullif(sup0 + sup1 + sup2 + sup3, 0), 0) AS weighted_f1,
       log_loss
FROM c
""")

CLASSIFICATION_COLUMNS = ["model_name", "rows", "accuracy", "macro_precision", "macro_recall", "macro_f1",
                          "weighted_f1", "log_loss"]


def deploy_gate(predictions: DataFrame) -> DataFrame:
    m = classification_metrics(predictions)
    min_recall = F.least(*[F.col(f"rec{i}") for i in range(N_CLASSES)])
    # one row per model: ordering it is trivial work
    best = m.orderBy(F.desc("macro_f1"), F.asc("model_name")).limit(1)
    return best.select(F.col("model_name").alias("best_model"), "macro_f1", "accuracy",
                       min_recall.alias("min_recall"),
                       ((F.col("accuracy") > 0.7) & (min_recall > 0.5)).alias("deploy"))


DEPLOY_GATE_SQL = _classification_metrics_sql("""
SELECT model_name AS best_model, (f10 + f11 + f12 + f13) / 4 AS macro_f1, correct::DOUBLE / rows AS accuracy,
       least(rec0, rec1, rec2, rec3) AS min_recall,
       correct::DOUBLE / rows > 0.7 AND least(rec0, rec1, rec2, rec3) > 0.5 AS deploy
FROM c ORDER BY (f10 + f11 + f12 + f13) / 4 DESC, model_name ASC LIMIT 1
""")


def _at_risk_scored(predictions: DataFrame) -> DataFrame:
    return (predictions.where(F.col("actual_rating").isNotNull())
            .select("model_name",
                    (F.col("class_probabilities")[0] + F.col("class_probabilities")[1]).alias("score"),
                    F.col("actual_rating").isin(*POOR_RATINGS).alias("positive")))


def _score_counts(scored: DataFrame, group: str = "model_name") -> DataFrame:
    return (scored.groupBy(group, "score")
            .agg(F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg")))


def roc_auc_by_group(scored: DataFrame, group: str = "model_name") -> DataFrame:
    """ROC AUC per group of (score, positive) rows; ties count half."""
    counts = weight_below(_score_counts(scored, group), [group], "score", ["pos", "neg"])
    return (counts.groupBy(group)
            .agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                 F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_pairs"))
            .select(group, "positives", "negatives",
                    F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                           F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives")))
                    .alias("roc_auc")))


def at_risk_auc(predictions: DataFrame) -> DataFrame:
    return roc_auc_by_group(_at_risk_scored(predictions))


AT_RISK_AUC_SQL = """
WITH s AS (SELECT model_name, class_probabilities[1] + class_probabilities[2] AS score,
                  actual_rating IN ('Inadequate', 'Requires improvement') AS positive
           FROM rating_predictions WHERE actual_rating IS NOT NULL),
t AS (SELECT model_name, count(*) FILTER (WHERE positive) AS positives, count(*) FILTER (WHERE NOT positive) AS negatives
      FROM s GROUP BY model_name),
pairs AS (SELECT p.model_name, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
          FROM s p JOIN s n ON p.model_name = n.model_name AND p.positive AND NOT n.positive
          GROUP BY p.model_name)
SELECT t.model_name, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(w, 0) / (positives * negatives) END AS roc_auc
FROM t LEFT JOIN pairs USING (model_name)
"""


def best_f1_by_group(scored: DataFrame, group: str = "model_name") -> DataFrame:
    """Per group the threshold (a distinct score; positive when score >= t) with the largest F1."""
    counts = weight_below(_score_counts(scored, group), [group], "score", ["pos", "neg"])
    tot = counts.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    c = counts.join(tot, group)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    c = (c.withColumn("precision", F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0)))
         .withColumn("recall", F.coalesce(F.try_divide(tp.cast("double"), F.col("P").cast("double")), F.lit(0.0))))
    c = c.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                   F.col("precision") + F.col("recall")), F.lit(0.0)))
    best = (c.where(F.col("P") > 0).groupBy(group)
            .agg(F.max_by(F.struct("score", "precision", "recall", "f1"),
                          F.struct(F.col("f1"), -F.col("score"))).alias("b")))
    return best.select(group, F.col("b.score").alias("threshold"), F.col("b.precision").alias("precision"),
                       F.col("b.recall").alias("recall"), F.col("b.f1").alias("f1"))


def best_f1_threshold(predictions: DataFrame) -> DataFrame:
    return best_f1_by_group(_at_risk_scored(predictions))


BEST_F1_THRESHOLD_SQL = """
WITH s AS (SELECT model_name, class_probabilities[1] + class_probabilities[2] AS score,
                  actual_rating IN ('Inadequate', 'Requires improvement') AS positive
           FROM rating_predictions WHERE actual_rating IS NOT NULL),
t AS (SELECT DISTINCT model_name, score AS threshold FROM s),
m AS (SELECT t.model_name, t.threshold,
             count(*) FILTER (WHERE s.positive AND s.score >= t.threshold) AS tp,
             count(*) FILTER (WHERE NOT s.positive AND s.score >= t.threshold) AS fp,
             count(*) FILTER (WHERE s.positive) AS p
      FROM t JOIN s USING (model_name) GROUP BY ALL),
r AS (SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp::DOUBLE / nullif(p, 0), 0) AS recall FROM m WHERE p > 0),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM r)
SELECT model_name, threshold, precision, recall, f1 FROM f
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold ASC) = 1
"""


# ---------------------------------------------------------------- runs and votes

def prediction_runs(predictions: DataFrame, gap_seconds: float = RUN_GAP_SECONDS) -> DataFrame:
    """Tag every prediction row with ``run_start`` of its run.

    A row starts a run when the previous row of its location is more than
    ``gap_seconds`` earlier.  The ordered scan is cut into (location, day)
    pieces so a busy location is spread over many tasks:

    * the previous row of a day's first row is the last row of the
      location's previous day with data (a table of one row per
      location-day, windowed per location);
    * rows of a run that started on an earlier day take that day's last
      run start as carry-in (same small table).
    """
    gap_us = int(gap_seconds * 1_000_000)
    p = predictions.withColumn("_day", F.to_date("predicted_at"))
    by_loc_day = Window.partitionBy("location_id", "_day").orderBy("predicted_at", "prediction_id")
    days = Window.partitionBy("location_id").orderBy("_day")

    day_last = (p.groupBy("location_id", "_day").agg(F.max("predicted_at").alias("_day_last"))
                .withColumn("_prev_day_last", F.lag("_day_last").over(days)).drop("_day_last"))
    p = p.join(day_last, ["location_id", "_day"])
    prev = F.coalesce(F.lag("predicted_at").over(by_loc_day), F.col("_prev_day_last"))
    p = p.withColumn("_start", F.when(prev.isNull() | (F.unix_micros("predicted_at") - F.unix_micros(prev) > gap_us),
                                      F.col("predicted_at")))
    running = by_loc_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumn("_run_in_day", F.last("_start", ignorenulls=True).over(running))

    before = days.rowsBetween(Window.unboundedPreceding, -1)
    carry = (p.groupBy("location_id", "_day").agg(F.max("_start").alias("_day_last_start"))
             .withColumn("_carry", F.last("_day_last_start", ignorenulls=True).over(before))
             .drop("_day_last_start"))
    return (p.join(carry, ["location_id", "_day"])
            .withColumn("run_start", F.coalesce("_run_in_day", "_carry"))
            .drop("_day", "_prev_day_last", "_start", "_run_in_day", "_carry"))


LONGEST_RUN = dt.timedelta(hours=1)  # a run takes a few seconds


def logged_around(predictions: DataFrame, first_day, last_day) -> DataFrame:
    """The part of the log that can hold runs which start between two days, both included; the scan skips the rest."""
    start, end = as_timestamp(as_date(first_day)), as_timestamp(as_date(last_day)) + dt.timedelta(days=1)
    return predictions.where((F.col("predicted_at") >= lit_timestamp(start - LONGEST_RUN)) & (F.col("predicted_at") < lit_timestamp(end + LONGEST_RUN)))


def rating_vote_predictions(predictions: DataFrame) -> DataFrame:
    runs = prediction_runs(predictions)
    probs = _probs()
    voted = (runs.groupBy("location_id", "run_start")
             .agg(F.count(F.lit(1)).cast("int").alias("models"),
                  *[F.avg(p).alias(f"_p{i}") for i, p in enumerate(probs)],
                  F.max("actual_rating").alias("actual_rating")))
    means = [F.col(f"_p{i}") for i in range(N_CLASSES)]
    return voted.select(
        "location_id", "run_start", "models", F.array(*means).alias("probabilities"),
        argmax_class(means).alias("predicted_rating"), F.greatest(*means).alias("confidence"),
        F.when(F.greatest(*means) >= 0.8, "High").when(F.greatest(*means) >= 0.6, "Medium").otherwise("Low")
        .alias("confidence_level"),
        (means[0] + means[1]).alias("at_risk_probability"), "actual_rating")


RUNS_SQL = """
runs_rows AS (
  SELECT *, CASE WHEN lag(predicted_at) OVER w IS NULL
                   OR epoch_us(predicted_at) - epoch_us(lag(predicted_at) OVER w) > 1000000 THEN predicted_at END AS s
  FROM rating_predictions WINDOW w AS (PARTITION BY location_id ORDER BY predicted_at, prediction_id)),
runs_tagged AS (
  SELECT *, last_value(s IGNORE NULLS) OVER (PARTITION BY location_id ORDER BY predicted_at, prediction_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM runs_rows),
runs AS (
  SELECT location_id, run_start, count(*)::INTEGER AS models,
         avg(class_probabilities[1]) AS p0, avg(class_probabilities[2]) AS p1,
         avg(class_probabilities[3]) AS p2, avg(class_probabilities[4]) AS p3,
         max(actual_rating) AS actual_rating
  FROM runs_tagged GROUP BY location_id, run_start),
voted AS (
  SELECT *, greatest(p0, p1, p2, p3) AS confidence,
         CASE WHEN p0 = greatest(p0, p1, p2, p3) THEN 'Inadequate' WHEN p1 = greatest(p0, p1, p2, p3) THEN 'Requires improvement'
              WHEN p2 = greatest(p0, p1, p2, p3) THEN 'Good' ELSE 'Outstanding' END AS predicted_rating,
         p0 + p1 AS at_risk_probability
  FROM runs)"""

RATING_VOTE_PREDICTIONS_SQL = f"""
WITH {RUNS_SQL}
SELECT location_id, run_start, models, [p0, p1, p2, p3] AS probabilities, predicted_rating, confidence,
       CASE WHEN confidence >= 0.8 THEN 'High' WHEN confidence >= 0.6 THEN 'Medium' ELSE 'Low' END AS confidence_level,
       at_risk_probability, actual_rating
FROM voted
"""


def prediction_accuracy_daily(predictions: DataFrame) -> DataFrame:
    votes = rating_vote_predictions(predictions).where(F.col("actual_rating").isNotNull())
    daily = (votes.groupBy(utc_date("run_start").alias("day"))
             .agg(F.count(F.lit(1)).alias("evaluated"),
                  F.count_if(F.col("predicted_rating") == F.col("actual_rating")).alias("correct"))
             .withColumn("accuracy", F.col("correct") / F.col("evaluated")))
    # one row per day: the rolling window runs over a tiny table
    week = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7d_accuracy", F.avg("accuracy").over(week))


PREDICTION_ACCURACY_DAILY_SQL = f"""
WITH {RUNS_SQL},
d AS (SELECT {S.utc_date('run_start')} AS day, count(*) AS evaluated,
             count(*) FILTER (WHERE predicted_rating = actual_rating) AS correct
      FROM voted WHERE actual_rating IS NOT NULL GROUP BY 1),
a AS (SELECT *, correct::DOUBLE / evaluated AS accuracy FROM d)
SELECT day, evaluated, correct, accuracy,
       avg(accuracy) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS rolling_7d_accuracy
FROM a
"""


def _alert_level(p: Column) -> Column:
    return (F.when(p >= 0.8, "CRITICAL").when(p >= 0.6, "HIGH").when(p >= 0.4, "MEDIUM"))


def high_risk_alerts(predictions: DataFrame, snapshots: DataFrame, providers: DataFrame,
                     day=DAY, top: int = 20) -> DataFrame:
    nxt = as_date(day) + dt.timedelta(days=1)
    votes = (rating_vote_predictions(logged_around(predictions, day, day))
             .where((F.col("run_start") >= lit_timestamp(as_date(day))) & (F.col("run_start") < lit_timestamp(nxt)))
             .withColumn("alert_level", _alert_level(F.col("at_risk_probability")))
             .where(F.col("alert_level").isin("CRITICAL", "HIGH")))
    locs = latest_locations(snapshots, ["name", "providerId"]).select(
        F.col("locationId").alias("location_id"), F.col("name").alias("location_name"),
        F.col("providerId").alias("provider_id"))
    provs = latest_per_key(providers, ["providerId"], ["ingestion_timestamp"], ["name"]).select(
        F.col("providerId").alias("provider_id"), F.col("name").alias("provider_name"))
    joined = votes.join(locs, "location_id").join(provs, "provider_id")
    order = [F.desc("at_risk_probability"), F.asc("location_id"), F.asc("run_start")]
    # top-k: TakeOrderedAndProject keeps k rows per partition, then k overall
    top_rows = joined.orderBy(*order).limit(top)
    rank = F.row_number().over(Window.orderBy(*order))
    return top_rows.select(rank.cast("int").alias("alert_rank"), "location_id", "run_start", "location_name",
                           "provider_id", "provider_name", "at_risk_probability", "alert_level")


HIGH_RISK_ALERTS_SQL = f"""
WITH {RUNS_SQL},
{S.LATEST_LOCATIONS},
prov AS (SELECT * FROM provider_registry
         QUALIFY row_number() OVER (PARTITION BY providerId ORDER BY ingestion_timestamp DESC) = 1),
a AS (SELECT *, CASE WHEN at_risk_probability >= 0.8 THEN 'CRITICAL' WHEN at_risk_probability >= 0.6 THEN 'HIGH' END AS alert_level
      FROM voted WHERE {S.utc_date('run_start')} = DATE '{DAY}'),
j AS (SELECT a.location_id, a.run_start, l.name AS location_name, l.providerId AS provider_id, p.name AS provider_name,
             a.at_risk_probability, a.alert_level
      FROM a JOIN latest l ON l.locationId = a.location_id JOIN prov p ON p.providerId = l.providerId
      WHERE a.alert_level IS NOT NULL)
SELECT (row_number() OVER (ORDER BY at_risk_probability DESC, location_id, run_start))::INTEGER AS alert_rank, *
FROM j ORDER BY alert_rank LIMIT 20
"""


def write_high_risk_alerts(spark, predictions: DataFrame, snapshots: DataFrame, providers: DataFrame,
                           path: str, day=DAY) -> int:
    """Replace the day's rows of the high-risk table (partitioned by alert day); returns rows written."""
    alerts = high_risk_alerts(predictions, snapshots, providers, day).withColumn("alert_day", lit_date(day))
    alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("alert_day").parquet(path)
    return spark.read.parquet(path).where(F.col("alert_day") == lit_date(day)).count()


def rating_trend_direction(predictions: DataFrame) -> DataFrame:
    votes = rating_vote_predictions(predictions).select(
        "location_id", "run_start", "predicted_rating", class_index(F.col("predicted_rating")).alias("idx"))
    # row_number <= 2 lets Spark keep two rows per location before the shuffle
    last_two = (votes.withColumn("rn", F.row_number().over(
        Window.partitionBy("location_id").orderBy(F.desc("run_start"))))
        .where(F.col("rn") <= 2))
    pivot = (last_two.groupBy("location_id")
             .agg(F.max(F.when(F.col("rn") == 1, F.col("predicted_rating"))).alias("latest_rating"),
                  F.max(F.when(F.col("rn") == 2, F.col("predicted_rating"))).alias("previous_rating"),
                  F.max(F.when(F.col("rn") == 1, F.col("idx"))).alias("i1"),
                  F.max(F.when(F.col("rn") == 2, F.col("idx"))).alias("i2"),
                  F.count(F.lit(1)).alias("n")))
    trend = (F.when(F.col("n") < 2, F.lit(None).cast("string"))
             .when(F.col("i1") > F.col("i2"), "improving").when(F.col("i1") < F.col("i2"), "declining")
             .otherwise("stable"))
    return pivot.select("location_id", "latest_rating", "previous_rating", trend.alias("trend"))


RATING_TREND_DIRECTION_SQL = f"""
WITH {RUNS_SQL},
r AS (SELECT location_id, predicted_rating,
             CASE predicted_rating WHEN 'Inadequate' THEN 1 WHEN 'Requires improvement' THEN 2 WHEN 'Good' THEN 3
                  WHEN 'Outstanding' THEN 4 END AS idx,
             row_number() OVER (PARTITION BY location_id ORDER BY run_start DESC) AS rn,
             count(*) OVER (PARTITION BY location_id) AS n
      FROM voted)
SELECT a.location_id, a.predicted_rating AS latest_rating, b.predicted_rating AS previous_rating,
       CASE WHEN b.location_id IS NULL THEN NULL WHEN a.idx > b.idx THEN 'improving'
            WHEN a.idx < b.idx THEN 'declining' ELSE 'stable' END AS trend
FROM r a LEFT JOIN r b ON a.location_id = b.location_id AND b.rn = 2
WHERE a.rn = 1
"""


def archive_old_predictions(predictions: DataFrame, as_of=AS_OF, days: int = 90):
    """(archived, kept) halves of the prediction table; a disjoint cover of it."""
    cutoff = lit_timestamp(as_date(as_of) - dt.timedelta(days=days))
    old = F.col("predicted_at") < cutoff
    return predictions.where(old), predictions.where(~old)


def archived_predictions(predictions: DataFrame, as_of=AS_OF) -> DataFrame:
    archived, _ = archive_old_predictions(predictions, as_of)
    return archived.select("prediction_id", "location_id", "model_name", "predicted_at")


ARCHIVE_OLD_PREDICTIONS_SQL = f"""
SELECT prediction_id, location_id, model_name, predicted_at FROM rating_predictions
WHERE predicted_at < TIMESTAMPTZ '{AS_OF} 00:00:00+00' - INTERVAL 90 DAY
"""


def move_to_archive(spark, live_path: str, archive_path: str, staging_path: str, as_of=AS_OF) -> dict:
    """Append archived predictions to ``archive_path`` and rewrite the live table without them.

    The kept rows are first written to ``staging_path`` (a fresh folder on
    shared storage) and then become the live table, so the live table is
    never read and overwritten in the same plan.  After a stop between the
    writes a new run archives only what the archive lacks.
    """
    live = spark.read.parquet(live_path)
    archived, kept = archive_old_predictions(live, as_of)
    archive = read_or_none(spark, archive_path)
    if archive is not None:
        archived = archived.join(archive.select("prediction_id"), "prediction_id", "left_anti").select(*live.columns)
    archived.write.mode("append").parquet(archive_path)
    kept.write.mode("overwrite").parquet(staging_path)
    spark.read.parquet(staging_path).write.mode("overwrite").parquet(live_path)
    return {"archived": spark.read.parquet(archive_path).count(), "live": spark.read.parquet(live_path).count()}


def point_in_time_features(predictions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each prediction with the location facts as known at prediction time."""
    left = predictions.select("prediction_id", "location_id", "predicted_at")
    right = snapshots.select(F.col("locationId").alias("location_id"), "ingestion_timestamp", "numberOfBeds",
                             current_rating("overall").alias("overall_rating"), "region")
    joined = asof_join(left, right, "location_id", "predicted_at", "ingestion_timestamp",
                       ["numberOfBeds", "overall_rating", "region"])
    return joined.select("prediction_id", "location_id", F.col("ingestion_timestamp").alias("feature_time"),
                         F.col("numberOfBeds").alias("number_of_beds"), "overall_rating", "region")


POINT_IN_TIME_FEATURES_SQL = """
SELECT p.prediction_id, p.location_id, s.ingestion_timestamp AS feature_time, s.numberOfBeds AS number_of_beds,
       s.currentRatings.overall.rating AS overall_rating, s.region
FROM rating_predictions p
ASOF LEFT JOIN location_snapshots s ON s.locationId = p.location_id AND s.ingestion_timestamp <= p.predicted_at
"""


# ---------------------------------------------------------------- runners

def run_classification_metrics(spark, tables_dir):
    return classification_metrics(Tables(spark, tables_dir).rating_predictions).select(*CLASSIFICATION_COLUMNS)


def run_confusion_matrix(spark, tables_dir):
    return confusion_matrix(Tables(spark, tables_dir).rating_predictions)


def run_deploy_gate(spark, tables_dir):
    return deploy_gate(Tables(spark, tables_dir).rating_predictions)


def run_at_risk_auc(spark, tables_dir):
    return at_risk_auc(Tables(spark, tables_dir).rating_predictions)


def run_best_f1_threshold(spark, tables_dir):
    return best_f1_threshold(Tables(spark, tables_dir).rating_predictions)


def run_rating_vote_predictions(spark, tables_dir):
    return rating_vote_predictions(Tables(spark, tables_dir).rating_predictions)


def run_prediction_accuracy_daily(spark, tables_dir):
    return prediction_accuracy_daily(Tables(spark, tables_dir).rating_predictions)


def run_high_risk_alerts(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return high_risk_alerts(t.rating_predictions, t.location_snapshots, t.provider_registry)


def run_rating_trend_direction(spark, tables_dir):
    return rating_trend_direction(Tables(spark, tables_dir).rating_predictions)


def run_archive_old_predictions(spark, tables_dir):
    return archived_predictions(Tables(spark, tables_dir).rating_predictions)


def run_point_in_time_features(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return point_in_time_features(t.rating_predictions, t.location_snapshots)
