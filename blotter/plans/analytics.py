"""Analytics over cases: crime series, area similarity and clusters, arrest scoring.

* Crime series are connected groups of same-type cases at one area and
  premise on consecutive days. Because links only join dates at most one day
  apart, a series is an island of consecutive days; islands are found over
  the distinct (area, crime, premise, day) rows, so the window per key holds
  one row per day, never one row per case.
* Area vectors are built from aggregated counts; the pairwise similarity
  joins those small vectors on the crime code.
* Clustering and the arrest model use Spark ML on aggregated or per-case
  feature rows; target encodings are small per-code aggregates.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.aggregates import join_lookup
from blotter.operators.materialize import checkpointed, spread, stored
from blotter.plans.cases import latest_case_versions
from blotter.schema import ARREST_CODES
from blotter.sources.tables import Tables

SERIES_KEY = ["area_id", "crime_id", "premis_id"]


def crime_series_linking(cases: DataFrame, max_gap_days: int = 1) -> DataFrame:
    """Cases in series of at least two, with the series' id, size and date span."""
    linkable = cases.where(
        F.col("area_id").isNotNull() & F.col("crime_id").isNotNull()
        & F.col("premis_id").isNotNull() & F.col("date_occured").isNotNull()
    )
    days = linkable.groupBy(*SERIES_KEY, "date_occured").agg(
        F.count(F.lit(1)).alias("n"), F.min("case_id").alias("first_case")
    )
    order = Window.partitionBy(*SERIES_KEY).orderBy("date_occured")
    gap = F.datediff(F.col("date_occured"), F.lag("date_occured").over(order))
    starts = days.withColumn("__start", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    islands = starts.withColumn(
        "island", F.sum("__start").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    series = islands.groupBy(*SERIES_KEY, "island").agg(
        F.min("first_case").alias("series_id"),
        F.sum("n").alias("series_size"),
        F.min("date_occured").alias("first_date"),
        F.max("date_occured").alias("last_date"),
    ).where(F.col("series_size") >= 2)
    day_series = islands.select(*SERIES_KEY, "island", "date_occured").join(series, [*SERIES_KEY, "island"])
    members = linkable.select("case_id", *SERIES_KEY, "date_occured").join(
        day_series, [*SERIES_KEY, "date_occured"]
    )
    return members.select(
        "case_id", "series_id", F.col("series_size").cast("long"), "first_date", "last_date"
    )


def area_crime_vectors(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """(Area, crime_id, n): cases per area label and crime code (codes unchecked)."""
    keyed = incidents.where(F.col("crime_id").isNotNull()).groupBy("area_id", "crime_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    labelled = join_lookup(keyed, areas, "area_id", "area_id", "Area")
    return labelled.groupBy("Area", "crime_id").agg(F.sum("n").alias("n"))


def area_crime_mix_similarity(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Cosine similarity of the crime-code count vectors of every pair of area labels."""
    vec = area_crime_vectors(incidents, areas)
    norms = vec.groupBy("Area").agg(F.sqrt(F.sum(F.col("n").cast("double") * F.col("n"))).alias("norm"))
    a = vec.select(F.col("Area").alias("Area_a"), "crime_id", F.col("n").alias("na"))
    b = vec.select(F.col("Area").alias("Area_b"), "crime_id", F.col("n").alias("nb"))
    dots = (
        a.join(b, "crime_id").where(F.col("Area_a") < F.col("Area_b"))
        .groupBy("Area_a", "Area_b").agg(F.sum(F.col("na").cast("double") * F.col("nb")).alias("dot"))
    )
    # Every pair of area labels, also those sharing no crime code. Area labels
    # come from a fixed-size lookup, so the pair list is small.
    labels = norms.agg(F.array_sort(F.collect_list("Area")).alias("L"))

    def pairs_from(i):
        # The i-th label paired with every label after it in sorted order.
        return F.transform(
            F.slice("L", i + 2, F.size("L")),
            lambda other: F.struct(F.col("L")[i].alias("Area_a"), other.alias("Area_b")),
        )

    pairs = labels.select(
        F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.size("L") - 1), pairs_from))).alias("p")
    ).select("p.Area_a", "p.Area_b")
    na = norms.select(F.col("Area").alias("Area_a"), F.col("norm").alias("norm_a"))
    nb = norms.select(F.col("Area").alias("Area_b"), F.col("norm").alias("norm_b"))
    return (
        pairs.join(dots, ["Area_a", "Area_b"], "left").join(na, "Area_a").join(nb, "Area_b")
        .select(
            "Area_a", "Area_b",
            (F.coalesce(F.col("dot"), F.lit(0)) / (F.col("norm_a") * F.col("norm_b"))).alias("cosine"),
        )
    )


def area_crime_mix_clusters(incidents: DataFrame, areas: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of areas by their crime-type mix (shares of cases per crime code)."""
    vec = area_crime_vectors(incidents, areas)
    wide = vec.groupBy("Area").pivot("crime_id").agg(F.first("n")).na.fill(0)
    code_cols = [c for c in wide.columns if c != "Area"]
    assembled = VectorAssembler(inputCols=code_cols, outputCol="counts").transform(
        wide.select("Area", *[F.col(f"`{c}`").cast("double").alias(c) for c in code_cols])
    )
    # K-means passes over its input once per iteration: materialize it once.
    shares = checkpointed(Normalizer(inputCol="counts", outputCol="mix", p=1.0).transform(assembled))
    n_areas = shares.count()
    model = KMeans(featuresCol="mix", k=max(1, min(k, n_areas)), seed=seed, predictionCol="cluster").fit(shares)
    totals = vec.groupBy("Area").agg(F.sum("n").alias("cases"))
    return model.transform(shares).select("Area", F.col("cluster").cast("int")).join(totals, "Area")


ENCODED = ["crime_id", "area_id", "premis_id", "Weapon_used_id", "victim_descent_id", "victim_sex"]


def _encode(train: DataFrame, col: str, prior: float, weight: float = 20.0) -> DataFrame:
    """Smoothed training arrest rate per value of ``col`` (a small per-code aggregate)."""
    return train.groupBy(col).agg(
        ((F.sum("label") + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias(f"rate_{col}")
    )


def arrest_outcome_model(cases: DataFrame, case_statuses: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Train on cases with case_id mod 5 != 0 and score the others with an arrest probability.

    Cases are current versions whose status is a known code; the label is an
    arrest status. Features are smoothed training arrest rates per crime,
    area, premise, weapon, descent and sex (as logits), weapon presence and
    age, fed to a logistic regression.
    """
    known = case_statuses.select(F.col("status_id").alias("case_status_id"))
    # The labelled cases feed every encoding and the features: materialize once.
    labelled = stored(cases.join(known, "case_status_id", "left_semi").withColumn(
        "label", F.col("case_status_id").isin(*ARREST_CODES).cast("int")
    ), "labelled_cases")
    holdout = F.pmod(F.col("case_id"), F.lit(holdout_mod)) == 0
    train = labelled.where(~holdout)
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    scored = labelled
    for col in ENCODED:
        rates = _encode(train, col, prior)
        scored = scored.join(rates, scored[col].eqNullSafe(rates[col]), "left").drop(rates[col])
    eps = 1e-4

    def logit(c):
        p = F.least(F.greatest(F.coalesce(F.col(c), F.lit(prior)), F.lit(eps)), F.lit(1 - eps))
        return F.log(p / (1 - p))

    features = scored.select(
        "case_id", "label", holdout.alias("holdout"),
        *[logit(f"rate_{c}").alias(f"x_{c}") for c in ENCODED],
        F.col("Weapon_used_id").isNotNull().cast("double").alias("x_weapon"),
        F.coalesce(F.col("victim_age"), F.lit(-1)).cast("double").alias("x_age"),
    )
    inputs = [c for c in features.columns if c.startswith("x_")]
    # The optimizer passes over the training rows once per iteration:
    # materialize the feature rows once instead of recomputing their joins, in
    # parts of bounded size, as each task of an iteration reads a whole part.
    features = spread(features, labelled.count(), "case_id")
    assembled = checkpointed(VectorAssembler(inputCols=inputs, outputCol="features").transform(features))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4).fit(
        assembled.where(~F.col("holdout"))
    )
    out = model.transform(assembled.where(F.col("holdout")))
    return out.select(
        "case_id", F.col("label").cast("int"), vector_to_array("probability")[1].alias("probability")
    )


def crime_rate_baseline(cases: DataFrame, case_statuses: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """The simple score to beat: the training arrest rate of the case's crime code."""
    known = case_statuses.select(F.col("status_id").alias("case_status_id"))
    labelled = cases.join(known, "case_status_id", "left_semi").withColumn(
        "label", F.col("case_status_id").isin(*ARREST_CODES).cast("int")
    )
    holdout = F.pmod(F.col("case_id"), F.lit(holdout_mod)) == 0
    train = labelled.where(~holdout)
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    rates = train.groupBy("crime_id").agg(F.avg("label").alias("rate"))
    test = labelled.where(holdout)
    return test.join(rates, test["crime_id"].eqNullSafe(rates["crime_id"]), "left").select(
        "case_id", "label", F.coalesce("rate", F.lit(prior)).alias("probability")
    )


def roc_auc(scored: DataFrame) -> float:
    """Exact area under the ROC curve of ``probability`` against ``label`` (distributed)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(scored.select(F.col("probability").cast("double"), F.col("label").cast("double")))


# Entry points over a folder of stored tables.

def run_crime_series_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_series_linking(latest_case_versions(Tables(spark, tables_dir).incidents))


def run_area_crime_mix_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return area_crime_mix_similarity(t.incidents, t.areas)


def run_area_crime_mix_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return area_crime_mix_clusters(t.incidents, t.areas)


def run_arrest_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return arrest_outcome_model(latest_case_versions(t.incidents), t.case_statuses)
