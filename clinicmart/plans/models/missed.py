"""Missed-appointment risk scoring, used to target reminders."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from statistics import median

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    regexp_extract,
    weekday,
    when,
)

from clinicmart.functions.dates import date_of, on_or_after
from clinicmart.functions.text import fold, text_in
from clinicmart.operators.fitting import fit_without_summaries
from clinicmart.operators.joins import lookup_by_foreign_key
from clinicmart.plans.bookings.common import (
    MISSED,
    get_live_bookings,
    with_activity,
    with_hospital,
)
from clinicmart.plans.bookings.online import ONLINE_CHANNEL
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse

# All features are known at booking time.
FEATURES = (
    "activity",
    "hospital",
    "service",
    "online",
    "weekday",
    "start_hour",
    "lead_weeks",
    "lead_log",
)

# Lead time is capped because risk levels off beyond this point.
_LONGEST_LEAD_DAYS = 49
# Candidate L2 regularisation strengths, expressed as an equivalent number of bookings.
_PRIOR_STRENGTHS = (1.0, 10.0, 100.0)
_VALIDATION_MONTHS = 3


def missed_appointment_risk(
    spark: SparkSession,
    source: Source,
    *,
    score_from: date = date(2025, 4, 1),
    output: Output = None
) -> DataFrame:
    """Predict the probability that each booking from ``score_from`` onward is missed, training on earlier bookings.

    ``missed`` is the actual outcome, where known. The logistic regression model is saved under
    ``missed_appointment_model`` and reloaded for scoring. If the training data contains only one class,
    no model is fitted and every booking gets the same risk.
    """
    bookings = _build_features(Warehouse(spark, source))
    in_scoring_period = on_or_after("appointment_at", score_from)
    # Aggregate bookings with identical features and label into one weighted training row.
    history = bookings.filter(~in_scoring_period & isnotnull("missed"))
    is_validation = on_or_after("appointment_at", score_from, _VALIDATION_MONTHS).alias(
        "recent"
    )
    training_df = snapshot(history.groupBy(*FEATURES, "missed", is_validation).count())
    total_count, missed_count = _count_outcomes(training_df)

    scoring_df = bookings.filter(in_scoring_period)
    if missed_count in (0, total_count):
        return scoring_df.select(
            "booking_id",
            "missed",
            lit((missed_count + 1) / (total_count + 2)).alias("risk"),
        )
    model_path = Store(spark, output).next_path("missed_appointment_model")
    _fit_pipeline(training_df, _tune_prior_strength(training_df) / total_count).save(
        model_path
    )
    return (
        PipelineModel.load(model_path)
        .transform(scoring_df)
        .select("booking_id", "missed", _missed_probability().alias("risk"))
    )


def _tune_prior_strength(df: DataFrame) -> float:
    """Return the prior strength with the highest log-likelihood on a validation set of the most recent months."""
    training_df = df.filter(~col("recent"))
    validation_df = df.filter("recent")
    total_count, missed_count = _count_outcomes(training_df)
    if missed_count in (0, total_count) or validation_df.isEmpty():
        return median(_PRIOR_STRENGTHS)

    def log_likelihood(strength: float) -> float:
        likelihood = when(col("missed") == 1, _missed_probability()).otherwise(
            1 - _missed_probability()
        )
        return (
            _fit_pipeline(training_df, strength / total_count)
            .transform(validation_df)
            .agg(F.sum(col("count") * log(likelihood)))
            .first()[0]
        )

    with ThreadPoolExecutor(len(_PRIOR_STRENGTHS)) as pool:
        return max(zip(pool.map(log_likelihood, _PRIOR_STRENGTHS), _PRIOR_STRENGTHS))[1]


def _fit_pipeline(training_df: DataFrame, reg_param: float) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 14
    )
    regression = LogisticRegression(
        labelCol="missed",
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        tol=1e-4,
    )
    return fit_without_summaries(Pipeline(stages=[hasher, regression]), training_df)


def _count_outcomes(training_df: DataFrame) -> tuple[int, int]:
    """Return the total and missed booking counts."""
    return (
        training_df.agg(F.sum("count"), F.sum(col("count") * col("missed")))
        .fillna(0)
        .first()
    )


def _missed_probability() -> Column:
    return vector_to_array(col("probability"))[1]


def _build_features(warehouse: Warehouse) -> DataFrame:
    codes = warehouse.codes
    referrals = warehouse.table("referrals").withColumn(
        "online", text_in("created_by", ONLINE_CHANNEL)
    )
    bookings = lookup_by_foreign_key(
        get_live_bookings(warehouse),
        "referral_id",
        referrals,
        "referral_id",
        online="online",
    )
    bookings = with_hospital(with_activity(bookings, codes), codes)
    bookings = codes.decode(bookings, status="status_code", service="service_code")
    bookings = codes.flag_listed(bookings, "attended_status", "status", "attended")

    appointment_date = date_of("appointment_at")
    lead_days = least(
        greatest(datediff(appointment_date, date_of("created_at")), lit(0)),
        lit(_LONGEST_LEAD_DAYS),
    )
    return bookings.withColumns(
        {
            "missed": when(text_in("status", MISSED), 1).when(col("attended"), 0),
            "activity": fold("activity"),
            "service": fold("service"),
            "weekday": weekday(appointment_date).cast("string"),
            "start_hour": regexp_extract("start_time", r"^(\d\d):", 1),
            "lead_weeks": lead_days / 7,
            "lead_log": log1p(lead_days),
        }
    ).select("booking_id", "appointment_at", "missed", *FEATURES)
