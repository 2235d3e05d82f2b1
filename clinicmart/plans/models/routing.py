"""Text classification for routing new internal requests to teams."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

from clinicmart.functions.dates import on_or_after
from clinicmart.functions.text import fold_columns
from clinicmart.operators.fitting import fit_without_summaries
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse


def request_team_routing(
    spark: SparkSession,
    source: Source,
    *,
    score_from: date = date(2025, 6, 2),
    output: Output = None
) -> DataFrame:
    """Predict the team for each request from ``score_from`` onward, using its comments, type and reason.

    ``team`` is the actual team. Naive Bayes is trained on earlier requests in one pass over the comments. The
    model is saved under ``request_routing_model`` and reloaded for scoring.
    """
    warehouse = Warehouse(spark, source)
    requests = warehouse.codes.decode(
        warehouse.table("internal_requests"), team="team_code"
    )
    requests = requests.select(
        "request_id",
        "recorded_at",
        *fold_columns("team"),
        _extract_terms().alias("terms")
    )
    in_scoring_period = on_or_after("recorded_at", score_from)
    training_df = requests.filter(
        ~in_scoring_period & isnotnull("team")
    ).withColumnRenamed("team", "known_team")

    scoring_df = requests.filter(in_scoring_period)
    predicted_team = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if not training_df.isEmpty():
        stages = [
            StringIndexer(
                inputCol="known_team", outputCol="label", stringOrderType="alphabetAsc"
            ),
            # Use binary term frequencies so that long comments do not dominate.
            HashingTF(
                inputCol="terms", outputCol="features", binary=True, numFeatures=1 << 15
            ),
            NaiveBayes(smoothing=0.02),
        ]
        model_path = Store(spark, output).next_path("request_routing_model")
        fit_without_summaries(Pipeline(stages=stages), training_df).save(model_path)
        model = PipelineModel.load(model_path)
        scoring_df = model.transform(scoring_df)
        predicted_team = get(lit(model.stages[0].labels), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    return scoring_df.select(
        "request_id",
        "team",
        predicted_team.alias("predicted_team"),
        confidence.alias("confidence"),
    )


def _extract_terms() -> Column:
    # Uppercase first so that letters such as sharp s (U+00DF) match their uppercase form.
    text = lower(upper(coalesce("comments", lit(""))))
    code_terms = [
        concat_ws("=", lit(name), name) for name in ("type_code", "reason_code")
    ]
    return concat(
        regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0), array(*code_terms)
    )
