"""Fitting MLlib models so that they can be serialised and sent to executors."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


def fit_without_summaries(estimator: Estimator, training_df: DataFrame) -> Model:
    """Fit a model or pipeline and clear its training summaries.

    A summary references the session, which Spark 4.1 cannot serialise once any metrics have been observed in it.
    """
    model = estimator.fit(training_df)
    for stage in getattr(model, "stages", [model]):
        if getattr(stage, "hasSummary", False):
            stage._java_obj.setSummary(
                getattr(training_df.sparkSession._jvm, "scala.Option").empty()
            )
    return model
