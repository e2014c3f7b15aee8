"""Probabilistic binary classification on categorical features."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import sum_units
from tillbook.sources import materialize

_NUM_HASHED_FEATURES = 2**14


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on hashed features. Falls back to the base rate if a class is absent."""

    traits: Mapping[str, Column]
    base_rate: float
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Mapping[str, Column], label: Column
    ) -> Self:
        """Fit the classifier on all rows of `train_df`.

        Rows with identical features and label are aggregated into one weighted row. The fit is
        unchanged, but each solver iteration reads thousands of rows instead of billions.
        """
        weighted_df = materialize(
            train_df.withColumns(
                {**_cast_to_strings(features), "label": label.cast("double")}
            )
            .groupBy(*features, "label")
            .agg(F.count("*").alias("weight"))
        )
        positive_weight = F.col("weight") * F.col("label")
        total, positives = weighted_df.agg(
            sum_units("weight"), sum_units(positive_weight)
        ).first()
        base_rate = (positives + 1) / (total + 2)
        if positives in (0, total):
            return cls(features, base_rate, None)
        # The L2 penalty is a standard normal prior per coefficient, regularizing rare categories.
        regression = LogisticRegression(
            weightCol="weight",
            regParam=1 / total,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        return cls(
            features,
            base_rate,
            regression.fit(_build_feature_hasher(features).transform(weighted_df)),
        )

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the positive class probability as `output_column`, without a shuffle."""
        if self.model is None:
            return df.withColumn(output_column, F.lit(self.base_rate))
        hashed_df = _build_feature_hasher(self.traits).transform(
            df.withColumns(_cast_to_strings(self.traits))
        )
        probability = vector_to_array(F.col("probability"))[1]
        return self.model.transform(hashed_df).select(
            *df.columns, probability.alias(output_column)
        )


def _cast_to_strings(features: Mapping[str, Column]) -> dict[str, Column]:
    return {name: feature.cast("string") for name, feature in features.items()}


def _build_feature_hasher(features: Mapping[str, Column]) -> FeatureHasher:
    return FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
