"""Linear models with mean-encoded features for a listing's district or agent.

The cardinality of districts and agents grows with the archive, so they get no coefficients of
their own. Their totals are stored in a lookup table, and the model uses their smoothed means.
This keeps the number of coefficients small and fixed, so fitting takes one pass over the data, or
a few for a logistic model.
"""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.joins import lookup_join
from doorstep.workspace import materialize

_FEATURE_HASH_BUCKETS = 256

# The ridge penalty targets rare categorical features. Scaling up the numeric features leaves them
# almost unpenalised.
_REG_PARAM = 0.01
_NUMERIC_FEATURE_SCALE = 30


@dataclass(frozen=True)
class GroupedRegression:
    """A regression that predicts ``label``, trained on the rows where ``trains`` is true.

    The features are the categorical array ``traits``, the nullable numeric columns in ``numbers``,
    and the leave-one-out means of ``group_numbers`` over the training rows of the same ``group``.
    A group mean gets half its full weight at ``shrinkage`` rows. The model predicts ``prior`` if
    there is no training data.
    """

    numbers: tuple[str, ...]
    group: str
    group_numbers: tuple[str, ...]
    shrinkage: float
    prior: float
    logistic: bool = False

    def train(self, df: DataFrame, folder: str) -> None:
        """Fit the model and save it, with its group totals, to a new folder."""
        train_df = df.where("trains")
        totals = (
            train_df.dropna(subset=[self.group, *self.group_numbers])
            .groupBy(self.group)
            .agg(
                F.count("*").alias("group_size"),
                *(F.sum(name).alias(f"total_{name}") for name in self.group_numbers),
            )
        )
        totals.write.parquet(f"{folder}/groups")

        examples = self._with_features(train_df, folder)
        num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
        # Add the prior as a row with near-zero weight. It sets every feature, since MLlib does not
        # penalise constant features, which would make the normal equations singular.
        prior_row = df.sparkSession.range(1, numPartitions=1).select(
            array_to_vector(F.array_repeat(F.lit(1.0), num_features)),
            F.lit(self.prior),
            F.lit(1e-6),
        )
        examples = examples.select(
            "features", "label", F.lit(1.0).alias("weight")
        ).union(prior_row)
        if self.logistic:
            estimator = GeneralizedLinearRegression(
                family="binomial", maxIter=8, tol=1e-2
            )
        else:
            estimator = LinearRegression(solver="normal", standardization=False)
        model = (
            estimator.setRegParam(_REG_PARAM)
            .setWeightCol("weight")
            .fit(materialize(examples))
        )
        model.save(f"{folder}/coefficients")

    def score(self, df: DataFrame, folder: str) -> DataFrame:
        """Add a ``prediction`` column using the model saved in ``folder``."""
        model_cls = (
            GeneralizedLinearRegressionModel if self.logistic else LinearRegressionModel
        )
        scored = model_cls.load(f"{folder}/coefficients").transform(
            self._with_features(df, folder)
        )
        return scored.select(*df.columns, "prediction")

    def _with_features(self, df: DataFrame, folder: str) -> DataFrame:
        group_totals = df.sparkSession.read.parquet(f"{folder}/groups")
        # Leave-one-out: subtract each training row from its group's totals to avoid target leakage.
        is_in_totals = F.col("trains") & sum(map(F.col, self.group_numbers)).isNotNull()
        loo_count = F.col("group_size") - is_in_totals.cast("int")
        loo_totals = [
            F.col(f"total_{name}") - F.when(is_in_totals, F.col(name)).otherwise(0)
            for name in self.group_numbers
        ]
        numeric_features = [
            *(
                total / (loo_count + self.shrinkage)
                for total in (loo_count, *loo_totals)
            ),
            *map(F.col, self.numbers),
            *(F.isnull(name).cast("double") for name in self.numbers),
        ]
        scaled_features = {
            f"number_{i}": F.coalesce(feature, F.lit(0.0)) * _NUMERIC_FEATURE_SCALE
            for i, feature in enumerate(numeric_features)
        }
        prepared = lookup_join(df, group_totals, [self.group], "left").withColumns(
            {**scaled_features, "traits": F.coalesce("traits", F.array())}
        )
        hashing_tf = HashingTF(
            inputCol="traits",
            outputCol="hashed",
            numFeatures=_FEATURE_HASH_BUCKETS,
            binary=True,
        )
        assembler = VectorAssembler(
            inputCols=[*scaled_features, "hashed"], outputCol="features"
        )
        return assembler.transform(hashing_tf.transform(prepared))
