"""Binary classification of orders, trained on earlier orders and evaluated on later ones.

The model is an L2-regularised logistic regression. Categorical features are hashed into a fixed number of
dimensions, so no list of sellers or routes is ever collected. Numeric features have their own dimensions.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.sql import Sql, explode_records, literal, named, with_named
from marketmill.model import PURCHASE_TS, schema
from marketmill.models.scaling import fit_standardisation
from marketmill.sources.scratch import materialize, create_scratch_dir

log = logging.getLogger(__name__)

# Independent of the number of orders. Pass a larger value if there are more than about 100,000 sellers.
NUM_HASH_FEATURES = 2**18

# L2 penalty per weight, in units of one training example's loss. Keeps the weights of rare categories near zero.
L2_PENALTY = 10.0
MAX_ITERATIONS = 100
TOLERANCE = 1e-3

# Probabilities are rounded to 1 / PROBABILITY_SCALE. More precision would expose Spark's gradient summation order.
PROBABILITY_SCALE = 10_000


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input features, as SQL expressions keyed by feature name."""

    numeric: Mapping[str, Sql]
    categorical: Mapping[str, Sql]


@dataclass(frozen=True)
class PredictionResult:
    """Test set predictions (`order_id`, `label`, `probability`) and the positive rate of the training set."""

    rows: DataFrame
    base_rate: float
    iterations: int


def train_and_predict(
    orders_df: DataFrame,
    label: Sql,
    features: FeatureSpec,
    split_date: date,
    num_buckets: int = NUM_HASH_FEATURES,
) -> PredictionResult:
    """Train on labelled orders purchased before `split_date`, and score all orders purchased on or after it."""
    columns = named(
        label=label,
        is_test=f"{PURCHASE_TS} >= TIMESTAMP_NTZ '{split_date.isoformat()}'",
        **{name: f"double({expr})" for name, expr in features.numeric.items()},
        **{
            name: f"coalesce(string({expr}), '')"
            for name, expr in features.categorical.items()
        },
    )
    examples_df = materialize(orders_df.select("order_id", *columns))
    train_df = examples_df.filter("NOT is_test AND label IS NOT NULL")
    test_df = examples_df.filter("is_test")

    train_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(label)"
    ).first()
    base_rate = (positive_count + 1) / (train_count + 2)
    if 0 < positive_count < train_count:
        scored_df, iterations = _fit_and_score(
            train_df, test_df, features, train_count, num_buckets
        )
    else:
        scored_df = test_df.withColumn("probability", F.lit(base_rate))
        iterations = 0
    return PredictionResult(
        scored_df.select("order_id", "label", "probability"), base_rate, iterations
    )


def evaluate_predictions(predictions_df: DataFrame, base_rate: float) -> DataFrame:
    """Return AUC, log loss and calibration, with one row for the model and one for a constant `base_rate` baseline."""
    predictors = {"model": "probability", "constant": f"{base_rate}D"}
    scored_df = predictions_df.filter("label IS NOT NULL").selectExpr(
        "label",
        explode_records(
            {"predictor": literal(name), "p": expr} for name, expr in predictors.items()
        ),
    )
    binned_df = scored_df.groupBy(
        "predictor", *named(step=f"rint(p * {PROBABILITY_SCALE})")
    ).agg(
        *named(
            yes="count_if(label)",
            no="count_if(NOT label)",
            predicted="sum(p)",
            loss="-sum(ln(greatest(IF(label, p, 1 - p), 1e-15)))",
        )
    )
    ranked_df = with_named(
        binned_df,
        no_below="sum(no) OVER (PARTITION BY predictor ORDER BY step) - no / 2",
    )
    return ranked_df.groupBy("predictor").agg(
        *named(
            labelled_orders="sum(yes + no)",
            actual_share="sum(yes) / sum(yes + no)",
            mean_probability="sum(predicted) / sum(yes + no)",
            area_under_roc="try_divide(sum(yes * no_below), double(sum(yes)) * sum(no))",
            log_loss="sum(loss) / sum(yes + no)",
        )
    )


def _fit_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    features: FeatureSpec,
    train_count: int,
    num_buckets: int,
) -> tuple[DataFrame, int]:
    standardised = fit_standardisation(
        train_df, {name: name for name in features.numeric}
    )
    # Missingness can be more predictive than the value itself, so each numeric feature gets a null indicator.
    null_indicators = [f"double({name} IS NULL)" for name in features.numeric]
    vector = _build_sparse_vector(
        [*standardised.values(), *null_indicators],
        list(features.categorical),
        num_buckets,
    )

    def encode_features(df: DataFrame) -> DataFrame:
        return with_named(df, target="double(label)").withColumn("features", vector)

    estimator = LogisticRegression(
        labelCol="target",
        regParam=L2_PENALTY / train_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    # Save and reload: a freshly fitted model serializes its training summary, and so the session, into every task.
    model_path = f"{create_scratch_dir(train_df.sparkSession, 'model')}/weights"
    model = estimator.fit(encode_features(train_df))
    model.save(model_path)
    if (iterations := model.summary.totalIterations) >= MAX_ITERATIONS:
        log.warning("The model had not converged after %d iterations", MAX_ITERATIONS)
    scored_df = LogisticRegressionModel.load(model_path).transform(
        encode_features(test_df)
    )
    scaled_probability = (
        f"greatest(least(rint(raw * {PROBABILITY_SCALE}), {PROBABILITY_SCALE - 1}), 1)"
    )
    raw_scores_df = scored_df.withColumn("raw", vector_to_array("probability")[1])
    return (
        with_named(
            raw_scores_df, probability=f"{scaled_probability} / {PROBABILITY_SCALE}"
        ),
        iterations,
    )


def _build_sparse_vector(
    numeric_exprs: Sequence[Sql], categorical_cols: Sequence[str], num_buckets: int
) -> Column:
    """Build a sparse vector of the numeric features, followed by a 1 in the hash bucket of each categorical feature.

    VectorAssembler would generate name metadata for every hashed dimension, which takes longer than training.
    Instead, build the sparse vector's fields directly and convert them to VectorUDT with a JSON round trip.
    """
    buckets = (
        f"pmod(xxhash64({literal(name)}, {name}), {num_buckets})"
        for name in categorical_cols
    )
    hash_indices = ", ".join(
        f"int({len(numeric_exprs)} + {bucket})" for bucket in buckets
    )
    sorted_indices = f"array_sort(array_distinct(array({hash_indices})))"
    fields = named(
        type="0",
        size=str(len(numeric_exprs) + num_buckets),
        indices=f"concat(sequence(0, {len(numeric_exprs) - 1}), {sorted_indices})",
        values=f"concat(array({', '.join(numeric_exprs)}), array_repeat(1D, size({sorted_indices})))",
    )
    return F.from_json(
        F.to_json(F.struct(F.struct(*fields).alias("vector"))),
        schema(vector=VectorUDT()),
    )["vector"]
