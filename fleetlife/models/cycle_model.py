"""A per-cycle linear RUL model, bundled with its feature scaling for deployment."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlife.functions.life import clip_rul
from fleetlife.models import linear
from fleetlife.models.design import TARGET, FeatureSpace
from fleetlife.operators.labels import label_failed
from fleetlife.operators.moments import column_moments
from fleetlife.schema import DATASET_COL, get_reading_columns


@dataclass(frozen=True)
class CycleModel:
    """The features, scaling ranges and model weights for each dataset."""

    space: FeatureSpace
    models: dict[str, linear.LinearModel]

    @classmethod
    def fit(cls, cycles_df: DataFrame, alpha: float = 1.0) -> "CycleModel":
        """Fit ridge regression on all cycles of run-to-failure engines in a single pass."""
        reading_cols = get_reading_columns(cycles_df.columns)
        labelled_df = label_failed(cycles_df).withColumn(TARGET, clip_rul(col("rul")))
        moments = column_moments(labelled_df, [DATASET_COL], [*reading_cols, TARGET])
        space = FeatureSpace.of(reading_cols, moments)
        models = {
            dataset: linear.ridge(moments[dataset,].scaled(ranges), list(ranges), alpha)
            for dataset, ranges in space.ranges.items()
        }
        return cls(space, models)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the reading columns of a batch or streaming DataFrame with `predicted`.

        The prediction is null if the dataset has no model or a reading the model uses is invalid.
        """
        return linear.predict(self.space.vectorize(df), self.models).drop("features")

    def to_dict(self) -> dict:
        """Return the model state as a JSON-serialisable dict."""
        models = {dataset: model._asdict() for dataset, model in self.models.items()}
        return {"space": asdict(self.space), "models": models}

    @classmethod
    def from_dict(cls, state: dict) -> "CycleModel":
        models = {
            dataset: linear.LinearModel(**params)
            for dataset, params in state["models"].items()
        }
        return cls(FeatureSpace(**state["space"]), models)
