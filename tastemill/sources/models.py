"""Model loading, persistence and versioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import RANK
from tastemill.functions.vectors import is_valid_vector
from tastemill.operators.bias import BiasModel
from tastemill.operators.factor_model import FactorModel
from tastemill.sides import TRACK, USER, Side
from tastemill.sources.journal import Journal
from tastemill.sources.tables import Tables
from tastemill.sources.versioned import VersionedTable


class ModelStore:
    """A directory of versioned factor models, one of which may be promoted to current.

    Each model is saved atomically with its ids, indices, vectors and metadata.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._models = VersionedTable(spark, folder)
        self._promotions = Journal(spark, f"{folder}/promotions")

    def save(self, model: FactorModel, metadata: dict | None = None) -> int:
        """Save a model with metadata such as hyperparameters and metrics, and return its version."""
        return self._models.replace(
            model.to_table(), {**(metadata or {}), "rank": model.rank}, ["side"]
        )

    def promote(self, version: int) -> None:
        """Mark a saved version as current."""
        if not 1 <= version <= self._models.version().number:
            raise ValueError(f"{self._models.folder} has no model version {version}")
        if version != self.current_version():
            self._promotions.append({"version": version})

    def current_version(self) -> int | None:
        """Return the most recently promoted version, if any."""
        n_promotions = len(self._promotions)
        return self._promotions.read(n_promotions)["version"] if n_promotions else None

    def load(self, version: int | None = None) -> FactorModel:
        """Load a saved model, defaulting to the current version."""
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(
                f"No model in {self._models.folder} has been promoted"
            )
        return FactorModel.from_table(
            self._models.read(version), self.notes(version)["rank"]
        )

    def notes(self, version: int) -> dict:
        """Return the metadata saved with a version."""
        return self._models.version(version).notes

    def find(self, criteria: dict) -> int | None:
        """Return the latest version whose metadata matches all of ``criteria``, if any."""
        for version in range(self._models.version().number, 0, -1):
            metadata = self.notes(version)
            if all(metadata.get(key) == value for key, value in criteria.items()):
                return version
        return None


def load_model(tables: Tables, model_dir: str | None = None) -> FactorModel:
    """Load the current model from ``model_dir`` if given, otherwise the model supplied with the data.

    Ids with invalid vectors in the supplied ``user_factors`` and ``track_factors`` are treated as unknown.
    """
    if model_dir:
        return ModelStore(tables.spark, model_dir).load()
    return FactorModel(
        _load_valid_factors(tables, USER), _load_valid_factors(tables, TRACK), RANK
    )


def load_vectors(
    tables: Tables, side: Side, model_dir: str | None = None
) -> tuple[DataFrame, int]:
    """Return one side's stored vectors (``id``, ``features``) and the model rank, without reading the other side."""
    if model_dir:
        model = load_model(tables, model_dir)
        return model.vectors(side), model.rank
    return (
        _load_valid_factors(tables, side).select(
            F.col(side.id).alias("id"), "features"
        ),
        RANK,
    )


def save_bias_model(model: BiasModel, folder: str) -> None:
    """Save a bias model to ``folder``, replacing any existing one."""
    df = model.to_table()
    VersionedTable(df.sparkSession, folder).replace(df)


def load_bias_model(spark: SparkSession, folder: str) -> BiasModel:
    """Load the most recently saved bias model."""
    return BiasModel.from_table(VersionedTable(spark, folder).read())


def _load_valid_factors(tables: Tables, side: Side) -> DataFrame:
    return tables.factors(side).filter(is_valid_vector("features", RANK))
