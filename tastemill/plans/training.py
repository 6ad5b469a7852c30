"""Jobs that produce factors: full training, retraining and fold-in of new ids."""

from dataclasses import asdict
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tastemill.defaults import DECIMALS, LONG_LIST_K, RANK, REG
from tastemill.operators.als import AlsSettings, AlsTrainer, fit_als
from tastemill.operators.evaluation import Truth
from tastemill.operators.factor_model import explode_vectors, explode_recommendations
from tastemill.operators.joins import semi_join, lookup_join
from tastemill.operators.plays import count_logged_plays, pair_totals
from tastemill.operators.sampling import fingerprint
from tastemill.operators.trials import RankingMetrics
from tastemill.runtime import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    create_local_dataframe,
)
from tastemill.sides import PAIR, TRACK, USER
from tastemill.sources.models import ModelStore, load_model, load_vectors
from tastemill.sources.outputs import replace_table
from tastemill.sources.tables import Tables


def als_fit_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = RANK,
    reg: float = REG,
    output: str | None = None,
) -> DataFrame:
    """Fit a factor model on all training plays and save it with its id indices and hyperparameters.

    The result is read back from the model store, whose path can be passed to other jobs as ``model_dir``.
    """
    settings = AlsSettings(rank, reg)
    model = fit_als(Tables(spark, data_dir).plays("train"), settings)
    store = ModelStore(spark, resolve_output_folder(spark, output, "factor-model"))
    store.promote(store.save(model, asdict(settings)))
    return store.load().to_table().drop("code")


def als_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = RANK,
    reg: float = REG,
    k: int = LONG_LIST_K,
    output: str | None = None,
) -> DataFrame:
    """Fit a factor model on all training plays and write each user's top-k tracks, including already played tracks.

    The output is the plain Parquet table ``lists``, with one row per user. A rerun overwrites the whole table.
    """
    model = fit_als(Tables(spark, data_dir).plays("train"), AlsSettings(rank, reg))
    folder = resolve_output_folder(spark, output, "recommendations")
    return explode_recommendations(
        replace_table(model.recommend_lists(k), folder, "lists")
    )


def als_warm_start(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    reg: float = REG,
) -> DataFrame:
    """Retrain on the training plays, initialising from the stored user vectors instead of random ones."""
    tables = Tables(spark, data_dir)
    initial_vectors, rank = load_vectors(tables, USER, model_dir)
    with AlsTrainer(tables.plays("train")) as trainer:
        model = trainer.fit_from(initial_vectors, AlsSettings(rank, reg))
    return explode_vectors(model.to_table().drop("code"), DECIMALS)


def als_convergence(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = RANK,
    reg: float = REG,
    tolerance: float = 0.01,
    max_iterations: int = 20,
) -> DataFrame:
    """Return the training loss per iteration, stopping early once the relative decrease is at most ``tolerance``."""
    rows, previous_loss = [], None
    with AlsTrainer(Tables(spark, data_dir).plays("train")) as trainer:
        losses = trainer.losses(AlsSettings(rank, reg), max_iterations)
        for iteration, loss in enumerate(islice(losses, max_iterations), 1):
            converged = (
                previous_loss is not None
                and previous_loss - loss <= tolerance * abs(previous_loss)
            )
            rows.append((iteration, loss, converged))
            if converged:
                break
            previous_loss = loss
    return create_local_dataframe(
        spark, rows, "iteration int, loss double, converged boolean"
    )


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    reg: float = REG,
) -> DataFrame:
    """Compute vectors for users missing from the stored model, using only their logged plays."""
    tables = Tables(spark, data_dir)
    model = load_model(tables, model_dir)
    plays = count_logged_plays(model.unknown(tables.read("play_log"), USER))
    vectors = model.fold_in(plays, USER, reg).withColumnRenamed("n_rows", "n_tracks")
    return explode_vectors(vectors, DECIMALS)


def fold_in_new_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    reg: float = REG,
) -> DataFrame:
    """Compute vectors for training tracks missing from the stored model, using the users who played them."""
    tables = Tables(spark, data_dir)
    model = load_model(tables, model_dir)
    return explode_vectors(
        model.fold_in(model.unknown(tables.plays("train"), TRACK), TRACK, reg), DECIMALS
    )


def refresh_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = RANK,
    reg: float = REG,
    k: int = LONG_LIST_K,
    output: str | None = None,
) -> DataFrame:
    """Retrain with the logged plays added, and promote the new model only if it improves validation NDCG.

    A new store is initialised with the model supplied with the data. Validation pairs are excluded from
    training, and both models are evaluated on their common users. Counts are recomputed from the inputs,
    so a restart cannot double-count plays; it reuses a model already trained on the same data and settings.
    """
    tables = Tables(spark, data_dir)
    settings = AlsSettings(rank, reg)
    validation = tables.plays("validation")
    all_plays = tables.plays("train").unionByName(
        count_logged_plays(tables.read("play_log"))
    )
    store = ModelStore(spark, resolve_output_folder(spark, output, "models"))
    if store.current_version() is None:
        store.promote(store.save(load_model(tables)))

    pairs = materialize(
        lookup_join(
            pair_totals(all_plays),
            validation.select(PAIR).distinct(),
            PAIR,
            "left_anti",
        )
    )
    run_params = asdict(settings) | {
        "pairs": fingerprint(pairs),
        "validation": fingerprint(validation),
        "k": k,
    }
    version = store.find(run_params) or _train_and_evaluate_challenger(
        store, pairs, validation, settings, run_params
    )
    metadata = store.notes(version)
    if (
        metadata["outcome"]["promoted"]
        and store.current_version() == metadata["challenged"]
    ):
        store.promote(version)
    return create_local_dataframe(
        spark,
        [metadata["outcome"].values()],
        "n_pairs bigint, n_users bigint, stored_ndcg double, new_ndcg double, promoted boolean",
    )


def _train_and_evaluate_challenger(
    store: ModelStore,
    pairs: DataFrame,
    validation: DataFrame,
    settings: AlsSettings,
    run_params: dict,
) -> int:
    """Train a challenger, evaluate it against the current model, save it with the outcome and return its version."""
    champion_version = store.current_version()
    with AlsTrainer(pairs) as trainer:
        champion = store.load(champion_version)
        challenger = trainer.fit(settings)
    truth = Truth.prepare(
        semi_join(
            semi_join(validation, champion.users, "user_id"),
            challenger.users,
            "user_id",
        )
    )
    champion_metrics, challenger_metrics = run_concurrently(
        pairs.sparkSession,
        lambda model: RankingMetrics.of(model, truth, run_params["k"]),
        (champion, challenger),
    )
    outcome = {
        "n_pairs": trainer.n_rows,
        "n_users": challenger_metrics.n_users,
        "stored_ndcg": champion_metrics.mean_ndcg,
        "new_ndcg": challenger_metrics.mean_ndcg,
        "promoted": challenger_metrics.n_users > 0
        and challenger_metrics.mean_ndcg > champion_metrics.mean_ndcg,
    }
    return store.save(
        challenger, run_params | {"challenged": champion_version, "outcome": outcome}
    )
