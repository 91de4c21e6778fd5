"""Experiments on any labeled DataFrame: holdout evaluation, cross-validation and hyperparameter search."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, std

from fareguard.learning.boosting import BoostingSettings, boost
from fareguard.learning.classifier import Classifier, prepare_training, train_classifier
from fareguard.learning.features import FeatureSet
from fareguard.learning.objectives import best_round, curve_table
from fareguard.operators import metrics
from fareguard.operators.columns import create_small_dataframe, union_all
from fareguard.operators.sampling import (
    assign_splits,
    random_bucket,
    assign_validation_split,
)
from fareguard.sources.output import Output
from fareguard.workspace import compilable_methods, run_concurrently, ensure_parallelism

# Supported model variants, and whether each oversamples the minority class.
RESAMPLE_BY_VARIANT = {"baseline": False, "resampled": True, "weighted": False}

FOLD_SEED = 2024

# Spark conf key for the number of models trained concurrently. Each model caches its own training data.
PARALLEL_FITS_CONF_KEY = "spark.fareguard.parallelFits"
DEFAULT_PARALLEL_FITS = 5

CANDIDATE_SCHEMA = (
    "place int, max_depth int, learning_rate double, row_share double, feature_share double, "
    "trees int, validation_auc double, is_best boolean"
)


@dataclass(frozen=True)
class Experiment:
    """Cleaned ``rows`` with a unique ``key`` and a 0/1 ``label``, plus their feature set and output location.

    If the output directory was set explicitly, each fit logs its boosting rounds to ``rounds`` so a rerun can resume.
    """

    rows: DataFrame
    key: str
    features: FeatureSet
    output: Output

    def study(
        self,
        settings: BoostingSettings,
        score_columns: Mapping[str, str],
        *extra_cols: str,
    ) -> DataFrame:
        """Split the data, train the model variants in ``score_columns`` concurrently, and score every row.

        Writes ``scores``, including ``extra_cols``, and one directory per model with ``model``, ``learning_curve``
        and the holdout metrics ``roc_auc``, ``classification_report`` and ``threshold_precision``. The holdout set is
        never used for fitting.
        """
        split_df = assign_splits(self.rows, self.key)
        train = partial(
            train_classifier,
            split_df,
            self.key,
            self.features,
            settings,
            log_dir=self._log_dir,
        )
        fits = _get_layout_parallelism(len(score_columns))
        trained = self._fit_all(
            [
                partial(train, balance=RESAMPLE_BY_VARIANT[name], fits=fits)
                for name in score_columns
            ]
        )
        models = dict(zip(score_columns, trained))

        def score_and_report() -> DataFrame:
            scores_df = ensure_parallelism(split_df, self.key)
            for name, model in models.items():
                scores_df = model.score(scores_df, score_columns[name])
            scores_df = scores_df.select(
                self.key, "label", *extra_cols, "split", *score_columns.values()
            )
            scores_df = self._write_scores("scores", scores_df)
            for name, column in score_columns.items():
                self._report(
                    scores_df.filter("split = 'holdout'").withColumnRenamed(
                        column, "prob"
                    ),
                    name,
                )
            return scores_df

        save_tasks = [
            partial(self._save, model, name, settings.metric)
            for name, model in models.items()
        ]
        return run_concurrently(self.output.spark, [score_and_report, *save_tasks])[0]

    def cross_validate(
        self, settings: BoostingSettings, num_folds: int, balance: bool
    ) -> DataFrame:
        """Compute out-of-fold scores. Feature fitting, oversampling and boosting all exclude the fold being scored.

        As in :meth:`study`, each model stops early on a validation split, here taken from its own training folds.
        Writes ``scores``, the per-fold AUC to ``fold_auc``, and its mean and standard deviation to ``auc_summary``.
        """
        df = self.rows.withColumn(
            "fold", random_bucket(self.key, num_folds, FOLD_SEED).cast("int") + 1
        )
        fits = _get_layout_parallelism(num_folds)

        def score_fold(fold: int) -> DataFrame:
            train_df = assign_validation_split(df.filter(col("fold") != fold), self.key)
            model = train_classifier(
                train_df,
                self.key,
                self.features,
                settings,
                balance,
                self._log_dir,
                fits,
            )
            return model.score(df.filter(col("fold") == fold)).select(
                self.key, "label", "fold", "prob"
            )

        scored_folds = self._fit_all(
            [partial(score_fold, fold) for fold in range(1, num_folds + 1)]
        )
        scores_df = self._write_scores("scores", union_all(scored_folds))
        auc_df = self.output.write("fold_auc", metrics.roc_auc(scores_df, ["fold"]))
        self.output.write(
            "auc_summary",
            auc_df.agg(avg("auc").alias("mean_auc"), std("auc").alias("std_auc")),
        )
        return scores_df

    def search(self, grid: Sequence[BoostingSettings]) -> DataFrame:
        """Rank candidates by validation AUC. They share one encoded training set and stop early independently.

        Writes the ranking to ``candidates``. Only the best model is saved, in ``best``, and scored on the holdout set.
        """
        encodings = {(settings.learn_gaps, settings.loss.weight) for settings in grid}
        if len(encodings) > 1 or {settings.metric for settings in grid} != {"auc"}:
            raise ValueError(
                "The candidates must stop by AUC, and agree in their weights and their treatment of gaps"
            )
        split_df = assign_splits(self.rows, self.key)
        max_bins_settings = max(grid, key=lambda settings: settings.max_bins)
        fits = _get_layout_parallelism(len(grid))
        feature_model, training_set = prepare_training(
            split_df,
            self.key,
            self.features,
            max_bins_settings,
            balance=False,
            fits=fits,
        )
        results = self._fit_all(
            [partial(boost, training_set, settings, self._log_dir) for settings in grid]
        )
        models = {
            settings: Classifier.of(feature_model, *result)
            for settings, result in zip(grid, results)
        }
        best_rounds = {
            settings: best_round(model.curve) for settings, model in models.items()
        }
        ranked = sorted(
            best_rounds, key=lambda settings: -(best_rounds[settings].validation or 0.0)
        )

        best_model = models[ranked[0]]
        self._save(best_model, "best", "auc")
        holdout_df = best_model.score(split_df.filter("split = 'holdout'")).select(
            self.key, "label", "prob"
        )
        self._report(self._write_scores("holdout_scores", holdout_df), "best")

        candidates = []
        for rank, settings in enumerate(ranked, start=1):
            num_trees, _, auc = best_rounds[settings]
            candidates.append(
                dict(
                    asdict(settings),
                    place=rank,
                    trees=num_trees,
                    validation_auc=auc,
                    is_best=rank == 1,
                )
            )
        return self.output.write(
            "candidates",
            create_small_dataframe(self.output.spark, candidates, CANDIDATE_SCHEMA),
        )

    @property
    def _log_dir(self) -> str | None:
        return self.output.path("rounds") if self.output.is_named else None

    def _fit_all(self, fits: Sequence[Callable]) -> list:
        spark = self.output.spark
        return run_concurrently(
            spark,
            fits,
            int(spark.conf.get(PARALLEL_FITS_CONF_KEY, str(DEFAULT_PARALLEL_FITS))),
        )

    def _write_scores(self, name: str, scores_df: DataFrame) -> DataFrame:
        with compilable_methods(self.output.spark):
            return self.output.write(name, scores_df)

    def _save(self, model: Classifier, name: str, metric: str) -> None:
        model.save(self.output.path(name))
        self.output.write(
            f"{name}/learning_curve",
            curve_table(self.output.spark, model.curve, metric),
        )

    def _report(self, holdout_df: DataFrame, name: str) -> None:
        scored_df = holdout_df.withColumn("model_name", lit(name))
        group_cols = ["model_name"]
        Output(self.output.spark, self.output.path(name)).write_all(
            roc_auc=metrics.roc_auc(scored_df, group_cols),
            classification_report=metrics.classification_report(scored_df, group_cols),
            threshold_precision=metrics.threshold_precision(scored_df, group_cols),
        )


def _get_layout_parallelism(num_models: int) -> int:
    """Return the number of concurrent fits to partition for. Ignores the session conf so it cannot affect a model."""
    return min(num_models, DEFAULT_PARALLEL_FITS)
