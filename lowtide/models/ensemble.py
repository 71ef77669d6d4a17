"""Featurization, training and inference for gradient-boosted models on customer snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lowtide.functions import sql
from lowtide.models.boosting import Booster, core_shares, fit_booster, training_losses
from lowtide.models.presets import BoosterConfig
from lowtide.operators.cleaning import coerce_numeric
from lowtide.operators.columns import require_columns
from lowtide.operators.encoding import (
    Encoding,
    fit_ordinal_encoding,
    with_out_of_fold_rates,
    fit_target_encoding,
)
from lowtide.operators.features import build_features, derived_columns
from lowtide.operators.splitting import IN_HOLDOUT, build_holdout_condition
from lowtide.runtime.session import run_concurrently
from lowtide.runtime.sizing import create_small_dataframe, spread
from lowtide.runtime.workspace import TemporaryCheckpoint, checkpointed
from lowtide.schema import ID, LABEL, categorical_columns, numeric_columns
from lowtide.sources.reports import read_report, write_report
from lowtide.sources.tables import write_table


@dataclass(frozen=True)
class Featurizer:
    """Converts snapshots into feature vectors for a set of models.

    Builds one vector per categorical encoding strategy in ``treatments`` (see ``BoosterConfig.categories``).
    Each holds the numeric columns, derived features and encoded categorical columns as doubles, with
    non-finite values replaced by 0.
    """

    numeric: list[str]
    categorical: list[str]
    flow_trends: bool
    treatments: list[str]
    encodings: Mapping[str, Encoding]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, treatments: list[str], flow_trends: bool
    ) -> Featurizer:
        """Fit the categorical encodings. Target encoding excludes ``in_holdout`` rows to avoid leakage."""
        train_df = labelled_df.drop(IN_HOLDOUT)
        categorical = categorical_columns(train_df)
        encodings = {}
        if categorical and "code" in treatments:
            encodings["code"] = fit_ordinal_encoding(train_df, categorical)
        if categorical and "rate" in treatments:
            encodings["rate"] = fit_target_encoding(
                labelled_df.filter(~col(IN_HOLDOUT)), categorical
            )
        return cls(
            numeric_columns(train_df), categorical, flow_trends, treatments, encodings
        )

    @staticmethod
    def column(treatment: str) -> str:
        """Return the feature vector column name for a categorical encoding strategy."""
        return f"features_{treatment}"

    def transform(self, snapshots: DataFrame) -> DataFrame:
        """Return the feature vectors along with the id, label and ``in_holdout`` columns, where present."""
        return self._vectors(self._encoded(snapshots))

    def transform_training(self, labelled_df: DataFrame) -> DataFrame:
        """Like ``transform``, but use out-of-fold target encoding for training rows to avoid label leakage."""
        if "rate" not in self.encodings:
            return self.transform(spread(labelled_df, ID))
        train_df = self._encoded(labelled_df.filter(~col(IN_HOLDOUT)), out_of_fold=True)
        return self._vectors(
            spread(
                train_df.unionByName(self._encoded(labelled_df.filter(IN_HOLDOUT))), ID
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the column lists and encodings to ``model_dir``."""
        for treatment, encoding in self.encodings.items():
            write_table(encoding.levels, f"{model_dir}/{treatment}_levels")
        unseen_values = {
            treatment: encoding.unseen for treatment, encoding in self.encodings.items()
        }
        write_report(
            spark, {**vars(self), "encodings": unseen_values}, f"{model_dir}/columns"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Featurizer:
        """Load a featurizer written by ``save``."""
        metadata = read_report(spark, f"{model_dir}/columns")
        encodings = {
            treatment: Encoding(
                spark.read.parquet(f"{model_dir}/{treatment}_levels"), unseen_value
            )
            for treatment, unseen_value in metadata.pop("encodings").items()
        }
        return cls(**metadata, encodings=encodings)

    def _encoded(self, snapshots: DataFrame, out_of_fold: bool = False) -> DataFrame:
        require_columns(
            snapshots, [ID, *self.numeric, *self.categorical], "the snapshots to score"
        )
        df = snapshots.selectExpr(
            *map(
                sql.quoted,
                [*_passthrough_columns(snapshots), *self.numeric, *self.categorical],
            )
        )
        for treatment in self.treatments:
            if treatment == "rate" and out_of_fold:
                df = with_out_of_fold_rates(df, self.categorical, f"__{treatment}")
            elif treatment in self.encodings:
                df = self.encodings[treatment].apply(df, f"__{treatment}")
            else:
                df = coerce_numeric(df, self.categorical, f"__{treatment}")
        return df

    def _vectors(self, encoded_df: DataFrame) -> DataFrame:
        raw_exprs = [
            sql.fill_non_finite(sql.as_double(name), fill=0.0) for name in self.numeric
        ]
        numeric_exprs = [
            *raw_exprs,
            *map(sql.as_double, derived_columns(self.numeric, self.flow_trends)),
        ]
        vectors = []
        for treatment in self.treatments:
            categorical_exprs = [
                sql.as_double(f"{column}__{treatment}") for column in self.categorical
            ]
            vectors.append(
                array_to_vector(
                    expr(sql.array(numeric_exprs + categorical_exprs))
                ).alias(self.column(treatment))
            )
        return build_features(encoded_df, self.flow_trends, fill=0.0).select(
            *_passthrough_columns(encoded_df), *vectors
        )


@dataclass(frozen=True)
class Ensemble:
    """Gradient-boosted models keyed by score column name.

    ``holdout`` contains the holdout predictions if early stopping was used. ``training_losses`` is populated
    only when fitted with ``log_training``.
    """

    featurizer: Featurizer
    boosters: Mapping[str, Booster]
    holdout: DataFrame | None = None
    training_losses: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def predict(self, snapshots: DataFrame) -> DataFrame:
        """Return each snapshot's id and the positive-class probability from each model."""
        return _select_predictions(
            self.boosters, self.featurizer.transform(spread(snapshots, ID)), [ID]
        )

    def learning_curve(self, spark: SparkSession, name: str) -> DataFrame:
        """Return per-iteration training and holdout metrics for a model fitted with ``log_training``."""
        metrics = zip(
            self.training_losses[name], self.boosters[name].curve, strict=True
        )
        points = [
            (iteration, loss, holdout.logloss, holdout.auc)
            for iteration, (loss, holdout) in enumerate(metrics)
        ]
        return create_small_dataframe(
            spark,
            points,
            "iter int, learn_logloss double, valid_logloss double, valid_auc double",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save all artifacts required by ``predict`` to ``model_dir``."""
        for name, booster in self.boosters.items():
            booster.kept_trees().save(f"{model_dir}/trees/{name}")
        best_iterations = {
            name: booster.best_iteration for name, booster in self.boosters.items()
        }
        write_report(spark, best_iterations, f"{model_dir}/best_iterations")
        self.featurizer.save(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Ensemble:
        """Load an ensemble written by ``save``."""
        boosters = {
            name: Booster(
                GBTClassificationModel.load(f"{model_dir}/trees/{name}"), best_iteration
            )
            for name, best_iteration in read_report(
                spark, f"{model_dir}/best_iterations"
            ).items()
        }
        return cls(Featurizer.load(spark, model_dir), boosters)


def fit_ensemble(
    snapshots: DataFrame,
    configs: Mapping[str, BoosterConfig],
    flow_trends: bool = False,
    log_training: bool = False,
) -> Ensemble:
    """Train one model per configuration concurrently on the same data.

    If any configuration uses early stopping, all models are trained on the rows outside a stratified 20%
    holdout and are not refitted afterwards. Otherwise they are trained on all rows.
    """
    require_columns(snapshots, [ID, LABEL], "the training snapshots")
    early_stopping = any(config.patience for config in configs.values())
    labelled_df = snapshots.withColumn(
        IN_HOLDOUT, build_holdout_condition(snapshots) if early_stopping else lit(False)
    )
    featurizer = Featurizer.fit(
        labelled_df,
        sorted({config.categories for config in configs.values()}),
        flow_trends,
    )
    with TemporaryCheckpoint(featurizer.transform_training(labelled_df)) as features_df:
        train_df = features_df.filter(~col(IN_HOLDOUT))
        holdout_df = features_df.filter(IN_HOLDOUT)
        fit_tasks = [
            partial(
                fit_booster,
                train_df,
                config,
                holdout_df,
                featurizer.column(config.categories),
                len(configs),
                core_share,
            )
            for config, core_share in zip(
                configs.values(), core_shares(configs.values())
            )
        ]
        boosters = dict(
            zip(configs, run_concurrently(snapshots.sparkSession, *fit_tasks))
        )
        holdout_predictions = (
            checkpointed(_select_predictions(boosters, holdout_df, [ID, LABEL]))
            if early_stopping
            else None
        )
        losses = {
            name: training_losses(booster, train_df)
            for name, booster in boosters.items()
            if log_training
        }
        return Ensemble(featurizer, boosters, holdout_predictions, losses)


def _passthrough_columns(df: DataFrame) -> list[str]:
    return [column for column in (ID, LABEL, IN_HOLDOUT) if column in df.columns]


def _select_predictions(
    boosters: Mapping[str, Booster], df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    for name, booster in boosters.items():
        df = booster.transform(df, name)
    return df.select(*keep_columns, *boosters)
