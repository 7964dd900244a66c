"""Train a propensity model on a completed campaign and score clients for the next one."""

from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.functions.sql import is_in, literal
from panelkit.operators import evaluation
from panelkit.operators.boosting import Boosting, Classifier, TrainingSet
from panelkit.operators.correlation import Pruning
from panelkit.operators.encoding import Encoder
from panelkit.operators.ordering import with_row_numbers
from panelkit.operators.outliers import Bounds
from panelkit.plans.base_table import POINT_IN_TIME, read_histories, store_base_table
from panelkit.plans.experiment import DEFAULT_BOOSTING, MODEL, encode_examples
from panelkit.plans.histories import build_cohort_histories
from panelkit.plans.panel import read_panel
from panelkit.plans.preparation import NON_FEATURE_COLUMNS, fit_encoder
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace
from panelkit.storage import materialize, spool

__all__ = ["score_latest_cohort", "out_of_time_validation"]


@dataclass(frozen=True)
class PropensityModel:
    """Fitted model artifacts: clipping bounds, feature encoder and gradient-boosted tree classifier."""

    bounds: Bounds
    encoder: Encoder
    classifier: Classifier

    @classmethod
    def train(
        cls,
        histories: DataFrame,
        campaign: Campaign,
        boosting: Boosting,
        workspace: Workspace,
    ) -> Self:
        """Fit on the full cohort using point-in-time features as of the cutoff."""
        base_table, bounds = store_base_table(
            histories, POINT_IN_TIME, campaign, workspace
        )
        encoder = fit_encoder(base_table, Pruning.fit(base_table, NON_FEATURE_COLUMNS))
        training_set = TrainingSet.prepare(
            materialize(encode_examples(base_table, encoder)), "client_id"
        )
        return cls(bounds, encoder, training_set.fit(boosting))

    def score(
        self, panel: DataFrame, price_index: DataFrame, campaign: Campaign
    ) -> DataFrame:
        """Score clients who have a complete training window and are eligible at the campaign's cutoff."""
        recent_panel = panel.where(is_in("month", campaign.training_window))
        histories = build_cohort_histories(
            recent_panel, price_index, campaign, n_months=campaign.training_months
        )
        return self.score_histories(histories, campaign).drop("tgt")

    def score_histories(self, histories: DataFrame, campaign: Campaign) -> DataFrame:
        """Return `client_id`, `tgt` and a `score` computed only from data up to the campaign's cutoff."""
        base_table = POINT_IN_TIME.assemble(
            POINT_IN_TIME.visible(histories, campaign), self.bounds
        )
        return self.classifier.score(
            self.encoder.vectors(base_table, "client_id", ["tgt"])
        ).drop("features")

    def save(self, workspace: Workspace) -> None:
        """Save all artifacts as one version, so the classifier is never paired with another run's preprocessing."""
        with workspace.versions(MODEL).new() as version_dir:
            artifacts = Workspace(version_dir)
            artifacts.save("bounds", asdict(self.bounds))
            self.encoder.save(artifacts, "encoder")
            self.classifier.save(artifacts, "classifier")

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        artifacts = Workspace(workspace.versions(MODEL).latest())
        return cls(
            Bounds(**artifacts.load("bounds")),
            Encoder.load(artifacts, "encoder"),
            Classifier.load(artifacts, "classifier"),
        )


def score_latest_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    boosting: Boosting = DEFAULT_BOOSTING,
    scoring_month: date | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank clients eligible in `scoring_month` (default: the campaign's last month) for the next offer.

    Trains and saves `model` unless `model_dir` points to the output of an earlier run. Scores always come from
    the saved model and are written to `ranked_scores`.
    """
    workspace = Workspace.open(spark, out_dir, "score_latest_cohort")
    if model_dir is None:
        PropensityModel.train(
            read_histories(spark, data_dir, campaign), campaign, boosting, workspace
        ).save(workspace)
    model = PropensityModel.load(
        Workspace.open(spark, model_dir) if model_dir else workspace
    )

    next_campaign = replace(campaign, cutoff=scoring_month or campaign.calendar[-1])
    scores = model.score(
        read_panel(spark, data_dir),
        read_table(spark, data_dir, "price_index"),
        next_campaign,
    )
    ranked = with_row_numbers(
        materialize(scores), [], ["-score", "client_id"], "score_rank"
    )
    return workspace.write_table("ranked_scores", ranked)


def out_of_time_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    boosting: Boosting = DEFAULT_BOOSTING,
    recent_months: int = 3,
) -> DataFrame:
    """Run out-of-time validation: train at an earlier cutoff, then evaluate on the campaign's cohort.

    Trains at the latest cutoff whose labels are complete by the campaign's cutoff. Features cover `recent_months` up
    to each cutoff. Returns both cohorts with score, decile and ROC AUC, and writes `model` and `decile_report`.
    """
    workspace = Workspace.open(spark, out_dir, "out_of_time_validation")
    panel = read_panel(spark, data_dir)
    price_index = read_table(spark, data_dir, "price_index")
    test_period = replace(campaign, training_months=recent_months)
    train_period = replace(
        test_period,
        cutoff=test_period.month(
            -test_period.lead_months - test_period.prediction_months
        ),
    )
    periods = {"train": train_period, "test": test_period}
    histories = {
        split: spool(
            build_cohort_histories(
                panel.where(is_in("month", period.calendar)), price_index, period
            )
        )
        for split, period in periods.items()
    }
    model = PropensityModel.train(histories["train"], train_period, boosting, workspace)
    model.save(workspace)

    def score_split(split: str) -> DataFrame:
        columns = [
            f"{literal(periods[split].cutoff)} AS cutoff",
            "client_id",
            f"'{split}' AS split_name",
        ]
        return model.score_histories(histories[split], periods[split]).selectExpr(
            *columns, "tgt", "score"
        )

    scores = materialize(score_split("train").union(score_split("test")))
    outcomes = scores.withColumnRenamed("tgt", "outcome")
    report = workspace.write_table(
        "decile_report", evaluation.decile_report(outcomes, ["split_name"])
    )
    workspace.report("deciles", [row.asDict() for row in sorted(report.collect())])
    auc_by_split = {
        row.split_name: row.auc
        for row in evaluation.roc_auc(outcomes, ["split_name"]).collect()
    }
    auc_expr = f"double(if(split_name = 'train', {literal(auc_by_split.get('train'))}, {literal(auc_by_split.get('test'))})) AS auc"
    return evaluation.score_deciles(scores, ["split_name"], "client_id").selectExpr(
        *scores.columns, "decile", auc_expr
    )
