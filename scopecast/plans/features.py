"""Candidate model features: one row per company, one column per candidate.

The job mirrors the emissions feature recipe:

1. region_code becomes one indicator per training region (vocabulary fitted on
   training companies, reused for holdout);
2. sector revenue shares are summed per level-1 code (level-2 rows roll up)
   and inner-joined, so companies without a classified sector row drop out;
3. environmental adjustments are summed per company and left-joined (0 when
   absent);
4. development-goal rows become per-goal counts, left-joined (0 when absent).

All vocabularies are fitted in one small job; everything else is one lazy
plan of partial aggregates and key joins on ``entity_id``.  Model jobs share its
result: the first one commits the table, later ones open it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopecast.functions.expressions import quoted
from scopecast.operators.aggregates import category_counts, group_sum, pivot_sum
from scopecast.operators.encoding import VocabSpec, fit_vocabularies, one_hot, one_hot_names
from scopecast.operators.entities import SPLIT, company_universe
from scopecast.operators.joins import join_optional, join_required
from scopecast.plans.runs import run_store
from scopecast.sources.storage import StageStore
from scopecast.sources.tables import MODEL_TABLES, TARGETS, EmissionInputs

BASE_FEATURES = ["revenue", "overall_score", "environmental_score",
                 "social_score", "governance_score"]
ADJUSTMENT = "env_score_adjustment"
REGION = "region_code"
LEVEL_1 = "nace_level_1_code"
LEVEL_2 = "nace_level_2_code"
SHARE = "revenue_pct"
GOAL = "sdg_id"


def region_names(vocab) -> list[str]:
    return one_hot_names(f"{REGION}_", vocab)


def sector_names(vocab) -> list[str]:
    return [f"sect_{c}_pct" for c in vocab]


def goal_names(vocab) -> list[str]:
    return [f"{GOAL}_{g}" for g in vocab]


@dataclass(frozen=True)
class Vocabularies:
    regions: list
    sectors: list
    goals: list

    def candidates(self) -> list[str]:
        """Candidate features in model order."""
        return (BASE_FEATURES + region_names(self.regions)
                + sector_names(self.sectors) + [ADJUSTMENT]
                + goal_names(self.goals))


def fit_emission_vocabularies(inputs: EmissionInputs) -> Vocabularies:
    """Regions of the training companies, level-1 codes and goal ids of their
    whole child tables, fitted together in one job."""
    found = fit_vocabularies([
        VocabSpec("regions", inputs.train, REGION),
        VocabSpec("sectors", inputs.sectors, LEVEL_1),
        VocabSpec("goals", inputs.goals, GOAL, numeric=True),
    ])
    return Vocabularies(found["regions"], found["sectors"], found["goals"])


def sector_share_wide(sectors: DataFrame, vocab) -> DataFrame:
    """entity_id and one summed share column per level-1 code, for entities
    with at least one classified (non-null level-1) row."""
    out = pivot_sum(sectors, "entity_id", LEVEL_1, SHARE, vocab,
                    sector_names(vocab), require_category=True)
    return out.drop("_n_categorised")


def activity_net(activities: DataFrame) -> DataFrame:
    """entity_id and its net adjustment (NULL/NaN ignored)."""
    return group_sum(activities, "entity_id", ADJUSTMENT, ADJUSTMENT)


def goal_count_wide(goals: DataFrame, vocab) -> DataFrame:
    return category_counts(goals, "entity_id", GOAL, vocab, goal_names(vocab))


@dataclass
class CandidateFrame:
    """Candidate table plus the fitted names it was built with."""

    df: DataFrame
    vocab: Vocabularies
    candidates: list[str] = field(default_factory=list)

    def train_rows(self) -> DataFrame:
        return self.df.where(F.col(SPLIT) == "train")

    def holdout_rows(self) -> DataFrame:
        return self.df.where(F.col(SPLIT) == "holdout")


def company_features(companies: DataFrame, inputs: EmissionInputs, vocab: Vocabularies,
                     keep_unclassified: bool = False) -> DataFrame:
    """``companies`` with every candidate; child rows come from ``inputs``.

    ``keep_unclassified`` keeps companies without a classified sector row, with
    shares of 0.
    """
    wide = one_hot(companies, REGION, vocab.regions)
    shares = sector_share_wide(inputs.sectors, vocab.sectors)
    wide = (join_optional(wide, shares, fill=sector_names(vocab.sectors)) if keep_unclassified
            else join_required(wide, shares))
    wide = join_optional(wide, activity_net(inputs.activities), fill=[ADJUSTMENT])
    goal_cols = goal_names(vocab.goals)
    if goal_cols:
        wide = join_optional(wide, goal_count_wide(inputs.goals, vocab.goals),
                             fill=goal_cols)
    return wide


def candidate_frame(inputs: EmissionInputs, vocab: Vocabularies | None = None,
                    keep_unclassified: bool = False) -> CandidateFrame:
    """entity_id, split, both targets (NULL for holdout) and every candidate."""
    vocab = vocab or fit_emission_vocabularies(inputs)
    companies = company_universe(inputs.train, inputs.holdout,
                                 columns=[REGION, *BASE_FEATURES, *TARGETS])
    wide = company_features(companies, inputs, vocab, keep_unclassified)
    candidates = vocab.candidates()
    cols = ["entity_id", SPLIT, *TARGETS, *candidates]
    return CandidateFrame(wide.select(*[quoted(c) for c in cols]), vocab, candidates)


def candidate_store(inputs: EmissionInputs) -> StageStore:
    """The run folder that all model jobs on the same input files share."""
    return run_store(inputs.train.sparkSession, "candidates", inputs.base_dir, MODEL_TABLES)


def stored_vocabularies(inputs: EmissionInputs) -> Vocabularies:
    """The fitted vocabularies, committed once per set of input files."""
    def fitted() -> DataFrame:
        vocab = fit_emission_vocabularies(inputs)
        rows = [(kind, i, str(v)) for kind in ("regions", "sectors", "goals") for i, v in enumerate(getattr(vocab, kind))]
        return inputs.train.sparkSession.createDataFrame(rows, "kind string, position int, value string")

    found: dict[str, list] = {"regions": [], "sectors": [], "goals": []}
    for r in candidate_store(inputs).parquet("vocabularies", fitted).orderBy("kind", "position").collect():
        found[r["kind"]].append(int(r["value"]) if r["kind"] == "goals" else r["value"])
    return Vocabularies(**found)


def shared_candidates(inputs: EmissionInputs) -> CandidateFrame:
    """The candidate table, built once per set of input files and then opened by every model job."""
    vocab = stored_vocabularies(inputs)
    table = candidate_store(inputs).parquet("candidates", lambda: candidate_frame(inputs, vocab).df)
    return CandidateFrame(table, vocab, vocab.candidates())
