"""Score later deliveries with the models fitted on the known companies.

The models are a committed stage of the submission job: vocabularies, selected
features and both final fits.  Scoring opens them; it fits nothing and reads no training
row.  Only when no job has fitted them yet are they made first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.functions.expressions import quoted
from scopecast.plans import modeling as m
from scopecast.plans.delivery_jobs import Ingested, ingest
from scopecast.plans.features import BASE_FEATURES, REGION, Vocabularies, company_features, stored_vocabularies
from scopecast.plans.submission_jobs import stored_run
from scopecast.sources.tables import TARGETS, load_inputs


def latest_companies(ingested: Ingested) -> DataFrame:
    """The last delivered line of every company, by file name and line number; no targets on holdout lines."""
    columns = [REGION, *BASE_FEATURES, *TARGETS]
    holdout = ingested.typed["holdout"].withColumns({t: F.lit(None).cast("double") for t in TARGETS})
    place = ["file_name", "line_no"]
    lines = (ingested.typed["companies"].select("entity_id", *place, *columns)
             .unionByName(holdout.select("entity_id", *place, *columns)))
    last = lines.groupBy("entity_id").agg(F.max_by(F.struct(*columns), F.struct(*place)).alias("last"))
    return last.select("entity_id", "last.*")


def scored_companies(companies: DataFrame, ingested: Ingested, vocab: Vocabularies, run: m.ModelRun) -> DataFrame:
    """entity_id, target, predicted and actual; companies need no child rows.

    A company without a number that the model uses has no prediction.
    """
    wide = company_features(companies, ingested.inputs(), vocab, keep_unclassified=True)
    rows = []
    for spec in run.specs:
        fit = run.final_fits[spec.column]
        known = F.lit(True)
        for name in set(BASE_FEATURES) & set(fit.features):
            known = known & quoted(name).isNotNull() & ~F.isnan(quoted(name))
        rows.append(F.struct(F.lit(spec.column).alias("target"),
                             F.when(known, run.prediction(spec, fit)).alias("predicted"),
                             F.col(spec.column).alias("actual")))
    return wide.select("entity_id", F.inline(F.array(*rows)))


def score_new_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted emissions of every delivered company beside the delivered ones."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    run, ingested = stored_run(inputs), ingest(spark, base_dir)
    return scored_companies(latest_companies(ingested), ingested, stored_vocabularies(inputs), run)
