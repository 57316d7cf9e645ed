"""Deliveries closed from their own files: their rosters scored and checked against their own answer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.plans.promoter import promoter_base, score_promoters
from payline.reconcile.promoter import AGREE, DIFFERENT, ONLY_LEGACY, ONLY_OURS, promoter_reconcile

BY = "entrega"


def score_deliveries(roster: DataFrame, targets: DataFrame, actuals: DataFrame, adherence: DataFrame, weights: DataFrame, ladder: DataFrame) -> DataFrame:
    """The promoter scorecard of every delivery's roster."""
    return score_promoters(promoter_base(roster, targets, actuals, carry=[BY]), adherence, weights, ladder)


def compare_deliveries(scored: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """Each delivery's scores against its own answer key; deliveries without one have no rows."""
    with_key = answer_keys.select(BY).distinct()
    return promoter_reconcile(scored.join(with_key, BY, "left_semi"), answer_keys, by=[BY])


def delivery_status(files: DataFrame, scored: DataFrame, compared: DataFrame) -> DataFrame:
    """One row per delivery of ``files``: what was scored, how it compares, and whether it can be closed."""
    scores = scored.groupBy(BY).agg(
        F.first("FonteEstrutura").alias("FonteEstrutura"), F.count("*").alias("Rotas"), F.avg("AtingimentoTotal").alias("MediaAtingimento"),
        F.avg("EscalaAtingida").alias("MediaEscala"),
    )
    names = {"QtdOK": AGREE, "QtdDiferente": DIFFERENT, "QtdSoPipeline": ONLY_OURS, "QtdSoGabarito": ONLY_LEGACY}
    status = F.col("StatusComparacao")
    checks = compared.groupBy(BY).agg(*[F.count_if(status == text).alias(name) for name, text in names.items()], F.count_if(status != AGREE).alias("_open"))
    both = files.select(BY).distinct().join(scores, BY, "left").join(checks, BY, "left")
    situation = (
        F.when(F.col("Rotas").isNull(), "Sem estrutura").when(F.col("_open").isNull(), "Sem gabarito")
        .when(F.col("_open") > 0, "Com diferenças").otherwise("Conferida")
    )
    return both.select(
        BY, "FonteEstrutura", situation.alias("Situacao"), F.coalesce("Rotas", F.lit(0).cast("long")).alias("Rotas"), "MediaAtingimento", "MediaEscala", *names
    )
