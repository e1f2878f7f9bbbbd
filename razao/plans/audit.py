"""Audit aids learned from the stored ledger: cost-center suggestions,
expense forecasts and allocation anomaly scores.

All three are fitted with grouped aggregates (counts, sums, regression
aggregates, means and deviations) and applied with joins, so training and
scoring run distributed and no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from razao.functions.columns import cast_integer_key, cast_numeric_key, month_start, signed_amount, to_date
from razao.operators.keys import join_null_safe


def _known_cost_centers(allocations: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Allocations flagged by whether their raw cost-center code exists in the master."""
    master = cost_centers.select("CODEMP", "CODCCU").distinct().withColumn("_known", F.lit(True))
    return allocations.join(master, ["CODEMP", "CODCCU"], "left").withColumn(
        "_known", F.coalesce("_known", F.lit(False))
    )


def fit_cost_center_model(labelled: DataFrame) -> DataFrame:
    """Most frequent cost center per (company, account) and per (company, branch).

    ``labelled`` holds CODEMP, CTARED, FILRAT and an integer CODCCU. Returns
    one row per level and context with the winning cost center, its count and
    its share of the context (the confidence). Counting is a grouped
    aggregate; the ranking window sees one row per candidate cost center of a
    context, never the allocation rows themselves.
    """
    levels = []
    for level, ctx in (("conta", "CTARED"), ("filial", "FILRAT")):
        counts = (
            labelled.where(F.col(ctx).isNotNull())
            .groupBy("CODEMP", F.col(ctx).cast("decimal(38,0)").alias("_ctx"), "CODCCU")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        w = Window.partitionBy("CODEMP", "_ctx").orderBy(F.col("_n").desc(), F.col("CODCCU").asc())
        tot = Window.partitionBy("CODEMP", "_ctx")
        best = (
            counts.withColumn("_rank", F.row_number().over(w))
            .withColumn("_total", F.sum("_n").over(tot))
            .where(F.col("_rank") == 1)
            .select(
                F.lit(level).alias("BASE"), "CODEMP", "_ctx", F.col("CODCCU").alias("SUGESTAO"),
                (F.col("_n") / F.col("_total")).alias("CONFIANCA"),
            )
        )
        levels.append(best)
    return levels[0].unionByName(levels[1])


def apply_cost_center_model(targets: DataFrame, model: DataFrame) -> DataFrame:
    """Suggest a cost center for each target allocation: account level first, then branch."""
    by_account = model.where(F.col("BASE") == "conta").select(
        "CODEMP", F.col("_ctx").alias("_cta"), F.col("SUGESTAO").alias("_s1"), F.col("CONFIANCA").alias("_c1")
    )
    by_branch = model.where(F.col("BASE") == "filial").select(
        "CODEMP", F.col("_ctx").alias("_fil"), F.col("SUGESTAO").alias("_s2"), F.col("CONFIANCA").alias("_c2")
    )
    t = targets.withColumn("_cta", F.col("CTARED").cast("decimal(38,0)")).withColumn(
        "_fil", F.col("FILRAT").cast("decimal(38,0)")
    )
    j = t.join(by_account, ["CODEMP", "_cta"], "left").join(by_branch, ["CODEMP", "_fil"], "left")
    return j.withColumn("SUGESTAO", F.coalesce("_s1", "_s2")).withColumn(
        "CONFIANCA", F.coalesce("_c1", "_c2")
    ).withColumn(
        "BASE", F.when(F.col("_s1").isNotNull(), F.lit("conta")).when(F.col("_s2").isNotNull(), F.lit("filial"))
    ).drop("_cta", "_fil", "_s1", "_c1", "_s2", "_c2")


def cost_center_suggestion(entries: DataFrame, allocations: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Suggested cost center for allocations whose code is missing or unknown.

    Learns from allocations of existing entries whose raw code is in the
    master: the most frequent cost center of the same company and account,
    falling back to the same company and allocation branch. One row per
    allocation needing a code: its entry, account, branch and original code,
    the suggestion, the level it came from and the share of the context's
    allocations that used it.
    """
    keys = entries.select("CODEMP", "NUMLCT").distinct()
    a = _known_cost_centers(allocations.join(keys, ["CODEMP", "NUMLCT"], "left_semi"), cost_centers)
    train = a.where(F.col("_known")).withColumn("CODCCU", cast_integer_key("CODCCU", strict=False)).where(
        F.col("CODCCU").isNotNull()
    )
    model = fit_cost_center_model(train)
    targets = a.where(~F.col("_known")).select(
        "CODEMP", "NUMLCT", "CTARED", "FILRAT", F.col("CODCCU").alias("CODCCU_ORIGINAL"),
        to_date("DATLCT").alias("DATLCT"), "VLRRAT", "DEBCRE",
    )
    return apply_cost_center_model(targets, model)


def monthly_net(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Net signed allocated amount per company, integer cost center and month (ledger rows only)."""
    keys = entries.select("CODEMP", "NUMLCT", "DATLCT").distinct()
    a = allocations.select("CODEMP", "NUMLCT", "CODCCU", "DEBCRE", "VLRRAT")
    return (
        a.join(keys, ["CODEMP", "NUMLCT"], "inner")
        .where(F.col("DATLCT").isNotNull())
        .groupBy("CODEMP", cast_integer_key("CODCCU", strict=False).alias("CODCCU"), month_start("DATLCT").alias("MES"))
        .agg(F.coalesce(F.sum(signed_amount("DEBCRE", "VLRRAT")), F.lit(0)).cast("decimal(28,2)").alias("VALOR"))
    )


def forecast_series(history: DataFrame, keys: list[str], horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of monthly values for each series.

    ``history`` holds ``keys``, MES (month start) and VALOR. Every series runs from
    its own first month to the last month of the whole history; months without a
    value count as zero. It is fitted by least squares (Spark's ``regr_slope`` and
    ``regr_intercept`` aggregates, so fitting is one grouped aggregate) and
    projected ``horizon`` months past that last month.
    """
    h = history.withColumn("_t", F.months_between("MES", F.lit("2000-01-01").cast("date")).cast("int"))
    end = F.lit(h.agg(F.max("_t")).first()[0]).cast("int")
    span = h.groupBy(*keys).agg(F.min("_t").alias("_first")).select(
        *keys, end.alias("_last"), F.explode(F.sequence(F.col("_first"), end)).alias("_t")
    )
    filled = join_null_safe(span, h.select(*keys, "_t", "VALOR"), keys + ["_t"], "left").withColumn(
        "_y", F.coalesce(F.col("VALOR").cast("double"), F.lit(0.0))
    )
    fit = filled.groupBy(*keys, "_last").agg(
        F.regr_slope("_y", "_t").alias("_b"),
        F.regr_intercept("_y", "_t").alias("_a"),
        F.avg("_y").alias("_mean"),
        F.count(F.lit(1)).alias("MESES_HISTORICO"),
    )
    ahead = fit.select(
        *keys, "_a", "_b", "_mean", "MESES_HISTORICO",
        F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon)).alias("_t"),
    )
    pred = F.when(F.col("_b").isNull(), F.col("_mean")).otherwise(F.col("_a") + F.col("_b") * F.col("_t"))
    return ahead.select(
        *keys,
        F.add_months(F.lit("2000-01-01").cast("date"), F.col("_t")).alias("MES"),
        F.round(pred, 2).cast("decimal(28,2)").alias("PREVISAO"),
        "MESES_HISTORICO",
    )


def expense_forecast(entries: DataFrame, allocations: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of net allocated amount per company and cost center."""
    return forecast_series(monthly_net(entries, allocations), ["CODEMP", "CODCCU"], horizon)


def allocation_anomaly_score(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Score each allocation of an existing entry for unusual amount and combination.

    Two signals, both from grouped aggregates joined back to the rows:

    * Z_VALOR: how many standard deviations the log amount lies from the mean
      log amount of its (company, account) group;
    * RARIDADE: 1 minus the share of the account's allocations that use this
      cost center, so a cost center rarely seen with the account scores high.

    SCORE = |Z_VALOR| + 3 * RARIDADE; larger means more worth auditing.
    """
    keys = entries.select("CODEMP", "NUMLCT").distinct()
    a = allocations.join(keys, ["CODEMP", "NUMLCT"], "left_semi").select(
        "CODEMP", "NUMLCT",
        cast_numeric_key("CTARED").alias("CTARED"),
        cast_integer_key("CODCCU", strict=False).alias("CODCCU"),
        to_date("DATLCT").alias("DATLCT"),
        "VLRRAT", "DEBCRE",
        F.log1p(F.abs(F.col("VLRRAT").cast("double"))).alias("_x"),
    )
    by_account = a.groupBy("CODEMP", "CTARED").agg(
        F.avg("_x").alias("_mu"), F.stddev_pop("_x").alias("_sd"), F.count(F.lit(1)).alias("_na")
    )
    by_pair = a.groupBy("CODEMP", "CTARED", "CODCCU").agg(F.count(F.lit(1)).alias("_np"))
    j = join_null_safe(a, by_account, ["CODEMP", "CTARED"], "left")
    j = join_null_safe(j, by_pair, ["CODEMP", "CTARED", "CODCCU"], "left")
    z = F.when((F.col("_sd") > 0) & F.col("_x").isNotNull(), (F.col("_x") - F.col("_mu")) / F.col("_sd")).otherwise(
        F.lit(0.0)
    )
    rarity = F.lit(1.0) - F.col("_np") / F.col("_na")
    return j.select(
        "CODEMP", "NUMLCT", "CTARED", "CODCCU", "DATLCT", "VLRRAT", "DEBCRE",
        F.round(z, 4).alias("Z_VALOR"),
        F.round(rarity, 4).alias("RARIDADE"),
        F.round(F.abs(z) + 3 * rarity, 4).alias("SCORE"),
    )
