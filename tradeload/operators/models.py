"""Models over fact lines: weight-value regression, imputation, anomaly
scores, partner segmentation and a monthly export forecast.

Each model is fitted with grouped aggregations (sufficient statistics) or
Spark ML, and applied with a broadcast join of the small parameter table.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeload.functions.codes import chapter
from tradeload.config import materialize
from tradeload.operators.complexity import with_one_row
from tradeload.schema import EXPORT

MODEL_GROUP = ["movimentacao", "co_sh2"]


def regression_lines(facts: DataFrame) -> DataFrame:
    valid = facts.where((F.col("vl_fob") > 0) & (F.col("kg_liquido") > 0) & F.col("co_ncm").isNotNull())
    return valid.select(
        "movimentacao", chapter(F.col("co_ncm")).alias("co_sh2"),
        F.log(F.col("vl_fob").cast("double")).alias("x"), F.log(F.col("kg_liquido").cast("double")).alias("y"),
    )


def weight_value_regression(facts: DataFrame, min_lines: int = 10) -> DataFrame:
    """Least squares ``ln kg = a + b ln fob`` per flow and chapter.

    Two passes over the training lines: group means first, then centred
    sums, which keeps the slope accurate when values are large.
    """
    lines = regression_lines(facts)
    means = lines.groupBy(*MODEL_GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.min("x").alias("x_lo"), F.max("x").alias("x_hi"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    ).where((F.col("n") >= min_lines) & (F.col("x_lo") < F.col("x_hi")))
    centred = lines.join(means, MODEL_GROUP).select(
        *MODEL_GROUP, "n", "mx", "my", "y_varies",
        (F.col("x") - F.col("mx")).alias("dx"), (F.col("y") - F.col("my")).alias("dy"),
    )
    sums = centred.groupBy(*MODEL_GROUP, "n", "mx", "my", "y_varies").agg(
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    ).where(F.col("sxx") > 0)
    b = F.col("sxy") / F.col("sxx")
    fitted = sums.withColumn("b", b).withColumn("a", F.col("my") - F.col("b") * F.col("mx"))
    # A constant weight has no variance to explain: r2 is then null.
    r2 = F.when(F.col("y_varies"), 1.0 - (F.col("syy") - F.col("b") * F.col("sxy")) / F.col("syy"))
    return fitted.select(*MODEL_GROUP, "n", "a", "b", r2.alias("r2"))


def impute_missing_weights(facts: DataFrame, model: DataFrame) -> DataFrame:
    """``exp(a + b ln fob)`` for lines without a weight; null when their group has no model."""
    missing = facts.where(F.col("kg_liquido").isNull() & F.col("co_ncm").isNotNull() & (F.col("vl_fob") > 0))
    lines = missing.select("src_file", "line_no", "movimentacao", chapter(F.col("co_ncm")).alias("co_sh2"), "vl_fob")
    # Fitted once: a few hundred rows, however many lines they were learnt from.
    joined = lines.join(materialize(model.select(*MODEL_GROUP, "a", "b")), MODEL_GROUP, "left")
    kg = F.exp(F.col("a") + F.col("b") * F.log(F.col("vl_fob").cast("double")))
    return joined.select("src_file", "line_no", "co_sh2", kg.alias("kg_imputed"))


def unit_value_anomaly_scores(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Score each fact line against a profile learned from earlier years.

    ``history`` holds stored rows of past years in the fact layout.  Per flow
    and product the profile has the mean and spread of log value per kg and
    of log kg per statistical unit; route (mode, office) and partner
    frequencies come from the same years.  A line's score adds the absolute
    z-scores of its two ratios and the surprisal (``-ln p``) of its route
    and partner given its product; unknown products and unseen routes get
    the largest surprisal of the flow.
    """
    key = ["movimentacao", "co_ncm"]

    def features(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            F.when((F.col("vl_fob") > 0) & (F.col("kg_liquido") > 0),
                   F.log(F.col("vl_fob").cast("double") / F.col("kg_liquido").cast("double"))).alias("luv"),
            F.when((F.col("kg_liquido") > 0) & (F.col("qt_estat") > 0),
                   F.log(F.col("kg_liquido").cast("double") / F.col("qt_estat").cast("double"))).alias("lkq"),
        )

    past = features(history.where(F.col("co_ncm").isNotNull()))
    profile = past.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_p"),
        F.avg("luv").alias("luv_mu"), F.stddev_pop("luv").alias("luv_sd"),
        F.avg("lkq").alias("lkq_mu"), F.stddev_pop("lkq").alias("lkq_sd"),
    )
    # Route and partner counts travel with the product profile as maps
    # (bounded by the mode, office and country code sets), so the fact
    # lines are joined once, on the product key, instead of three times.
    routes = (
        past.where(F.col("co_via").isNotNull() & F.col("co_urf").isNotNull())
        .groupBy(*key, "co_via", "co_urf").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*key, "co_via").agg(F.map_from_entries(F.collect_list(F.struct("co_urf", "n"))).alias("by_office"))
        .groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("co_via", "by_office"))).alias("routes"))
    )
    partners = (
        past.where(F.col("co_pais").isNotNull()).groupBy(*key, "co_pais").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("co_pais", "n"))).alias("partners"))
    )
    model = profile.join(routes, key, "left").join(partners, key, "left")
    floor = past.groupBy("movimentacao").agg(F.log(F.count(F.lit(1)) + 1.0).alias("max_surprise"))
    lines = features(facts)
    scored = (
        lines.join(model, key, "left")
        .join(F.broadcast(floor), "movimentacao", "left")
        .withColumn("n_r", F.when(F.col("co_via").isNotNull() & F.col("co_urf").isNotNull(),
                                  F.element_at(F.element_at("routes", F.col("co_via")), F.col("co_urf"))))
        .withColumn("n_c", F.when(F.col("co_pais").isNotNull(), F.element_at("partners", F.col("co_pais"))))
    )

    def z(value: str, mu: str, sd: str):
        return F.coalesce(F.when(F.col(sd) > 0, F.abs(F.col(value) - F.col(mu)) / F.col(sd)), F.lit(0.0))

    def surprise(count: str):
        return F.coalesce(-F.log((F.col(count) + 0.5) / (F.col("n_p") + 1.0)), F.col("max_surprise"), F.lit(0.0))

    out = scored.select(
        "src_file", "line_no", "movimentacao", "co_ano", "co_ncm",
        z("luv", "luv_mu", "luv_sd").alias("value_z"),
        z("lkq", "lkq_mu", "lkq_sd").alias("weight_z"),
        surprise("n_r").alias("route_surprise"),
        surprise("n_c").alias("partner_surprise"),
        F.col("n_p").isNull().alias("unknown_product"),
    )
    total = F.col("value_z") + F.col("weight_z") + F.col("route_surprise") + F.col("partner_surprise")
    return out.withColumn("score", total)


def partner_product_mix(facts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per flow and partner: ``features``, each chapter's share of its trade value.

    Returns the frame and the chapter codes in vector order.  A partner's
    chapters (at most a hundred two-digit codes) are gathered as a map and
    laid out as a dense vector.
    """
    valid = facts.where(F.col("co_pais").isNotNull() & F.col("co_ncm").isNotNull() & (F.col("vl_fob") > 0))
    by_chapter = valid.groupBy("movimentacao", "co_pais", chapter(F.col("co_ncm")).alias("co_sh2")).agg(
        F.sum(F.col("vl_fob").cast("double")).alias("fob")
    )
    chapters = sorted(r[0] for r in by_chapter.select("co_sh2").distinct().collect())
    per_partner = by_chapter.groupBy("movimentacao", "co_pais").agg(
        F.map_from_entries(F.collect_list(F.struct("co_sh2", "fob"))).alias("m"), F.sum("fob").alias("total")
    )
    dense = F.transform(F.array(*[F.lit(c) for c in chapters]),
                        lambda c: F.coalesce(F.element_at("m", c), F.lit(0.0)) / F.col("total"))
    return per_partner.select("movimentacao", "co_pais", array_to_vector(dense).alias("features"), dense.alias("shares")), chapters


def partner_clusters(facts: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means segments of partners with similar chapter mixes, per flow.

    Output: ``movimentacao, co_pais, cluster, main_chapter, main_share``.
    """
    mix, chapters = partner_product_mix(facts)
    # One row per flow and partner; the fitting passes reuse it instead of
    # re-aggregating the lines, and it is small, so few partitions suffice.
    mix = materialize(mix)
    mix = materialize(mix.coalesce(max(1, mix.count() // 100_000)))
    results = []
    for flow in sorted(r[0] for r in mix.select("movimentacao").distinct().collect()):
        part = mix.where(F.col("movimentacao") == flow)
        n = part.count()
        if n == 0:
            continue
        model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(part)
        results.append(model.transform(part))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    best = F.array_max("shares")
    main = F.element_at(F.array(*[F.lit(c) for c in chapters]), F.array_position("shares", best).cast("int"))
    return out.select("movimentacao", "co_pais", F.col("cluster").cast("int").alias("cluster"),
                      main.alias("main_chapter"), best.alias("main_share"))


def monthly_export_values(facts: DataFrame, history: DataFrame, first_file_year: int) -> DataFrame:
    """``co_ano, co_sh2, co_mes, fob``: export value per chapter and month.

    Years from ``first_file_year`` on come from the landed files (``facts``),
    earlier years from the stored rows (``history``).
    """
    rows = facts.where((F.col("movimentacao") == EXPORT) & (F.col("co_ano") >= first_file_year)).select(
        "co_ano", "co_mes", "co_ncm", "vl_fob"
    ).unionByName(history.where(F.col("co_ano") < first_file_year).select("co_ano", "co_mes", "co_ncm", "vl_fob"))
    valid = rows.where(F.col("co_ncm").isNotNull() & F.col("co_mes").isNotNull() & F.col("vl_fob").isNotNull())
    return valid.groupBy("co_ano", chapter(F.col("co_ncm")).alias("co_sh2"), "co_mes").agg(
        F.sum(F.col("vl_fob").cast("double")).alias("fob")
    )


def seasonal_average(monthly: DataFrame, year: int, last: DataFrame) -> DataFrame:
    """``co_sh2, co_mes, seasonal_fob``: average value of ``year``'s later months over the years before it."""
    m = with_one_row(monthly.where(F.col("co_ano") < year), last)
    past_years = max(m.select("co_ano").distinct().count(), 1)
    return m.where(F.col("co_mes") > F.col("last_month")).groupBy("co_sh2", "co_mes").agg(
        (F.sum("fob") / F.lit(past_years)).alias("seasonal_fob")
    )


def run_rate_forecast(monthly: DataFrame, year: int, last: DataFrame) -> DataFrame:
    """Forecast ``year``'s months after ``last.last_month`` at each chapter's monthly run rate.

    The run rate is the chapter's value so far in ``year`` divided by the
    number of published months.  Held out on the closed year, this tracked
    the later months far better than seasonal averages of earlier years
    (see ``forecast_backtest``).
    """
    m = with_one_row(monthly.where(F.col("co_ano") == year), last).where(F.col("co_mes") <= F.col("last_month"))
    published = m.select("co_mes").distinct().count()
    rate = m.groupBy("co_sh2").agg(F.sum("fob").alias("ytd_fob")).withColumn(
        "run_rate", F.col("ytd_fob") / F.lit(max(published, 1))
    )
    # The remaining months of the year: at most eleven rows.
    later = with_one_row(
        monthly.sparkSession.createDataFrame([(f"{i:02d}",) for i in range(1, 13)], "co_mes string"), last
    ).where(F.col("co_mes") > F.col("last_month")).select("co_mes")
    return with_one_row(rate, F.broadcast(later).agg(F.collect_list("co_mes").alias("months"))).select(
        F.lit(year).cast("smallint").alias("co_ano"), F.explode("months").alias("co_mes"), "co_sh2",
        "ytd_fob", F.lit(published).cast("long").alias("published_months"), F.col("run_rate").alias("forecast_fob"),
    )


def forecast_monthly_exports(facts: DataFrame, history: DataFrame, open_year: int = 2023) -> DataFrame:
    """Export value per chapter for the open year's months not yet published.

    The published months end at the open year's latest month; each later
    month is forecast at the chapter's run rate so far this year.
    """
    monthly = materialize(monthly_export_values(facts, history, open_year - 1))
    last = monthly.where(F.col("co_ano") == open_year).agg(F.max("co_mes").alias("last_month"))
    return run_rate_forecast(monthly, open_year, last)


def forecast_backtest(facts: DataFrame, history: DataFrame, open_year: int = 2023) -> DataFrame:
    """Held-out accuracy of the forecast, replayed on the closed year.

    The closed year is forecast as if only the months the open year has
    published were known, and compared with its actual later months.  Per
    chapter: months, forecast and actual value, absolute error, absolute
    percentage error, and the error of the seasonal average of the earlier
    (stored) years for comparison.
    """
    closed = open_year - 1
    monthly = materialize(monthly_export_values(facts, history, closed))
    last = monthly.where(F.col("co_ano") == open_year).agg(F.max("co_mes").alias("last_month"))
    upto = monthly.where(F.col("co_ano") <= closed)
    predicted = run_rate_forecast(upto, closed, last).join(seasonal_average(upto, closed, last), ["co_sh2", "co_mes"], "left")
    actual = monthly.where(F.col("co_ano") == closed).select("co_sh2", "co_mes", F.col("fob").alias("actual"))
    joined = predicted.join(actual, ["co_sh2", "co_mes"], "left").select(
        "co_sh2", "forecast_fob", F.coalesce("actual", F.lit(0.0)).alias("actual"),
        F.coalesce("seasonal_fob", F.lit(0.0)).alias("seasonal_fob"),
    )
    out = joined.groupBy("co_sh2").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("forecast_fob").alias("forecast_fob"),
        F.sum("actual").alias("actual_fob"),
        F.sum("seasonal_fob").alias("seasonal_fob"),
        F.sum(F.abs(F.col("forecast_fob") - F.col("actual"))).alias("abs_error"),
        F.sum(F.abs(F.col("seasonal_fob") - F.col("actual"))).alias("seasonal_abs_error"),
    )
    return out.withColumn("abs_pct_error", F.when(F.col("actual_fob") > 0, F.col("abs_error") / F.col("actual_fob")))
