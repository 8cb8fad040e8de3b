"""Pay gap between women and men, as it stands and between people in comparable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.plans.people import dedupe_people
from crewlens.sources.tables import Tables


def pay_gap(prior: DataFrame, people: DataFrame) -> DataFrame:
    """Per management board, women's pay against men's in percent; negative when women earn less.

    The adjusted gap is the coefficient of a least-squares fit of log pay on a
    women indicator and one constant per grade and performance.  With such
    constants the fit needs no matrix: each cell's gap counts with the weight
    women x men / people, so two small aggregations give the exact result.
    """
    gender = dedupe_people(people).where(F.col("gender").isin("Female", "Male")).select(
        F.col("id_win").alias("employee_id"), (F.col("gender") == "Female").alias("woman"))
    rate = F.col("current_annualized_rate")
    rows = prior.where(F.col("management_board").isNotNull() & (rate > 0) & (rate < float("inf"))).select(
        "employee_id", "management_board", "grade", "performance", F.log(rate).alias("pay"))
    woman, man = F.when(F.col("woman"), F.col("pay")), F.when(~F.col("woman"), F.col("pay"))
    cells = rows.join(gender, "employee_id").groupBy("management_board", "grade", "performance").agg(
        F.count(woman).alias("w"), F.count(man).alias("m"), F.sum(woman).alias("pay_w"), F.sum(man).alias("pay_m"))
    weight = F.when((F.col("w") > 0) & (F.col("m") > 0), F.col("w") * F.col("m") / (F.col("w") + F.col("m")))
    boards = cells.groupBy("management_board").agg(
        F.sum("w").alias("n_women"), F.sum("m").alias("n_men"),
        F.try_divide(F.sum("pay_w"), F.sum("w")).alias("mean_w"), F.try_divide(F.sum("pay_m"), F.sum("m")).alias("mean_m"),
        (F.sum(weight * (F.col("pay_w") / F.col("w") - F.col("pay_m") / F.col("m"))) / F.sum(weight)).alias("b"))
    percent = lambda logs: F.lit(100.0) * F.expm1(logs)
    return boards.select("management_board", "n_women", "n_men",
                         percent(F.col("mean_w") - F.col("mean_m")).alias("raw_gap"), percent(F.col("b")).alias("adjusted_gap"))


def run_pay_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pay_gap(t.pay_review_prior, t.people)
