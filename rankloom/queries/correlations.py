"""Exact rank correlation queries."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rankloom.operators import dependence, influence, kendall, matrices, spearman
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize
from rankloom.queries import plain_sql as sql
from rankloom.sources.tables import read_table

SPEARMAN_COLUMNS = (
    "age",
    "aptitude",
    "income",
    "reaction_ms",
    "score_after",
    "score_before",
    "screen_hours",
)
KENDALL_COLUMNS = ("aptitude", "grade_a", "income", "reaction_ms", "screen_hours")
GRADE_COLUMNS = ("grade_a", "grade_b", "grade_c")

_TAU_COLUMNS = ("tau_a", "tau_b", "tau_compat")
_TAUS_SQL = (
    f"n, {sql.TAU_A} AS tau_a, {sql.TAU_B} AS tau_b, {sql.TAU_COMPAT} AS tau_compat"
)
_RHOS_SQL = f"{sql.RHO} AS rho, {sql.RHO_TIE_CORRECTED} AS rho_tie_corrected"


def spearman_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rho over all observations, with and without tie correction."""
    return spearman.spearman_summary(
        read_table(spark, data_dir, "observations"), "x", "y"
    )


SPEARMAN_OVERALL_SQL = f"""
    SELECT count(rx) AS n, coalesce(sum((rx - ry) ** 2), 0) AS sum_d2, {_RHOS_SQL}
    FROM {sql.ranked("observations", "x", "y")}"""


def spearman_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rho per study, with and without tie correction."""
    return spearman.spearman_summary(
        read_table(spark, data_dir, "observations"), "x", "y", ["study_id"]
    ).drop("sum_d2")


SPEARMAN_BY_STUDY_SQL = f"""
    SELECT study_id, count(rx) AS n, {_RHOS_SQL}
    FROM {sql.ranked("observations", "x", "y", "study_id")} GROUP BY study_id"""


def concordance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the concordant, discordant and tied observation pairs per study."""
    counts = kendall.concordance_counts(
        read_table(spark, data_dir, "observations"), "x", "y", ["study_id"]
    )
    return counts.withColumns(
        {name: expr(f"bigint({name})") for name in kendall.PAIR_CLASSES}
    )


CONCORDANCE_COUNTS_SQL = f"""
    SELECT g AS study_id, n, c AS concordant, d AS discordant, tx AS tied_x, ty AS tied_y, txy AS tied_xy
    FROM {sql.pair_counts("observations", "x", "y", "study_id")}"""


def kendall_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-a, tau-b (tie-adjusted) and the legacy variant over all observations."""
    counts = kendall.concordance_counts(
        read_table(spark, data_dir, "observations"), "x", "y"
    )
    return counts.select("n", *map(kendall.pair_measure, _TAU_COLUMNS))


KENDALL_OVERALL_SQL = (
    f"SELECT {_TAUS_SQL} FROM {sql.pair_counts('observations', 'x', 'y')}"
)


def kendall_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-a, tau-b and the legacy variant per study."""
    counts = kendall.concordance_counts(
        read_table(spark, data_dir, "observations"), "x", "y", ["study_id"]
    )
    return counts.select("study_id", "n", *map(kendall.pair_measure, _TAU_COLUMNS))


KENDALL_BY_STUDY_SQL = f"SELECT g AS study_id, {_TAUS_SQL} FROM {sql.pair_counts('observations', 'x', 'y', 'study_id')}"


def customer_activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations between customers' order counts and total spend.

    Prices are summed as decimals so that equal totals tie regardless of summation order.
    """
    orders = read_table(spark, data_dir, "orders").filter(
        "o_custkey IS NOT NULL AND abs(o_totalprice) < 1e15"
    )
    agg_exprs = expr("count(*) AS orders"), expr(
        "sum(cast(o_totalprice AS decimal(18, 2))) AS spent"
    )
    customers = materialize(
        orders.groupBy("o_custkey").agg(*agg_exprs).drop("o_custkey")
    )
    rhos = spearman.spearman_summary(customers, "orders", "spent").drop("sum_d2")
    tau = kendall.concordance_counts(customers, "orders", "spent").select(
        kendall.pair_measure("tau_b")
    )
    return join_lookup(rhos, tau, on=[])


CUSTOMER_ACTIVITY_CORRELATION_SQL = f"""
    WITH customers AS (SELECT count(*) AS x, sum(o_totalprice::VARCHAR::DECIMAL(18, 2)) AS y FROM orders
                       WHERE o_custkey IS NOT NULL AND abs(o_totalprice) < 1e15 GROUP BY o_custkey)
    SELECT count(rx) AS n, {_RHOS_SQL}, (SELECT {sql.TAU_B} FROM {sql.pair_counts("customers", "x", "y")}) AS tau_b
    FROM {sql.ranked("customers", "x", "y")}"""


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman's rho for subject columns that have missing values in different rows."""
    return matrices.spearman_matrix(
        read_table(spark, data_dir, "subjects"), SPEARMAN_COLUMNS
    )


SPEARMAN_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(rx) AS n, {_RHOS_SQL} FROM {sql.ranked('subjects', a, b)}"
    for a, b in combinations(SPEARMAN_COLUMNS, 2)
)


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Kendall's tau for five subject columns, ranging from low to high cardinality."""
    return matrices.kendall_matrix(
        read_table(spark, data_dir, "subjects"), KENDALL_COLUMNS
    )


KENDALL_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, n, {sql.TAU_A} AS tau_a, {sql.TAU_B} AS tau_b
        FROM {sql.pair_counts("subjects", a, b)}"""
    for a, b in combinations(KENDALL_COLUMNS, 2)
)


def ordinal_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gamma and Somers' D (both directions) between ``grade_a`` and ``score_after`` per cohort."""
    # Grades and scores have low cardinality, so the frequency table stays small for any number of subjects.
    frequencies = materialize(
        read_table(spark, data_dir, "subjects")
        .groupBy("cohort", "grade_a", "score_after")
        .count()
    )
    counts = kendall.concordance_counts(
        frequencies, "grade_a", "score_after", ["cohort"], weight="count"
    )
    aliases = {
        "gamma": "gamma",
        "somers_d_y": "somers_d_score",
        "somers_d_x": "somers_d_grade",
    }
    return counts.select(
        "cohort",
        "n",
        *[
            kendall.pair_measure(measure).alias(name)
            for measure, name in aliases.items()
        ],
    )


ORDINAL_ASSOCIATION_SQL = f"""
    SELECT g AS cohort, n, (c - d) / nullif(c + d, 0) AS gamma, (c - d) / nullif(c + d + ty, 0) AS somers_d_score,
           (c - d) / nullif(c + d + tx, 0) AS somers_d_grade
    FROM {sql.pair_counts("subjects", "grade_a", "score_after", "cohort")}"""


def partial_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial rank correlation of screen time and ``score_after`` per cohort, controlling for aptitude."""
    subjects = read_table(spark, data_dir, "subjects")
    return spearman.partial_spearman(
        subjects, "screen_hours", "score_after", "aptitude", ["cohort"]
    )


PARTIAL_SPEARMAN_SQL = f"""
    WITH marked AS (SELECT *, NOT isnan(screen_hours) AND score_after IS NOT NULL AND aptitude IS NOT NULL AS ok
                    FROM subjects),
         complete AS (SELECT cohort, if(ok, screen_hours, NULL) AS x, if(ok, score_after, NULL) AS y,
                             if(ok, aptitude, NULL) AS z FROM marked),
         ranked AS (SELECT cohort, {", ".join(f"{sql.rank(name, 'cohort')} AS r{name}" for name in "xyz")}
                    FROM complete),
         pairwise AS (SELECT cohort, count(rx) AS n, nullif(corr(rx, ry), 'nan') AS rho_xy,
                             nullif(corr(rx, rz), 'nan') AS rho_xz, nullif(corr(ry, rz), 'nan') AS rho_yz,
                             (1 - rho_xz ** 2) * (1 - rho_yz ** 2) AS v FROM ranked GROUP BY cohort)
    SELECT * EXCLUDE (v), CASE WHEN v >= 1e-12 THEN (rho_xy - rho_xz * rho_yz) / sqrt(v) END AS partial_rho
    FROM pairwise"""


def judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-rater agreement (Kendall's W) across the three grade columns per cohort."""
    graded = read_table(spark, data_dir, "subjects").dropna(subset=GRADE_COLUMNS)
    return spearman.rater_agreement(graded, GRADE_COLUMNS, ["cohort"])


JUDGE_AGREEMENT_SQL = f"""
    SELECT cohort, count(*) AS n, 12 * n * var_pop(total) / nullif(9 * (n ** 3 - n) - 3 * sum(ties), 0) AS w
    FROM (SELECT cohort, {" + ".join(sql.rank(grade, "cohort") for grade in GRADE_COLUMNS)} AS total,
                 {" + ".join(f"(count(*) OVER (PARTITION BY cohort, {grade}) ** 2 - 1)" for grade in GRADE_COLUMNS)} AS ties
          FROM subjects WHERE grade_a IS NOT NULL AND grade_b IS NOT NULL AND grade_c IS NOT NULL)
    GROUP BY cohort"""


def kendall_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's concordant and discordant pair counts and leave-one-out tau within its study."""
    observations = read_table(spark, data_dir, "observations").drop("observed_at")
    return influence.kendall_influence(observations, "x", "y", ["study_id"]).drop(
        "x", "y"
    )


KENDALL_INFLUENCE_SQL = """
    WITH points AS (SELECT * FROM observations WHERE NOT isnan(x) AND NOT isnan(y)),
         partners AS (SELECT a.obs_id, a.study_id, count(*) AS n,
                             count(*) FILTER (a.x < b.x AND a.y < b.y OR a.x > b.x AND a.y > b.y) AS c,
                             count(*) FILTER (a.x < b.x AND a.y > b.y OR a.x > b.x AND a.y < b.y) AS d
                      FROM points a JOIN points b ON a.study_id IS NOT DISTINCT FROM b.study_id GROUP BY ALL)
    SELECT obs_id, study_id, c AS concordant, d AS discordant, s / nullif(n * (n - 1) / 2, 0) AS tau_a,
           (s - c + d) / nullif((n - 1) * (n - 2) / 2, 0) AS tau_without
    FROM (SELECT *, sum(c - d) OVER (PARTITION BY study_id) / 2 AS s FROM partners)"""


def nonmonotone_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Chatterjee's xi per study to measure dependence of y on x, even if non-monotonic (e.g. U-shaped)."""
    return dependence.chatterjee_xi(
        read_table(spark, data_dir, "observations"), "x", "y", ["obs_id"], ["study_id"]
    )


NONMONOTONE_DEPENDENCE_SQL = f"""
    WITH ranked AS (SELECT *, count(vy) OVER (PARTITION BY g) AS n, count(vy) OVER (PARTITION BY g ORDER BY vy) AS r,
                           count(vy) OVER (PARTITION BY g ORDER BY vy DESC) AS l
                    FROM {sql.complete("observations", "x", "y", "study_id")}),
         jumps AS (SELECT *, abs(r - lag(r) OVER (PARTITION BY g ORDER BY vx, obs_id)) AS jump FROM ranked)
    SELECT study_id, n, 1 - n * sum(jump) FILTER (vx IS NOT NULL) / nullif(2 * sum(l * (n - l)), 0) AS xi
    FROM jumps GROUP BY study_id, n"""
