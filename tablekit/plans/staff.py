"""Jobs over staff records (``employees``): department statistics, top
earners, salary context, reporting-line traversal and a row update.

``mgr`` is the manager's ``empno``; 0 marks a department head. A null
``mgr`` or one naming nobody on file also ends a reporting chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.aggregates import group_agg
from tablekit.operators.hierarchy import ancestor_paths, children_of_reachable, leaf_nodes, organisation_totals, tree_to_json
from tablekit.operators.maintenance import update_where
from tablekit.operators.windows import group_stats_on_rows, top_k_per_group
from tablekit.session import work_path
from tablekit.sources.tables import load_table

# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# ---------------------------------------------------------------------------

TOP_PAID_PER_DEPARTMENT_SQL = """
SELECT empno, ename, job, sal, deptno, CAST(r AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY deptno ORDER BY sal DESC) AS r FROM employees
) WHERE r <= 1
"""

DEPARTMENT_JOB_AGGREGATES_SQL = """
SELECT deptno, job, CAST(count(*) AS BIGINT) AS n_employees, min(sal) AS min_sal, max(sal) AS max_sal,
       CAST(sum(sal) AS BIGINT) AS sum_sal, avg(sal) AS avg_sal, avg(comm) AS avg_comm
FROM employees GROUP BY deptno, job
"""

DEPARTMENT_SALARY_CONTEXT_SQL = """
SELECT empno, deptno, sal, avg(sal) OVER w AS dept_avg_sal, max(sal) OVER w AS dept_max_sal,
       sal = max(sal) OVER w AS is_top
FROM employees WINDOW w AS (PARTITION BY deptno)
"""

SALARY_CENTERED_BY_DEPARTMENT_SQL = """
SELECT empno, deptno, sal - avg(sal) OVER (PARTITION BY deptno) AS centered_sal,
       CAST(trunc(sal - avg(sal) OVER (PARTITION BY deptno)) AS BIGINT) AS centered_trunc
FROM employees
"""

EMPLOYEE_CHAIN_OF_COMMAND_SQL = """
WITH RECURSIVE e AS (
  SELECT empno, CASE WHEN mgr IS NULL OR mgr = 0 OR mgr NOT IN (SELECT empno FROM employees)
                     THEN NULL ELSE mgr END AS p
  FROM employees
), walk AS (
  SELECT empno, CAST([] AS BIGINT[]) AS anc FROM e WHERE p IS NULL
  UNION ALL
  SELECT e.empno, list_append(w.anc, w.empno) FROM e JOIN walk w ON e.p = w.empno
)
SELECT empno, anc AS ancestors, CAST(len(anc) AS INTEGER) AS depth FROM walk
"""

EMPLOYEE_DIRECT_REPORTS_SQL = """
WITH RECURSIVE r AS (
  SELECT empno FROM employees WHERE mgr = 0
  UNION ALL
  SELECT e.empno FROM employees e JOIN r ON e.mgr = r.empno
)
SELECT e.mgr AS manager, e.empno AS report FROM employees e
WHERE e.empno IN (SELECT empno FROM r) AND e.mgr IN (SELECT empno FROM r)
"""

EMPLOYEE_LEAF_STAFF_SQL = """
SELECT empno, ename FROM employees
WHERE empno NOT IN (SELECT mgr FROM employees WHERE mgr IS NOT NULL)
"""

EMPLOYEE_SALARY_UPDATE_SQL = """
SELECT empno, ename, job, mgr, hiredate,
       CASE WHEN job = 'CLERK' THEN CAST(round(CAST(sal AS DECIMAL(18, 2)) * 1.1) AS INTEGER) ELSE sal END AS sal,
       comm, deptno
FROM employees
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "employees")


def top_paid_per_department(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Highest-paid employees of each department (rank with gaps, ties kept)."""
    e = employees(spark, data_dir).select("empno", "ename", "job", "sal", "deptno")
    return top_k_per_group(e, "deptno", F.col("sal").desc(), k, "rank").withColumn(
        "rank", F.col("rank").cast("int")
    )


def department_job_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics per (department, job)."""
    return group_agg(
        employees(spark, data_dir),
        ["deptno", "job"],
        {
            "n_employees": F.count(F.lit(1)),
            "min_sal": F.min("sal"),
            "max_sal": F.max("sal"),
            "sum_sal": F.sum("sal").cast("bigint"),
            "avg_sal": F.avg("sal"),
            "avg_comm": F.avg("comm"),
        },
    )


def department_salary_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with the department mean and maximum salary, and whether
    they earn the maximum (ties all true)."""
    e = employees(spark, data_dir).select("empno", "deptno", "sal")
    e = group_stats_on_rows(e, "deptno", {"dept_avg_sal": F.avg("sal"), "dept_max_sal": F.max("sal")})
    return e.select("empno", "deptno", "sal", "dept_avg_sal", "dept_max_sal",
                    (F.col("sal") == F.col("dept_max_sal")).alias("is_top"))


def salary_centered_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary minus the department mean, and that difference truncated toward zero.

    The mean is a grouped aggregate joined back, so a large department is
    reduced map-side instead of being loaded into one task.
    """
    e = group_stats_on_rows(employees(spark, data_dir).select("empno", "deptno", "sal"), "deptno",
                            {"_mean": F.avg("sal")})
    centered = F.col("sal") - F.col("_mean")
    return e.select("empno", "deptno", centered.alias("centered_sal"), centered.cast("bigint").alias("centered_trunc"))


def employee_chain_of_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-first list of the managers above each employee."""
    paths = ancestor_paths(employees(spark, data_dir), "empno", "mgr", root_values=(0,))
    return paths.select("empno", "ancestors", F.col("depth").cast("int"))


def employee_direct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """(manager, report) pairs under every department head."""
    pairs = children_of_reachable(employees(spark, data_dir), "empno", "mgr", root_values=(0,))
    return pairs.select(F.col("parent").alias("manager"), F.col("child").alias("report"))


def employee_leaf_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who manage nobody."""
    return leaf_nodes(employees(spark, data_dir), "empno", "mgr").select("empno", "ename")


def employee_org_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested JSON document per root of the reporting tree."""
    return tree_to_json(employees(spark, data_dir), "empno", "mgr", ["empno", "ename"], root_values=(0,))


def employee_salary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every clerk a 10% raise (rounded half up), write the table's next
    state and return it read back."""
    e = employees(spark, data_dir)
    raised = F.round(F.col("sal").cast("decimal(18,2)") * F.lit(1.1).cast("decimal(2,1)"), 0).cast("int")
    nxt = update_where(e, F.col("job") == "CLERK", {"sal": raised})
    path = work_path(spark, "employees_next")
    nxt.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Hire dates are d-MMM-yy; two-digit years from 70 are 19xx, below 70 20xx.
HIRE_CENTURY_PIVOT = 70

EMPLOYEE_RUNNING_PAYROLL_SQL = """
WITH e AS (
  SELECT empno, deptno, sal, string_split(hiredate, '-') AS p FROM employees
), d AS (
  SELECT empno, deptno, sal,
         try_strptime(p[1] || '-' || p[2] || '-' ||
           CAST(CASE WHEN TRY_CAST(p[3] AS INTEGER) >= 70 THEN 1900 ELSE 2000 END + TRY_CAST(p[3] AS INTEGER) AS VARCHAR),
           '%d-%b-%Y')::DATE AS hire_date
  FROM e
)
SELECT empno, deptno, hire_date, sal,
       CAST(sum(sal) OVER (PARTITION BY deptno ORDER BY hire_date NULLS FIRST
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_payroll
FROM d
"""


def hire_date(c) -> F.Column:
    """A ``d-MMM-yy`` hire date as a date (two-digit years from 70 are 19xx)."""
    parts = F.split(c, "-")
    yy = F.get(parts, 2).try_cast("int")
    year = F.when(yy >= HIRE_CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    return F.try_to_date(F.concat_ws("-", F.get(parts, 0), F.get(parts, 1), year.cast("string")), "d-MMM-yyyy")


def employee_running_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running salary total per department in hire-date order; employees
    hired on the same day share one total."""
    from tablekit.operators.windows import running_sum

    e = employees(spark, data_dir).select("empno", "deptno", hire_date(F.col("hiredate")).alias("hire_date"), "sal")
    out = running_sum(e, "sal", "hire_date", "deptno", "running_payroll")
    return out.withColumn("running_payroll", F.col("running_payroll").cast("bigint"))


EMPLOYEE_ORGANISATION_COSTS_SQL = """
WITH RECURSIVE e AS (
  SELECT empno, sal, CASE WHEN mgr IN (SELECT empno FROM employees) AND mgr <> 0 AND mgr <> empno THEN mgr END AS p FROM employees
), up AS (
  SELECT empno, sal, p AS boss, 1 AS steps FROM e WHERE p IS NOT NULL
  UNION
  SELECT up.empno, up.sal, e.p, up.steps + 1 FROM up JOIN e ON e.empno = up.boss WHERE e.p IS NOT NULL AND up.steps < 100
), once AS (SELECT boss, empno, any_value(sal) AS sal, min(steps) AS steps FROM up WHERE boss <> empno GROUP BY 1, 2)
SELECT m.empno, CAST(count_if(steps = 1) AS BIGINT) AS n_direct, count(*) AS n_below, CAST(sum(once.sal) AS BIGINT) AS payroll_below,
       CAST(sum(once.sal) + any_value(m.sal) AS BIGINT) AS payroll_total
FROM once JOIN employees m ON m.empno = once.boss GROUP BY m.empno
"""


def employee_organisation_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and salaries below every manager, at all levels."""
    staff = employees(spark, data_dir).select("empno", "mgr", "sal")
    totals = organisation_totals(staff, "empno", "mgr", "sal").join(staff.select("empno", "sal"), "empno")
    return totals.select("empno", "n_direct", "n_below", F.col("below").alias("payroll_below"), (F.col("below") + F.col("sal")).alias("payroll_total"))
