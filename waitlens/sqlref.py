"""Building blocks of the DuckDB reference SQL kept beside each query.

The reference SQL states what a query returns, independently of the Spark
code: it runs in DuckDB over the tables ``release_rows``,
``release_files`` and ``loaded_facts`` registered as views.  Exact
rounding uses integer arithmetic, as the Spark code does.
"""

from __future__ import annotations

# Characters trimmed from both ends of labels (Python's str.isspace set).
WS = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def is_num(x: str) -> str:
    return f"coalesce(regexp_full_match({trim(x)}, '{NUM}'), false)"


def num(x: str) -> str:
    return f"(CASE WHEN {is_num(x)} THEN CAST({trim(x)} AS DOUBLE) END)"


def half(n: str, d: str) -> str:
    """round(n / d) half away from zero for integers, NULL when d is 0."""
    n, d = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    return f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"


def rnd(n: str, d: str, decimals: int) -> str:
    """round(n / d, decimals) half away from zero, exact, as DOUBLE."""
    s = 10**decimals
    return f"(CAST({half(f'({n}) * {s}', d)} AS DOUBLE) / {s})"


def tenths(p: str) -> str:
    return f"CAST(round({p} * 10) AS BIGINT)"


CURRENT_FILE = "(SELECT file_name FROM release_files WHERE status = 'final' ORDER BY published_at DESC, file_name DESC LIMIT 1)"
PRIOR_FILE = (
    "(SELECT file_name FROM release_files WHERE status = 'final' AND published_at < "
    "(SELECT max(published_at) FROM release_files WHERE status = 'final') ORDER BY published_at DESC LIMIT 1)"
)


def fact_sql(file_expr: str = CURRENT_FILE, keep_source: bool = False) -> str:
    """clean_fact of the rows of one file (or of the files in ``file_expr``)."""
    src = "source_file, " if keep_source else ""
    cond = f"source_file = {file_expr}" if not file_expr.startswith("IN ") else f"source_file {file_expr}"

    def count(x: str) -> str:
        frac = f"regexp_matches(regexp_extract({trim(x)}, '\\.([0-9]*)$', 1), '[1-9]')"
        return (
            f"CASE WHEN {is_num(x)} THEN CASE WHEN {frac} THEN error('fractional count') "
            f"ELSE CAST(CAST({trim(x)} AS DOUBLE) AS BIGINT) END END"
        )

    def pct(x: str) -> str:
        return f"CASE WHEN {is_num(x)} THEN round_even(CAST({trim(x)} AS DOUBLE) * 10, 0) / 10 END"

    return f"""
SELECT {src}fiscal_year, quarter, health_authority, hospital_name, procedure_group, waiting, completed,
       percentile_comp_50th, percentile_comp_90th,
       percentile_comp_50th IS NULL AS percentile_suppressed,
       percentile_comp_50th IS NULL AND coalesce(completed, 0) > 0 AS anomalous_percentile,
       fiscal_year_start, quarter_number,
       CAST(fiscal_year_start * 10 + quarter_number AS INTEGER) AS period_sort_key,
       fiscal_year_start IN (2020, 2021) AS covid_flag,
       fiscal_year = '2024/25' AS provisional_flag
FROM (
  SELECT {src}fiscal_year, quarter, health_authority, hospital_name, procedure_group,
         {count('w')} AS waiting, {count('c')} AS completed,
         {pct('p50')} AS percentile_comp_50th, {pct('p90')} AS percentile_comp_90th,
         CASE WHEN regexp_matches(fiscal_year, '^[0-9]{{4}}') THEN CAST(substr(fiscal_year, 1, 4) AS INTEGER)
              ELSE error('bad fiscal year') END AS fiscal_year_start,
         CASE quarter WHEN 'Q1' THEN 1 WHEN 'Q2' THEN 2 WHEN 'Q3' THEN 3 WHEN 'Q4' THEN 4
              ELSE error('bad quarter') END AS quarter_number
  FROM (
    SELECT {src}coalesce({trim('FISCAL_YEAR')}, 'nan') AS fiscal_year,
           coalesce({trim('QUARTER')}, 'nan') AS quarter,
           coalesce({trim('HEALTH_AUTHORITY')}, 'nan') AS health_authority,
           coalesce({trim('HOSPITAL_NAME')}, 'nan') AS hospital_name,
           coalesce({trim('PROCEDURE_GROUP')}, 'nan') AS procedure_group,
           WAITING AS w, COMPLETED AS c, PERCENTILE_COMP_50TH AS p50, PERCENTILE_COMP_90TH AS p90
    FROM release_rows WHERE {cond}
  ) t
  WHERE hospital_name <> 'All Facilities' AND procedure_group <> 'All Procedures'
    AND health_authority <> 'All Health Authorities'
) u
"""


FACT = fact_sql()
PRIOR_FACT = fact_sql(PRIOR_FILE)
PERIOD = "fiscal_year, fiscal_year_start, quarter, quarter_number, period_sort_key, covid_flag, provisional_flag"


def is_rollup_sql() -> str:
    return (
        f"(coalesce({trim('HOSPITAL_NAME')}, 'nan') = 'All Facilities' OR coalesce({trim('PROCEDURE_GROUP')}, 'nan') = 'All Procedures'"
        f" OR coalesce({trim('HEALTH_AUTHORITY')}, 'nan') = 'All Health Authorities')"
    )
