"""DuckDB SQL that states what the reports of ``reports.py`` return."""

from __future__ import annotations

from marquee.plans.model_sql import SNAPSHOT_PRELUDE
from marquee.plans.staging_sql import REVIEW_SCORES

DAILY_BOX_OFFICE_CHART = f"""{SNAPSHOT_PRELUDE}
SELECT date,
       CAST(row_number() OVER (PARTITION BY date ORDER BY revenue DESC, title) AS INTEGER) AS rank,
       title, revenue,
       CAST(sum(revenue) OVER (PARTITION BY title ORDER BY date) AS BIGINT) AS revenue_to_date
FROM fact_rows"""

REVENUE_RESTATEMENTS = """
WITH ranked AS (
  SELECT id, date, revenue,
         row_number() OVER (PARTITION BY id, date ORDER BY source_modified_date DESC, revenue DESC) AS newest,
         row_number() OVER (PARTITION BY id, date ORDER BY source_modified_date, revenue DESC) AS oldest
  FROM revenue_loads
),
records AS (
  SELECT date, max(revenue) FILTER (newest = 1) AS current, max(revenue) FILTER (oldest = 1) AS first
  FROM ranked GROUP BY id, date
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS records,
       count(*) FILTER (current <> first) AS restated,
       CAST(sum(first) AS BIGINT) AS first_revenue, CAST(sum(current) AS BIGINT) AS current_revenue
FROM records GROUP BY 1"""

REVIEW_SCORE_REVENUES = f"""
WITH scores AS (
  SELECT title, reviewer, max(score_percent) AS score_percent FROM ({REVIEW_SCORES}) GROUP BY title, reviewer
),
totals AS ({SNAPSHOT_PRELUDE} SELECT title, revenue FROM movie_totals)
SELECT reviewer, CAST(score_percent AS BIGINT) AS score_percent, count(*) AS movies,
       CAST(sum(revenue) AS BIGINT) AS total_revenue
FROM scores JOIN totals USING (title) GROUP BY ALL"""
