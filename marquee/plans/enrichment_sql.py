"""DuckDB SQL stating what the deterministic enrichment jobs return.

A reply succeeds when its status is 200 and its body is a JSON object whose
``Response`` is ``"True"``; a title without a recorded reply gets no reply.
"""

from marquee.plans.model_sql import SNAPSHOT_PRELUDE

_MISSING = f"""{SNAPSHOT_PRELUDE},
missing AS (
  SELECT DISTINCT title FROM latest_revenues WHERE title NOT IN (SELECT title FROM latest_movies)
),
replies AS (
  SELECT m.title, r.status, r.body,
         coalesce(json_valid(r.body) AND json_type(r.body) = 'OBJECT', FALSE) AS is_object
  FROM missing m LEFT JOIN lookup_replies r ON r.request_title = m.title
),
classified AS (
  SELECT title, status, body, is_object,
         coalesce(status = 200 AND is_object AND json_extract_string(body, '$.Response') = 'True', FALSE) AS ok
  FROM replies
)"""

TITLE_LOOKUP_ENRICH = f"""{_MISSING}
SELECT title, status, ok, CASE WHEN is_object THEN json_extract_string(body, '$.Error') END AS error
FROM classified"""

RESPONSE_LANDING = f"""{_MISSING}
SELECT title AS api_call_title, json_extract_string(body, '$.Title') AS full_title FROM classified WHERE ok"""

ENRICHMENT_UNTIL_SETTLED = f"""{_MISSING}
SELECT title, ok AS loaded FROM classified"""
