"""DuckDB SQL stating what the CSV load jobs of ``loads.py`` return.

The CSV grammar and load rules are restated with DuckDB's own regular
expressions and casts over a view named ``revenue_lines``.
"""

_QUOTED = '"(?:[^"]|"")*"'
_UNQUOTED = '[^",]*'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"

RECORDS_PRELUDE = f"""WITH
records AS (
  SELECT source_name, any_value(source_modified_date) AS source_modified_date, record_number,
         any_value(line) AS line
  FROM revenue_lines WHERE record_number > 1 GROUP BY source_name, record_number
),
split AS (
  SELECT *,
         regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*') AS well_formed,
         list_transform(
           regexp_extract_all(',' || line, ',({_QUOTED}|{_UNQUOTED})', 1),
           lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS raw_fields
  FROM records
),
fields AS (
  SELECT source_name, source_modified_date, record_number, line, well_formed,
         CASE WHEN well_formed THEN CAST(len(raw_fields) AS INTEGER) END AS field_count,
         CASE WHEN well_formed
              THEN list_transform(raw_fields, lambda f: CASE WHEN f IN ('NULL', 'null', '') THEN NULL ELSE f END)
         END AS fl
  FROM split
),
scanned AS (
  SELECT source_name, source_modified_date, record_number, line, well_formed, field_count,
         fl[1] AS f1, fl[2] AS f2, fl[3] AS f3, fl[4] AS f4, fl[5] AS f5, fl[6] AS f6
  FROM fields
),
checked AS (
  SELECT *,
    CASE
      WHEN NOT well_formed THEN 'record'
      WHEN field_count <> 6 THEN (['id', 'date', 'title', 'revenue', 'theaters', 'distributor'])[least(field_count + 1, 6)]
      WHEN f1 IS NULL OR length(f1) > 36 THEN 'id'
      WHEN f2 IS NULL OR NOT regexp_full_match(f2, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           OR try_strptime(f2, '%Y-%m-%d') IS NULL THEN 'date'
      WHEN f3 IS NULL OR length(f3) > 200 THEN 'title'
      WHEN f4 IS NULL OR NOT regexp_full_match(f4, '[+-]?[0-9]+') OR try_cast(f4 AS BIGINT) IS NULL THEN 'revenue'
      WHEN f5 IS NULL OR NOT regexp_full_match(f5, '[+-]?[0-9]+') OR try_cast(f5 AS BIGINT) IS NULL THEN 'theaters'
      WHEN f6 IS NULL OR length(f6) > 100 THEN 'distributor'
    END AS column_name
  FROM scanned
),
classified AS (
  SELECT *, column_name IS NULL AS accepted,
    CASE
      WHEN column_name IS NULL THEN NULL
      WHEN NOT well_formed THEN 'Malformed quoting: text after a closing quote or an unclosed quote'
      WHEN field_count <> 6
        THEN 'Number of columns in file (' || field_count || ') does not match that of the table (6)'
      WHEN column_name = 'id' AND f1 IS NULL THEN 'NULL result in a non-nullable column'
      WHEN column_name = 'id' THEN 'String is too long, at most 36 characters'
      WHEN column_name = 'date' AND f2 IS NULL THEN 'NULL result in a non-nullable column'
      WHEN column_name = 'date' THEN 'Date ''' || f2 || ''' is not recognized'
      WHEN column_name = 'title' AND f3 IS NULL THEN 'NULL result in a non-nullable column'
      WHEN column_name = 'title' THEN 'String is too long, at most 200 characters'
      WHEN column_name = 'revenue' AND f4 IS NULL THEN 'NULL result in a non-nullable column'
      WHEN column_name = 'revenue' THEN 'Numeric value ''' || f4 || ''' is not recognized'
      WHEN column_name = 'theaters' AND f5 IS NULL THEN 'NULL result in a non-nullable column'
      WHEN column_name = 'theaters' THEN 'Numeric value ''' || f5 || ''' is not recognized'
      WHEN column_name = 'distributor' AND f6 IS NULL THEN 'NULL result in a non-nullable column'
      ELSE 'String is too long, at most 100 characters'
    END AS error
  FROM checked
)"""

REVENUE_CSV_SCAN = f"""{RECORDS_PRELUDE}
SELECT source_name, record_number, well_formed, field_count, f1, f2, f3, f4, f5, f6 FROM scanned"""

REVENUE_VALIDATED_ROWS = f"""{RECORDS_PRELUDE}
SELECT source_name, record_number, accepted FROM classified"""

REVENUE_REJECT_LOG = f"""{RECORDS_PRELUDE}
SELECT source_name, record_number AS row_number, column_name, error, line AS rejected_record
FROM classified WHERE NOT accepted"""

LOAD_RECONCILIATION = f"""{RECORDS_PRELUDE},
files AS (SELECT DISTINCT source_name FROM revenue_lines)
SELECT f.source_name,
       CAST(count(c.record_number) AS BIGINT) AS data_records,
       CAST(count(c.record_number) FILTER (WHERE c.accepted) AS BIGINT) AS accepted,
       CAST(count(c.record_number) FILTER (WHERE NOT c.accepted) AS BIGINT) AS rejected
FROM files f LEFT JOIN classified c USING (source_name)
GROUP BY f.source_name"""

FILE_LINEAGE_STAMP = """
SELECT source_name, max(source_modified_date) AS source_modified_date,
       CAST(count(DISTINCT record_number) FILTER (WHERE record_number > 1) AS BIGINT) AS data_records,
       coalesce(max(source_modified_date) < (SELECT max(source_modified_date) FROM revenue_loads), FALSE)
         AS older_than_loaded
FROM revenue_lines GROUP BY source_name"""

REJECT_SUMMARY = f"""{RECORDS_PRELUDE}
SELECT source_name, column_name, error, count(*) AS rejected
FROM classified WHERE NOT accepted GROUP BY source_name, column_name, error"""
