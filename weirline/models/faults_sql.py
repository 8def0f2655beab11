"""DuckDB SQL for the readings scored by the fault classifier and their latest verdicts."""

from weirline.plans.records_sql import BASE_CTES

SCORED_READINGS = f"""{BASE_CTES}
SELECT reading_id, code, type_measuring FROM readings WHERE date_measuring >= '2024-03-04'
"""

FINAL_VERDICTS = """
SELECT reading_id, last(faulty ORDER BY reviewed_at, review_id) AS faulty
FROM reading_reviews WHERE faulty IS NOT NULL GROUP BY reading_id
"""
