"""SQL fragments shared by the reference SQL of the exam queries (DuckDB dialect).

Each query's reference SQL states what the query returns over the raw tables,
registered as views under their table names; tests compare the Spark result with it.
"""

from tocoflow import presets

# exam_segments with NaN read as NULL in every double column.
EXAMS_CTE = "exams AS (SELECT * REPLACE ({})\n  FROM exam_segments)".format(
    ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in presets.EXAM_DOUBLES))

# Long form of the 17 features: one row per segment and feature.
FEATURES_LONG_CTE = "long AS (\n  {}\n)".format(
    "\n  UNION ALL ".join(f"SELECT segment_id, nsp, '{f}' AS feature, {f} AS value FROM exams" for f in presets.FEATURES))

LABELLED = "nsp IN (1, 2, 3)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
