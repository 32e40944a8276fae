"""CTEs and expressions shared by the jobs' SQL queries. These favor readability over speed."""

from __future__ import annotations

VALID = """valid AS (
    SELECT *,
           ('0x' || substr(md5('42:' || user_id || ':' || dest_id), 1, 8))::BIGINT % 10000 AS bucket
    FROM ratings
    WHERE user_id IS NOT NULL AND dest_id IS NOT NULL AND rating BETWEEN 1 AND 5
)"""

PAIRS = (
    "pairs AS (SELECT user_id, dest_id, avg(rating) AS mean FROM valid GROUP BY ALL)"
)

TAGS = """tags AS (
    SELECT DISTINCT dest_id, lower(trim(category, ' ')) AS category
    FROM destination_categories
    WHERE trim(category, ' ') <> ''
)"""

INTERESTS = """interests AS (
    SELECT user_id,
           nullif(lower(trim(primary_category, ' ')), '') AS primary_category,
           nullif(lower(trim(secondary_category, ' ')), '') AS secondary_category
    FROM travelers
)"""

SCORE = "list_dot_product(u.features::DOUBLE[], d.features::DOUBLE[])"

SCORES = f"""scores AS (
    SELECT user_id, dest_id, {SCORE} AS score FROM user_factors u, dest_factors d
)"""

UNSEEN = "unseen AS (SELECT * FROM scores ANTI JOIN ratings USING (user_id, dest_id))"

FIELDS = """fields AS (
    SELECT *,
           [trim(field, ' "' || chr(13) || chr(65279)) FOR field IN string_split(line, ',')] AS f
    FROM rating_lines
)"""

PARSED = rf"""{FIELDS},
checked AS (
    SELECT *,
           CASE WHEN line IS NULL OR f = [''] THEN 'blank'
                WHEN f = ['userId', 'destId', 'rating'] THEN 'header'
                WHEN len(f) <> 3 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}')
                  OR NOT regexp_full_match(f[2], '[0-9]{{1,18}}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?')
                  OR (try_cast(f[3] AS DOUBLE) BETWEEN 1 AND 5) IS NOT TRUE THEN 'bad_rating'
                ELSE 'ok' END AS status
    FROM fields
),
parsed AS (
    SELECT file_name, line_no, status,
           if(status = 'ok', f[1]::BIGINT, NULL) AS user_id,
           if(status = 'ok', f[2]::BIGINT, NULL) AS dest_id,
           if(status = 'ok', f[3]::DOUBLE, NULL) AS rating
    FROM checked
)"""


def rounded_mean(column: str = "rating") -> str:
    """Build a mean aggregate, rounded half away from zero to two decimals using integer math."""
    total = f"sum(round({column} * 1e9)::HUGEINT)"
    count = f"(nullif(count({column}), 0) * 1000000000::HUGEINT)"
    return f"(sign({total}) * ((200 * abs({total}) + {count}) // (2 * {count})))::DOUBLE / 100"


def band(rmse: str = "rmse") -> str:
    """Build a CASE expression that maps an RMSE to its quality band."""
    return f"""CASE WHEN {rmse} < 0.8 THEN 'Excellent' WHEN {rmse} < 1.0 THEN 'Good'
        WHEN {rmse} < 1.3 THEN 'Acceptable' WHEN {rmse} >= 1.3 THEN 'Needs improvement' END"""


def top_five(source: str) -> str:
    """Build the ``top`` CTE: each traveler's top five ``source`` rows by score, with ``rank``."""
    return f"""top AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, dest_id)::INT AS rank
    FROM {source}
    QUALIFY rank <= 5
)"""


def predicted(source: str) -> str:
    """Build the ``predicted`` CTE: ``source`` with the stored model's nullable ``prediction``."""
    return f"""predicted AS (
    SELECT r.*, {SCORE} AS prediction
    FROM {source} r
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN dest_factors d USING (dest_id)
)"""
