"""Pieces of the DuckDB reference SQL that several jobs' reference queries share.

The reference queries restate each job's result in plain SQL over the input tables
(registered as views under their table names); the tests compare the Spark jobs with them.
"""

# Upper-cased hashtags of full_text, as a list (RE2 has no look-behind, so the character
# before '#' is consumed instead).
HASHTAGS = (
    "list_transform(regexp_extract_all(full_text, "
    "'(?:^|[^\\p{L}\\p{M}\\p{N}_])#([\\p{L}\\p{M}\\p{N}_]+)', 1), lambda x: upper(x))"
)

# The five health keywords.
KEYWORDS = "['COVID19', 'PNEUMONIA', 'GRIPE', 'SINUSITE', 'ASMA']"

# UTC calendar date of created_at.
UTC_DATE = "CAST(timezone('UTC', created_at) AS DATE)"

# One row per post id: its latest fetch.
LATEST_POSTS = (
    "SELECT * FROM raw_posts "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"
)

# (post, keyword) pairs of Portuguese latest posts for the five keywords.
PT_MATCHES = f"""
SELECT p.*, k AS hashtag
FROM ({LATEST_POSTS}) p, unnest(list_intersect(list_distinct({HASHTAGS}), {KEYWORDS})) AS t(k)
WHERE p.lang = 'pt'
"""

FLAT_COLUMNS = f"""
  "user".id AS user_id, full_text AS text, {UTC_DATE} AS created_date,
  "user".screen_name AS screen_name, "user".description AS user_description,
  "user".location AS user_location, "user".friends_count AS following_count,
  "user".followers_count AS followers_count, "user".statuses_count AS user_post_count
"""
