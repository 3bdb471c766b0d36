"""Reference SQL for DuckDB: an independent statement of what each query returns.

The statements run over the input tables registered as views under their
own names (``posts_raw``, ``release_csv``, ``release_files``,
``follower_bands``). They share the cleaning steps below as common table
expressions and are used by the tests to check the Spark queries row for row.
Queries whose rows are open by design (samples, approximate sketches, the
topic report) have no statement here; their tests check sizes and laws.
"""

from __future__ import annotations

# One CSV field (quoted, or an unquoted run, plus any stray characters up to
# the next comma or line end) and one record of such fields.
_FIELD = r'(?:"(?:[^"]|"")*"|)[^,\r\n]*'
_RECORD = _FIELD + r"(?:," + _FIELD + r")*"
_WELL_FORMED = r'|[^"](?:.|\n)*|"(?:[^"]|"")*"'


def _unquote(f: str) -> str:
    return (
        f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
        f"THEN nullif(replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"'), '') "
        f"ELSE nullif({f}, '') END"
    )


POST_COLUMNS = (
    "user_screen_name, user_reported_location, follower_count, account_creation_date, "
    "account_language, tweet_language, tweet_text, tweet_time, quote_count, reply_count, "
    "like_count, retweet_count"
).split(", ")


def _by_name(col: str) -> str:
    return f"CASE WHEN coalesce(list_position(header, '{col}'), 0) > 0 THEN vals[list_position(header, '{col}')] END"


CSV_PARSED_CTE = f"""
csv_docs AS (
  SELECT file_name, chunk_no,
    list_filter(regexp_extract_all(
      CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END,
      '{_RECORD}'), lambda r: trim(r) <> '') AS recs
  FROM release_csv
),
csv_split AS (
  SELECT file_name, chunk_no,
    list_transform(regexp_extract_all(',' || recs[1], ',({_FIELD})', 1), lambda f: coalesce({_unquote('f')}, '')) AS header,
    recs[2:] AS data
  FROM csv_docs
),
csv_records AS (
  SELECT file_name AS source_file, chunk_no, header,
    unnest(data) AS record, unnest(range(1, len(data) + 1)) AS pos
  FROM csv_split
),
csv_fields AS (
  SELECT *, regexp_extract_all(',' || record, ',({_FIELD})', 1) AS raw FROM csv_records
),
csv_parsed AS (
  SELECT source_file, chunk_no, CAST(chunk_no AS BIGINT) * 4294967296 + pos AS line_no, header, record,
    len(raw) > len(header) AS too_many,
    len(raw) > len(header)
      OR list_bool_or(list_transform(raw, lambda f: NOT regexp_full_match(f, '{_WELL_FORMED}'))) AS bad,
    list_transform(raw, lambda f: {_unquote('f')}) AS vals
  FROM csv_fields
),
csv_ok AS (
  SELECT {_by_name('tweetid')} AS tweetid, source_file, line_no,
    {', '.join(_by_name(c) + ' AS ' + c for c in POST_COLUMNS)}
  FROM csv_parsed WHERE NOT bad
)"""


def _typed_select(source: str, tweetid: str) -> str:
    def count(c: str) -> str:
        return (
            f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
        )

    return f"""
  SELECT {tweetid} AS tweetid, s.source_file, CAST(s.line_no AS BIGINT) AS line_no, f.batch,
    CASE WHEN f.batch = 'original' THEN 'original' ELSE f.dataset END AS dataset,
    s.user_screen_name,
    CASE WHEN trim(s.user_reported_location) IN ('', 'NA') THEN NULL ELSE trim(s.user_reported_location) END
      AS user_reported_location,
    {count('s.follower_count')} AS follower_count,
    CASE WHEN regexp_full_match(s.account_creation_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN TRY_CAST(s.account_creation_date AS DATE) END AS account_creation_date,
    s.account_language, s.tweet_language, s.tweet_text,
    TRY_CAST(nullif(regexp_extract(s.tweet_time, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}})', 1), '')
      AS TIMESTAMP) AS date_time,
    {count('s.quote_count')} AS quote_count,
    {count('s.reply_count')} AS reply_count,
    {count('s.like_count')} AS like_count,
    {count('s.retweet_count')} AS retweet_count
  FROM {source} s LEFT JOIN release_files f ON f.file_name = s.source_file"""


TYPED_CTE = f"typed AS ({_typed_select('posts_raw', 's.tweetid')}\n)"

# Later-release CSV records, typed like posts_raw (their files are 'new').
TYPED_CSV_CTE = f"""typed_csv AS (
  SELECT * REPLACE ('new' AS batch,
    coalesce(dataset, regexp_replace(regexp_replace(source_file, '^hashed_', ''),
                                     '_tweets_csv_hashed(_[0-9]+)?\\.csv$', '')) AS dataset)
  FROM ({_typed_select('csv_ok', "CASE WHEN regexp_full_match(trim(s.tweetid), '-?[0-9]+') THEN TRY_CAST(trim(s.tweetid) AS BIGINT) END")})
)"""


def _kept(source: str) -> str:
    return f"""
  SELECT *, CAST(date_time AS DATE) AS date,
    CAST(date_trunc('month', CAST(date_time AS DATE)) AS DATE) AS month_year,
    CAST(date_trunc('quarter', CAST(date_time AS DATE)) AS DATE) AS qtr_strat,
    CASE WHEN length(user_screen_name) <= 15 THEN 'REAL' ELSE 'ANON' END AS user_name_type,
    coalesce(quote_count, 0) + coalesce(reply_count, 0) + coalesce(like_count, 0) + coalesce(retweet_count, 0)
      AS tot_interactions
  FROM {source}
  WHERE tweet_language IN ('en', 'ru') AND batch IN ('original', 'new')"""


def _batch_ctes(include_csv: bool = True) -> str:
    """Kept posts of both batches, per-batch aliases and account facts."""
    all_typed = "SELECT * FROM typed"
    if include_csv:
        all_typed += " UNION ALL BY NAME SELECT * FROM typed_csv"
    return f"""
typed_all AS ({all_typed}),
kept AS ({_kept("typed_all")}),
batch_names AS (
  SELECT batch, user_screen_name,
    bool_or(tweet_language = 'en') AS has_en, bool_or(tweet_language = 'ru') AS has_ru
  FROM kept GROUP BY ALL
),
batch_aliases AS (
  SELECT batch, user_screen_name,
    'ANON-' || CAST(CASE batch WHEN 'new' THEN 2942 ELSE 0 END
                    + dense_rank() OVER (PARTITION BY batch ORDER BY user_screen_name ASC NULLS LAST) AS VARCHAR)
      AS alias
  FROM batch_names WHERE user_screen_name IS NULL OR length(user_screen_name) > 15
),
batch_named AS (
  SELECT n.*, coalesce(a.alias, n.user_screen_name) AS user_name
  FROM batch_names n LEFT JOIN batch_aliases a
    ON a.batch = n.batch AND a.user_screen_name IS NOT DISTINCT FROM n.user_screen_name
),
batch_flags AS (
  SELECT batch, user_name,
    CASE WHEN bool_or(has_en) AND bool_or(has_ru) THEN 'Bilingual' ELSE 'One Language' END AS bilingual_account
  FROM batch_named GROUP BY ALL
),
accounts AS (
  SELECT n.batch, n.user_screen_name, n.user_name, f.bilingual_account
  FROM batch_named n JOIN batch_flags f ON f.batch = n.batch AND f.user_name = n.user_name
),
clean AS (
  SELECT k.*, a.user_name, a.bilingual_account
  FROM kept k LEFT JOIN accounts a
    ON a.batch = k.batch AND a.user_screen_name IS NOT DISTINCT FROM k.user_screen_name
)"""


def _rollup_select(source: str, follower: str = "avg(follower_count)", interactions: str = "sum(tot_interactions)") -> str:
    return f"""
  SELECT batch, user_name, user_screen_name, date, tweet_language, bilingual_account, user_reported_location, dataset,
    string_agg(coalesce(tweet_text, 'NA'), chr(10) ORDER BY source_file, line_no) AS comb_text,
    CAST(count(*) AS BIGINT) AS num_tweets,
    CAST(coalesce(sum(like_count), 0) AS BIGINT) AS num_likes,
    CAST(coalesce(sum(reply_count), 0) AS BIGINT) AS num_replies,
    CAST(coalesce(sum(quote_count), 0) AS BIGINT) AS num_quote,
    CAST({interactions} AS BIGINT) AS num_interactions,
    CAST({follower} AS DOUBLE) AS follower_count
  FROM {source}
  GROUP BY batch, user_name, user_screen_name, date, tweet_language, bilingual_account, user_reported_location, dataset"""


ROLLUP_COLS = (
    "user_name, user_screen_name, date, tweet_language, bilingual_account, user_reported_location, dataset, "
    "comb_text, num_tweets, num_likes, num_replies, num_quote, num_interactions, follower_count"
)

COMBINED_CTES = f"""
rollup AS ({_rollup_select('clean')}),
global_names AS (SELECT DISTINCT user_screen_name FROM rollup),
global_aliases AS (
  SELECT user_screen_name,
    'ANON-' || CAST(dense_rank() OVER (ORDER BY user_screen_name ASC NULLS LAST) AS VARCHAR) AS user_name
  FROM global_names WHERE user_screen_name IS NULL OR length(user_screen_name) > 15
),
combined AS (
  SELECT coalesce(g.user_name, r.user_screen_name) AS user_name, r.user_screen_name, r.date, r.tweet_language,
    r.bilingual_account, r.user_reported_location, r.dataset, r.comb_text, r.num_tweets, r.num_likes,
    r.num_replies, r.num_quote, r.num_interactions, r.follower_count,
    CAST(date_trunc('quarter', r.date) AS DATE) AS quarter,
    (SELECT b.label FROM follower_bands b WHERE r.follower_count BETWEEN b.lo AND b.hi
     ORDER BY b.band_pos LIMIT 1) AS follower_strata
  FROM rollup r LEFT JOIN global_aliases g ON g.user_screen_name IS NOT DISTINCT FROM r.user_screen_name
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n"


PIPELINE = _with(CSV_PARSED_CTE, TYPED_CTE, TYPED_CSV_CTE, _batch_ctes(True))
COMBINED = _with(CSV_PARSED_CTE, TYPED_CTE, TYPED_CSV_CTE, _batch_ctes(True), COMBINED_CTES)

CLEAN_COLS = (
    "source_file, line_no, dataset, user_screen_name, user_reported_location, follower_count, tweet_language, "
    "tweet_text, date_time, date, month_year, qtr_strat, user_name_type, user_name, bilingual_account, "
    "like_count, reply_count, quote_count, retweet_count, tot_interactions"
)

TYPED_COLS = (
    "tweetid, source_file, line_no, batch, dataset, user_screen_name, user_reported_location, follower_count, "
    "account_creation_date, account_language, tweet_language, tweet_text, date_time, quote_count, reply_count, "
    "like_count, retweet_count"
)


def _quantile(col: str, p: float) -> str:
    return f"quantile_cont({col}, {p})"


def _daily_stats() -> str:
    return (
        COMBINED
        + """, daily AS (SELECT date, tweet_language, sum(num_tweets) AS n FROM combined GROUP BY ALL)
SELECT CASE tweet_language WHEN 'en' THEN 'English' WHEN 'ru' THEN 'Russian' ELSE tweet_language END AS tweet_language,
  avg(n) AS mean, stddev_samp(n) AS std_dev, quantile_cont(n, 0.5) AS median, CAST(min(n) AS BIGINT) AS min,
  quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3, CAST(max(n) AS BIGINT) AS max
FROM daily GROUP BY tweet_language"""
    )


def _histogram(pattern: str) -> str:
    return (
        COMBINED
        + f""", kept_h AS (
  SELECT follower_count AS v FROM combined
  WHERE regexp_matches(tweet_language, '{pattern}') AND follower_count BETWEEN 0 AND 30000000),
st AS (SELECT min(v) AS mn, max(v) AS mx, (max(v) - min(v)) / 19.0 AS w FROM kept_h),
edges AS (SELECT mn, mx, w, w / 2 + floor((mn - w / 2) / w) * w AS origin FROM st WHERE mx > mn),
binned AS (SELECT CAST(greatest(ceil((v - origin) / w), 1) AS INTEGER) AS bin FROM kept_h, edges),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM edges, range(1, CAST(greatest(ceil((mx - origin) / w), 1) AS BIGINT) + 1) t(b))
SELECT bins.bin, origin + (bins.bin - 1) * w AS lo, origin + bins.bin * w AS hi,
  CAST((SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS BIGINT) AS n
FROM bins, edges
UNION ALL
SELECT 1 AS bin, mn AS lo, mx AS hi, CAST((SELECT count(*) FROM kept_h) AS BIGINT) AS n FROM st WHERE mx = mn"""
    )


def _quantile_rows(source_where: str, probs: list[tuple[str, float]]) -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{name}' AS name, (SELECT quantile_cont(follower_count, {p}) FROM combined {source_where}) AS value"
        for name, p in probs
    )
    return COMBINED + rows


# Reference SQL of each query, one constant per query.

TYPED_POSTS_SQL = _with(TYPED_CTE) + f"SELECT {TYPED_COLS} FROM typed"
CLEAN_POSTS_SQL = PIPELINE + f"SELECT {CLEAN_COLS} FROM clean WHERE batch = 'original'"
CLEAN_POSTS_NEW_SQL = PIPELINE + f"SELECT {CLEAN_COLS} FROM clean WHERE batch = 'new'"
ACCOUNT_ALIASES_SQL = PIPELINE + (
    "SELECT user_screen_name, alias AS user_name FROM batch_aliases WHERE batch = 'original'"
)
ACCOUNT_LANGUAGES_SQL = PIPELINE + (
    "SELECT user_name, bilingual_account FROM batch_flags WHERE batch = 'original'"
)
ACCOUNT_DAY_ROLLUP_SQL = PIPELINE + (
    "SELECT " + ROLLUP_COLS + " FROM (" + _rollup_select("clean WHERE batch = 'original'") + ")"
)
CLEAN_ORIGINAL_ARCHIVE_SQL = ACCOUNT_DAY_ROLLUP_SQL
CLEAN_NEW_RELEASES_SQL = PIPELINE + (
    "SELECT " + ROLLUP_COLS + " FROM (" + _rollup_select("clean WHERE batch = 'new'") + ")"
)
ACCOUNT_DAY_ROLLUP_STRICT_MEAN_SQL = PIPELINE + (
    f"SELECT {ROLLUP_COLS} FROM ("
    + _rollup_select(
        "clean WHERE batch = 'original'",
        follower="CASE WHEN count(follower_count) = count(*) THEN avg(follower_count) END",
    )
    + ")"
)
BATCH_TOTAL_INTERACTIONS_SQL = PIPELINE + (
    f"SELECT {ROLLUP_COLS} FROM ("
    + _rollup_select(
        "clean WHERE batch = 'original'",
        interactions="count(*) * (SELECT coalesce(sum(tot_interactions), 0) FROM kept WHERE batch = 'original')",
    )
    + ")"
)
REPLY_MISSING_RATE_SQL = PIPELINE + """SELECT user_screen_name AS user_id, count(*) AS count,
  count(*) FILTER (WHERE reply_count IS NULL) AS missing,
  round_even(100.0 * count(*) FILTER (WHERE reply_count IS NULL) / count(*), 2) AS missing_per
FROM kept WHERE batch = 'original' GROUP BY user_screen_name"""
ACCOUNT_TYPE_COUNTS_SQL = PIPELINE + """SELECT user_name_type,
  count(DISTINCT user_screen_name) + max(CASE WHEN user_screen_name IS NULL THEN 1 ELSE 0 END) AS accounts
FROM kept GROUP BY user_name_type"""
_AUDITED = [
    ("follower_count", "count"), ("quote_count", "count"), ("reply_count", "count"),
    ("like_count", "count"), ("retweet_count", "count"), ("account_creation_date", "date"),
    ("tweet_time", "time"), ("tweet_language", "lang"),
]


def _invalid(c: str, kind: str) -> str:
    if kind == "count":
        return f"TRY_CAST(trim({c}) AS BIGINT) IS NULL OR NOT regexp_full_match(trim({c}), '-?[0-9]+')"
    if kind == "date":
        return (
            f"NOT regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST({c} AS DATE) IS NULL"
        )
    if kind == "time":
        return (
            f"TRY_CAST(nullif(regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}})', 1), '')"
            " AS TIMESTAMP) IS NULL"
        )
    return f"coalesce({c} NOT IN ('en', 'ru'), true)"



def _audit_part(c: str, kind: str) -> str:
    missing = f"({c} IS NULL OR trim({c}) IN ('', 'NA'))"
    return (
        f"SELECT source_file, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {missing}) AS missing, "
        f"count(*) FILTER (WHERE NOT {missing} AND ({_invalid(c, kind)})) AS invalid "
        "FROM posts_raw GROUP BY source_file"
    )


RAW_VALUE_AUDIT_SQL = "\nUNION ALL\n".join(_audit_part(c, kind) for c, kind in _AUDITED)
RELEASE_LABELS_SQL = _with(CSV_PARSED_CTE) + """, files AS (
  SELECT source_file AS file_name, count(*) AS records FROM posts_raw GROUP BY ALL
  UNION ALL SELECT source_file, count(*) FROM csv_ok GROUP BY ALL)
SELECT file_name,
  regexp_replace(regexp_replace(file_name, '^hashed_', ''), '_tweets_csv_hashed(_[0-9]+)?\\.csv$', '') AS dataset,
  CAST(sum(records) AS BIGINT) AS records
FROM files GROUP BY file_name"""
LANGUAGE_MIX_BY_DATASET_SQL = """SELECT f.dataset, p.tweet_language,
  coalesce(p.tweet_language IN ('en', 'ru'), false) AS kept, count(*) AS records
FROM posts_raw p LEFT JOIN release_files f ON f.file_name = p.source_file GROUP BY ALL"""
REPEATED_POST_AUDIT_SQL = """SELECT tweetid, count(*) AS rows, count(DISTINCT source_file) AS files,
  count(*) - count(DISTINCT (source_file, line_no)) AS exact_repeats
FROM posts_raw GROUP BY tweetid HAVING count(*) > 1"""
INGEST_CSV_RELEASES_SQL = _with(CSV_PARSED_CTE) + (
    "SELECT tweetid, source_file, line_no, " + ", ".join(POST_COLUMNS) + " FROM csv_ok"
)
STREAM_CSV_RELEASE_INGEST_SQL = _with(CSV_PARSED_CTE) + (
    "SELECT tweetid, source_file, line_no, user_screen_name, tweet_language, tweet_text, tweet_time FROM csv_ok"
)
_COMBINED_COLS = ROLLUP_COLS + ", quarter, follower_strata"
MERGE_RELEASES_SQL = COMBINED + f"SELECT {_COMBINED_COLS} FROM combined"
EXPORT_COMBINED_DEIDENTIFIED_SQL = COMBINED + (
    "SELECT * EXCLUDE (user_screen_name) FROM combined"
)
GLOBAL_ALIASES_SQL = COMBINED + "SELECT user_screen_name, user_name FROM global_aliases"
SHARED_ACCOUNTS_SQL = PIPELINE + """SELECT user_screen_name FROM kept WHERE batch = 'original'
INTERSECT SELECT user_screen_name FROM kept WHERE batch = 'new'"""
ACCOUNT_DATES_SQL = PIPELINE + (
    "SELECT user_screen_name, account_creation_date, date, batch AS dataset FROM kept"
)
ASSIGN_STRATA_SQL = COMBINED + """SELECT c.user_name, c.user_screen_name, c.date, c.tweet_language, c.bilingual_account,
  c.user_reported_location, c.dataset, c.quarter, c.follower_strata, b.band_pos
FROM combined c LEFT JOIN follower_bands b ON b.label = c.follower_strata"""
BAND_SIZES_SQL = COMBINED + """SELECT b.band_pos, c.follower_strata, count(*) AS n
FROM combined c LEFT JOIN follower_bands b ON b.label = c.follower_strata GROUP BY ALL"""
LANGUAGE_SIZES_SQL = COMBINED + "SELECT tweet_language, count(*) AS n FROM combined GROUP BY ALL"
FIRST_POST_PER_ACCOUNT_SQL = PIPELINE + """SELECT user_screen_name, source_file, line_no, user_name_type, tweet_language,
  date_time, tweet_text
FROM (SELECT *, row_number() OVER (PARTITION BY user_screen_name ORDER BY source_file, line_no) AS r
  FROM kept WHERE batch = 'original') WHERE r = 1"""
BILINGUAL_SUMMARY_SQL = COMBINED + """SELECT bilingual_account,
  CASE tweet_language WHEN 'en' THEN 'English' WHEN 'ru' THEN 'Russian' ELSE tweet_language END AS language,
  CAST(sum(num_tweets) AS BIGINT) AS posts, count(DISTINCT user_name) AS accounts
FROM combined GROUP BY bilingual_account, tweet_language"""
BILINGUAL_DAILY_VOLUME_SQL = COMBINED + """SELECT tweet_language, date, CAST(sum(num_tweets) AS BIGINT) AS num_tweets
FROM combined WHERE bilingual_account = 'Bilingual' GROUP BY ALL"""
BILINGUAL_DAILY_VOLUME_2015_2017_SQL = COMBINED + """SELECT tweet_language, date, CAST(sum(num_tweets) AS BIGINT) AS num_tweets
FROM combined WHERE bilingual_account = 'Bilingual' AND date BETWEEN DATE '2015-01-01' AND DATE '2017-12-31'
GROUP BY ALL"""
BAND_DAILY_VOLUME_EN_SQL = COMBINED + """SELECT follower_strata, date, CAST(sum(num_tweets) AS BIGINT) AS num_tweets
FROM combined WHERE tweet_language = 'en' GROUP BY ALL"""
FOLLOWER_INTERACTION_POINTS_SQL = COMBINED + (
    "SELECT follower_count, num_interactions, tweet_language FROM combined"
)
_CORRELATION = """SELECT count(*) FILTER (WHERE follower_count IS NOT NULL AND {y} IS NOT NULL) AS n,
  CASE WHEN regr_sxx({y}, follower_count) > 0 AND regr_syy({y}, follower_count) > 0
THEN regr_sxy({y}, follower_count) / sqrt(regr_sxx({y}, follower_count) * regr_syy({y}, follower_count)) END AS r
FROM {src}"""
FOLLOWER_INTERACTION_CORRELATION_SQL = COMBINED + _CORRELATION.format(y="num_interactions", src="combined")
FOLLOWER_INTERACTION_CORRELATION_LITERAL_SQL = COMBINED + _CORRELATION.format(
    y="lit",
    src="""(SELECT c.follower_count, c.num_tweets * (SELECT coalesce(sum(tot_interactions), 0) FROM kept k
           WHERE k.batch = CASE WHEN c.dataset = 'original' THEN 'original' ELSE 'new' END) AS lit FROM combined c)""",
)
TOP_ACCOUNT_DAY_SQL = COMBINED + """SELECT user_name, num_interactions, follower_count, date, comb_text FROM combined
WHERE tweet_language = 'en'
ORDER BY num_interactions DESC NULLS LAST, user_name ASC NULLS LAST, user_screen_name ASC NULLS LAST,
  date ASC NULLS LAST, bilingual_account ASC NULLS LAST, user_reported_location ASC NULLS LAST, dataset ASC NULLS LAST
LIMIT 1"""
SAMPLE_SIZE_PLAN_SQL = COMBINED + """SELECT quarter, follower_strata, count(*) AS n,
  count(*) FILTER (WHERE tweet_language = 'en') AS n_en, count(*) FILTER (WHERE tweet_language = 'ru') AS n_ru,
  CAST(floor(count(*) * 0.1::DOUBLE) AS BIGINT) AS size_all,
  CAST(floor(count(*) FILTER (WHERE tweet_language = 'en') * 0.25::DOUBLE) AS BIGINT) AS size_en,
  CAST(floor(count(*) FILTER (WHERE tweet_language = 'ru') * 0.1::DOUBLE) AS BIGINT) AS size_ru
FROM combined GROUP BY ALL"""
DAILY_VOLUME_SQL = COMBINED + "SELECT date, CAST(sum(num_tweets) AS BIGINT) AS num_tweets FROM combined GROUP BY ALL"
DAILY_VOLUME_BY_LANGUAGE_SQL = COMBINED + (
    "SELECT tweet_language, date, CAST(sum(num_tweets) AS BIGINT) AS num_tweets FROM combined GROUP BY ALL"
)
PEAK_DAILY_VOLUME_SQL = COMBINED + """, daily AS (SELECT date, sum(num_tweets) AS n FROM combined WHERE tweet_language = 'ru' GROUP BY ALL)
SELECT CAST(max(n) AS BIGINT) AS max_daily_tweets, CAST(round_even(max(n), -4) AS BIGINT) AS rounded FROM daily"""
DAILY_VOLUME_STATS_SQL = _daily_stats()
FOLLOWER_SUMMARY_SQL = COMBINED + """SELECT CAST(min(follower_count) AS DOUBLE) AS min,
  quantile_cont(follower_count, 0.25) AS q1, quantile_cont(follower_count, 0.5) AS median,
  avg(follower_count) AS mean, quantile_cont(follower_count, 0.75) AS q3, CAST(max(follower_count) AS DOUBLE) AS max,
  count(*) FILTER (WHERE follower_count IS NULL) AS missing
FROM combined"""
DATE_SUMMARY_SQL = COMBINED + """, d AS (SELECT date_diff('day', DATE '1970-01-01', date) AS x, date FROM combined)
SELECT DATE '1970-01-01' + CAST(floor(min(x)) AS INTEGER) AS min,
  DATE '1970-01-01' + CAST(floor(quantile_cont(x, 0.25)) AS INTEGER) AS q1,
  DATE '1970-01-01' + CAST(floor(quantile_cont(x, 0.5)) AS INTEGER) AS median,
  DATE '1970-01-01' + CAST(floor(avg(x)) AS INTEGER) AS mean,
  DATE '1970-01-01' + CAST(floor(quantile_cont(x, 0.75)) AS INTEGER) AS q3,
  DATE '1970-01-01' + CAST(floor(max(x)) AS INTEGER) AS max,
  count(*) FILTER (WHERE date IS NULL) AS missing
FROM d"""
FOLLOWER_HISTOGRAM_ALL_SQL = _histogram("en|ru")
FOLLOWER_HISTOGRAM_EN_SQL = _histogram("en")
FOLLOWER_HISTOGRAM_RU_SQL = _histogram("ru")
FOLLOWER_DECILES_SQL = _quantile_rows(
    "", [(f"follower_count_{10 * i}%", round(0.1 * i, 1)) for i in range(1, 11)]
)
NAMED_FOLLOWER_QUARTILES_SQL = _quantile_rows(
    "WHERE NOT starts_with(user_name, 'ANON')",
    [(f"follower_count_{int(p * 100)}%", p) for p in (0.25, 0.5, 0.75, 1.0)],
)
STREAM_DAILY_VOLUME_BY_LANGUAGE_SQL = _with(TYPED_CTE) + """SELECT tweet_language, CAST(date_time AS DATE) AS date,
  count(*) AS num_tweets FROM typed WHERE tweet_language IN ('en', 'ru') GROUP BY ALL"""
_STREAM_PIPELINE = _with(TYPED_CTE, _batch_ctes(False))
STREAM_ACCOUNT_DAY_ROLLUP_SQL = _STREAM_PIPELINE + (
    "SELECT " + ROLLUP_COLS + " FROM (" + _rollup_select("clean WHERE batch = 'new'") + ")"
)


FOLLOWER_PROFILE_SQL = COMBINED + """, cls AS (
  SELECT CASE WHEN starts_with(user_name, 'ANON') THEN 'Anonymous users' ELSE 'Named users' END AS cls,
    follower_count, num_tweets FROM combined)
SELECT 'num_obs' AS measure,
  CAST(count(*) FILTER (WHERE cls = 'Anonymous users') AS DOUBLE) AS "Anonymous users",
  CAST(count(*) FILTER (WHERE cls = 'Named users') AS DOUBLE) AS "Named users" FROM cls
UNION ALL SELECT 'num_tweets',
  CAST(sum(num_tweets) FILTER (WHERE cls = 'Anonymous users') AS DOUBLE),
  CAST(sum(num_tweets) FILTER (WHERE cls = 'Named users') AS DOUBLE) FROM cls
""" + "".join(
    f"""UNION ALL SELECT 'follower_count_{10 * i}%',
  quantile_cont(follower_count, {i / 10}) FILTER (WHERE cls = 'Anonymous users'),
  quantile_cont(follower_count, {i / 10}) FILTER (WHERE cls = 'Named users') FROM cls
"""
    for i in range(1, 11)
)

CSV_QUARANTINE_SQL = _with(CSV_PARSED_CTE) + """SELECT source_file, chunk_no, line_no, record,
  CASE WHEN too_many THEN 'more fields than header' ELSE 'unbalanced quote' END AS problem
FROM csv_parsed WHERE bad"""

CURRENT_POSTS_SQL = _with(CSV_PARSED_CTE, TYPED_CTE, TYPED_CSV_CTE) + """, versions AS (
  SELECT t.*, r.released FROM (SELECT * FROM typed UNION ALL BY NAME SELECT * FROM typed_csv) t
  LEFT JOIN release_files r ON r.file_name = t.source_file
)
SELECT tweetid, source_file, dataset, user_screen_name, user_reported_location, follower_count, account_creation_date,
  tweet_language, tweet_text, date_time, quote_count, reply_count, like_count, retweet_count,
  CASE WHEN tweetid IS NULL THEN 1
    ELSE (SELECT count(DISTINCT o.source_file) FROM versions o WHERE o.tweetid = v.tweetid) END AS files
FROM versions v
QUALIFY tweetid IS NULL OR row_number() OVER (
  PARTITION BY tweetid ORDER BY released DESC NULLS LAST, source_file DESC, line_no DESC) = 1"""
POSTING_SESSIONS_SQL = PIPELINE + """, steps AS (
  SELECT user_screen_name, date_time, tweet_language,
    CASE WHEN date_time <= lag(date_time) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS begins
  FROM kept WHERE user_screen_name IS NOT NULL AND date_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_screen_name ORDER BY date_time)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_screen_name ORDER BY date_time) AS session FROM steps
)
SELECT user_screen_name, min(date_time) AS session_start, max(date_time) AS session_end,
  count(*) FILTER (WHERE tweet_language = 'en') AS posts_en, count(*) FILTER (WHERE tweet_language = 'ru') AS posts_ru
FROM numbered GROUP BY user_screen_name, session"""

EXPORT_TERM_MATRIX_SQL = PIPELINE + """, texts AS (
  SELECT user_screen_name, date, tweet_language,
    regexp_replace(regexp_replace(tweet_text, 'https?://[^ \\t\\r\\n"]+', ' ', 'g'), '@[A-Za-z0-9_]*', ' ', 'g') AS text
  FROM kept WHERE tweet_text IS NOT NULL
), counts AS (
  SELECT user_screen_name, date, tweet_language, lower(term) AS term, count(*) AS n
  FROM (SELECT *, unnest(regexp_extract_all(text, '\\p{L}+')) AS term FROM texts) GROUP BY ALL
), sizes AS (
  SELECT tweet_language, count(*) AS documents
  FROM (SELECT DISTINCT user_screen_name, date, tweet_language FROM texts) GROUP BY ALL
), vocabulary AS (
  SELECT tweet_language, term FROM counts JOIN sizes USING (tweet_language)
  GROUP BY ALL HAVING count(*) >= 10 AND count(*) <= any_value(documents) / 2
)
SELECT user_screen_name, date, tweet_language, term, n FROM counts JOIN vocabulary USING (tweet_language, term)"""


ACCOUNT_LIFECYCLES_SQL = PIPELINE + """, gaps AS (
  SELECT user_screen_name, date, date - lag(date) OVER (PARTITION BY user_screen_name ORDER BY date) AS gap
  FROM (SELECT DISTINCT user_screen_name, date FROM kept WHERE date IS NOT NULL)
), longest AS (SELECT user_screen_name, max(gap) AS longest_gap FROM gaps GROUP BY ALL)
SELECT k.user_screen_name, min(account_creation_date) AS created, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT date) AS active_days, count(*) AS posts,
  min(date) - min(account_creation_date) AS days_before_first, any_value(longest_gap) AS longest_gap
FROM kept k LEFT JOIN longest l ON l.user_screen_name = k.user_screen_name
WHERE k.user_screen_name IS NOT NULL GROUP BY k.user_screen_name"""
AMPLIFIED_HANDLES_SQL = PIPELINE + """, retweets AS (
  SELECT *, lower(regexp_extract(tweet_text, '^RT @([A-Za-z0-9_]{1,15}):', 1)) AS handle FROM kept
)
SELECT handle, tweet_language, count(*) AS posts, count(DISTINCT user_screen_name) AS accounts,
  min(date) AS first_date, max(date) AS last_date,
  handle IN (SELECT lower(user_screen_name) FROM kept WHERE user_screen_name IS NOT NULL) AS in_archive
FROM retweets WHERE handle <> '' GROUP BY handle, tweet_language"""
LANGUAGE_FOCUS_BY_FOLLOWERS_SQL = COMBINED + """, per_account AS (
  SELECT follower_strata, user_name, coalesce(sum(num_tweets) FILTER (WHERE tweet_language = 'en'), 0) AS en,
    coalesce(sum(num_tweets) FILTER (WHERE tweet_language = 'ru'), 0) AS ru
  FROM combined GROUP BY ALL
)
SELECT follower_strata, count(*) AS accounts, count(*) FILTER (WHERE en > 0 AND ru > 0) AS accounts_both,
  CAST(sum(en) AS BIGINT) AS posts_en, CAST(sum(ru) AS BIGINT) AS posts_ru,
  avg(greatest(en, ru) / (en + ru)) AS main_share
FROM per_account GROUP BY follower_strata"""


LINK_SHARING_GROUPS_SQL = PIPELINE.replace("WITH ", "WITH RECURSIVE ", 1) + """, posted AS (
  SELECT DISTINCT user_screen_name, unnest(regexp_extract_all(tweet_text, 'https?://[^ \\t\\r\\n"]+')) AS link
  FROM kept WHERE user_screen_name IS NOT NULL
), shared AS (
  SELECT * FROM posted WHERE link IN (SELECT link FROM posted GROUP BY link HAVING count(*) > 1)
), reached AS (
  SELECT DISTINCT user_screen_name, user_screen_name AS other FROM shared
  UNION
  SELECT r.user_screen_name, b.user_screen_name
  FROM reached r JOIN shared a ON a.user_screen_name = r.other JOIN shared b ON b.link = a.link
)
SELECT user_screen_name, min(other) AS group_name, count(*) AS group_size,
  (SELECT count(*) FROM shared s WHERE s.user_screen_name = r.user_screen_name) AS shared_links
FROM reached r GROUP BY user_screen_name"""


def all_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "typed_posts": TYPED_POSTS_SQL,
        "clean_posts": CLEAN_POSTS_SQL,
        "clean_posts_new": CLEAN_POSTS_NEW_SQL,
        "account_aliases": ACCOUNT_ALIASES_SQL,
        "account_languages": ACCOUNT_LANGUAGES_SQL,
        "account_day_rollup": ACCOUNT_DAY_ROLLUP_SQL,
        "clean_original_archive": CLEAN_ORIGINAL_ARCHIVE_SQL,
        "clean_new_releases": CLEAN_NEW_RELEASES_SQL,
        "account_day_rollup_strict_mean": ACCOUNT_DAY_ROLLUP_STRICT_MEAN_SQL,
        "batch_total_interactions": BATCH_TOTAL_INTERACTIONS_SQL,
        "reply_missing_rate": REPLY_MISSING_RATE_SQL,
        "account_type_counts": ACCOUNT_TYPE_COUNTS_SQL,
        "raw_value_audit": RAW_VALUE_AUDIT_SQL,
        "release_labels": RELEASE_LABELS_SQL,
        "language_mix_by_dataset": LANGUAGE_MIX_BY_DATASET_SQL,
        "repeated_post_audit": REPEATED_POST_AUDIT_SQL,
        "ingest_csv_releases": INGEST_CSV_RELEASES_SQL,
        "csv_quarantine": CSV_QUARANTINE_SQL,
        "current_posts": CURRENT_POSTS_SQL,
        "link_sharing_groups": LINK_SHARING_GROUPS_SQL,
        "account_lifecycles": ACCOUNT_LIFECYCLES_SQL,
        "posting_sessions": POSTING_SESSIONS_SQL,
        "export_term_matrix": EXPORT_TERM_MATRIX_SQL,
        "amplified_handles": AMPLIFIED_HANDLES_SQL,
        "language_focus_by_followers": LANGUAGE_FOCUS_BY_FOLLOWERS_SQL,
        "stream_csv_release_ingest": STREAM_CSV_RELEASE_INGEST_SQL,
        "merge_releases": MERGE_RELEASES_SQL,
        "export_combined_deidentified": EXPORT_COMBINED_DEIDENTIFIED_SQL,
        "global_aliases": GLOBAL_ALIASES_SQL,
        "shared_accounts": SHARED_ACCOUNTS_SQL,
        "account_dates": ACCOUNT_DATES_SQL,
        "assign_strata": ASSIGN_STRATA_SQL,
        "band_sizes": BAND_SIZES_SQL,
        "language_sizes": LANGUAGE_SIZES_SQL,
        "first_post_per_account": FIRST_POST_PER_ACCOUNT_SQL,
        "bilingual_summary": BILINGUAL_SUMMARY_SQL,
        "bilingual_daily_volume": BILINGUAL_DAILY_VOLUME_SQL,
        "bilingual_daily_volume_2015_2017": BILINGUAL_DAILY_VOLUME_2015_2017_SQL,
        "band_daily_volume_en": BAND_DAILY_VOLUME_EN_SQL,
        "follower_interaction_points": FOLLOWER_INTERACTION_POINTS_SQL,
        "follower_interaction_correlation": FOLLOWER_INTERACTION_CORRELATION_SQL,
        "follower_interaction_correlation_literal": FOLLOWER_INTERACTION_CORRELATION_LITERAL_SQL,
        "top_account_day": TOP_ACCOUNT_DAY_SQL,
        "sample_size_plan": SAMPLE_SIZE_PLAN_SQL,
        "daily_volume": DAILY_VOLUME_SQL,
        "daily_volume_by_language": DAILY_VOLUME_BY_LANGUAGE_SQL,
        "peak_daily_volume": PEAK_DAILY_VOLUME_SQL,
        "daily_volume_stats": DAILY_VOLUME_STATS_SQL,
        "follower_summary": FOLLOWER_SUMMARY_SQL,
        "date_summary": DATE_SUMMARY_SQL,
        "follower_histogram_all": FOLLOWER_HISTOGRAM_ALL_SQL,
        "follower_histogram_en": FOLLOWER_HISTOGRAM_EN_SQL,
        "follower_histogram_ru": FOLLOWER_HISTOGRAM_RU_SQL,
        "follower_deciles": FOLLOWER_DECILES_SQL,
        "named_follower_quartiles": NAMED_FOLLOWER_QUARTILES_SQL,
        "follower_profile": FOLLOWER_PROFILE_SQL,
        "stream_daily_volume_by_language": STREAM_DAILY_VOLUME_BY_LANGUAGE_SQL,
        "stream_account_day_rollup": STREAM_ACCOUNT_DAY_ROLLUP_SQL,
    }
