"""DuckDB reference queries for the news jobs that do not train a classifier."""

from millrace.jobs.sql_parts import unpivot_sql

_ARTICLE_COLUMNS = "article_id, label IS NOT NULL AS trains"
_CATEGORICAL_STRING_COLUMNS = [
    "published",
    "lang",
    "site_url",
    "title",
    "title_without_stopwords",
    "text_without_stopwords",
]


def _one_hot_sql(unpivot_query: str) -> str:
    return f"""(
    WITH cells AS ({unpivot_query}), categories AS (
        SELECT *,
               row_number() OVER (PARTITION BY column_name ORDER BY x NULLS LAST) - 1 AS hot_index
        FROM (SELECT DISTINCT column_name, x FROM cells WHERE trains)
    )
    SELECT article_id, cells.column_name, hot_index,
           (SELECT count(*) FROM categories WHERE column_name = cells.column_name) AS category_count
    FROM cells LEFT JOIN categories
      ON cells.column_name = categories.column_name AND cells.x IS NOT DISTINCT FROM categories.x
    )"""


def _vocabulary_cte(unpivot_query: str) -> str:
    return rf"""
    WITH cells AS ({unpivot_query}), tokens AS (
        SELECT *, regexp_extract_all(lower(coalesce(x, '')), '[\p{{L}}\p{{N}}_]{{2,}}') AS words
        FROM cells
    ), counts AS (
        SELECT article_id, trains, column_name, term, count(*) AS n
        FROM (SELECT *,
                     unnest(words || [words[i] || ' ' || words[i + 1]
                                      FOR i IN range(1, len(words))])
                     AS term
              FROM tokens)
        GROUP BY ALL
    ), top AS (
        SELECT column_name, term, sum(n)::BIGINT AS occurrences, count(*) AS article_count
        FROM counts WHERE trains GROUP BY column_name, term
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, term) <= 1024
    ), vocabulary AS (
        SELECT *, ln((1 + texts) / (1 + article_count)) + 1 AS idf,
               (row_number() OVER (PARTITION BY column_name ORDER BY term) - 1)::INTEGER
               AS term_index
        FROM top
        JOIN (SELECT column_name, count(*) AS texts FROM cells WHERE trains GROUP BY ALL)
        USING (column_name)
    )
    """


NEWS_ONE_HOT = f"""
{_one_hot_sql(unpivot_sql("news_articles", _CATEGORICAL_STRING_COLUMNS, "{}", _ARTICLE_COLUMNS))}
UNION ALL
{_one_hot_sql(unpivot_sql("news_articles", ["has_image"], "nullif({}, 'NaN'::DOUBLE)", _ARTICLE_COLUMNS))}
"""

NEWS_TEXT_VOCABULARY = f"""
{_vocabulary_cte(unpivot_sql("news_articles", ["text"], "{}", "article_id, true AS trains"))}
SELECT term, term_index, occurrences, article_count, idf FROM vocabulary
"""

NEWS_TFIDF_FEATURES = f"""
{_vocabulary_cte(unpivot_sql("news_articles", ["author", "news_type"], "{}", _ARTICLE_COLUMNS))}
SELECT article_id, column_name, term, term_index,
       n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY article_id, column_name)) AS weight
FROM counts JOIN vocabulary USING (column_name, term)
"""
