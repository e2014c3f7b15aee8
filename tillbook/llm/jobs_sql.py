"""DuckDB versions of the corpus jobs expressible in plain SQL, with production parameters."""

from string import ascii_lowercase, ascii_uppercase

from tillbook.llm.jobs import SITE_POLICY
from tillbook.llm.urls import SPAM_WORDS

URL_VERDICTS = f"""
WITH addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules AS (
    SELECT rule, verdict, split_part(rule, '/', 1) AS site, rule[strpos(rule, '/'):] AS start
    FROM (VALUES {", ".join(map(str, SITE_POLICY.items()))}) AS policy (rule, verdict)),
ruled AS (
    SELECT DISTINCT ON (page_id) page_id, host, path, rule, verdict,
           if(rule IS NULL, [word FOR word IN {list(SPAM_WORDS)}
                             IF list_contains(regexp_split_to_array(host, '[.-]'), word)][1], NULL)
               AS spam_word
    FROM addresses
    LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    ORDER BY length(rule) DESC)
SELECT * REPLACE (coalesce(verdict, if(spam_word IS NULL, 'allow', 'block')) AS verdict) FROM ruled
"""
