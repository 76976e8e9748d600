"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from yieldframe.llm.jobs import URL_RULES


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


URL_VERDICTS = f"""
    WITH addresses AS (
        SELECT page_id, {_ascii_lower("parts.host")} AS host, parts.path
        FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages)
    ), rules AS (
        SELECT *, split_part(rule, '/', 1) AS domain, rule[length(domain) + 1:] AS start
        FROM (VALUES {", ".join(map(str, URL_RULES.items()))}) r(rule, ruling)
    )
    SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule,
           coalesce(arg_max(ruling, length(rule)), 'allow') AS verdict
    FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    GROUP BY ALL"""

TOP_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
        FROM (SELECT coalesce(lang, 'und') AS lang,
                     unnest(regexp_split_to_array({_ascii_lower("text")}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
    ), starts AS (
        SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM pieces
    ), counts AS (
        SELECT lang, phrase, count(*) AS f
        FROM (SELECT lang, unnest([x, x || ' ' || y, x || ' ' || y || ' ' || z]) AS phrase FROM starts)
        WHERE phrase IS NOT NULL GROUP BY ALL HAVING f >= 10
    ), cuts AS (
        SELECT *, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
        FROM (SELECT lang, phrase, f AS a, split(phrase, ' ') AS words, unnest(range(1, len(words))) AS k FROM counts)
    ), around AS (
        SELECT lang, phrase, max(a) AS longer
        FROM (SELECT lang, unnest([head, tail]) AS phrase, a FROM cuts) GROUP BY ALL
    ), scored AS (
        SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
        FROM cuts c JOIN counts h ON (h.lang, h.phrase) = (c.lang, head)
        JOIN counts t ON (t.lang, t.phrase) = (c.lang, tail)
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored LEFT JOIN around USING (lang, phrase)
    JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY ALL) USING (lang)
    WHERE 100 * coalesce(longer, 0) < 50 * a QUALIFY rank <= 2000"""
