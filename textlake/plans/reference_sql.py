"""Reference SQL (DuckDB dialect) for the batch queries, used to test them.

Each constant states, over the raw tables registered as views under their
own names, what one query returns; the tests run it in DuckDB and compare
the bag of rows with the Spark query.  Queries whose answer is only bounded
(the sketches) or deliberately open (which payload a repeated id keeps)
have no entry.  DuckDB's ``lower`` is the simple Unicode mapping, so the
token rule below adds the two full-mapping cases: ``İ`` lower-cases to
``i`` plus a combining dot, and a ``Σ`` that ends a word after a cased
letter becomes ``ς``.
"""

from __future__ import annotations

# Token pattern: maximal runs of anything but the 13 delimiters.
_TOKEN_RE = r"'[^\r\n\t ,|()<>''.:]+'"
_TOKENS = f"regexp_extract_all(coalesce(body, ''), {_TOKEN_RE})"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_LOWER_T = (
    "lower(regexp_replace(replace(t, 'İ', 'i' || chr(775)), "
    f"'([{_CASED}])Σ($|[^{_CASED}])', '\\1ς\\2', 'g'))"
)
_LOWER_TOKENS = f"list_transform({_TOKENS}, lambda t: {_LOWER_T})"
_LINES = r"string_split_regex(regexp_replace(coalesce(body, ''), '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')"
_DUMP_LINES = r"string_split_regex(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')"
_KV = f"""
kv_lines AS (SELECT unnest({_DUMP_LINES}) AS l FROM dump_lines),
kv AS (
  SELECT CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, 1, strpos(l, chr(9)) - 1) ELSE l END AS key,
         CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, strpos(l, chr(9)) + 1) ELSE '' END AS value
  FROM kv_lines)"""
_HITS = """
hits AS (
  SELECT doc_id, sum((length(b) - length(replace(b, 'ea', ''))) // 2)::BIGINT AS n
  FROM (SELECT doc_id, coalesce(body, '') AS b FROM article_text) GROUP BY doc_id)"""
_WORDS = f"words AS (SELECT unnest({_LOWER_TOKENS}) AS word FROM article_text)"
_WORD_COUNTS = f"{_WORDS}, wc AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)"
_CITED = "cc AS (SELECT coalesce(cited, '') AS cited, count(*)::BIGINT AS n FROM cite_links GROUP BY 1)"
_VIEWS = "vt AS (SELECT item, sum(CAST(n AS BIGINT))::BIGINT AS n FROM view_counts GROUP BY item)"
_TEXT_LINES = f"tl AS (SELECT doc_id, unnest({_LINES}) AS line FROM article_text)"
_TRIGRAMS = f"""{_TEXT_LINES},
toks AS (SELECT regexp_extract_all(line, {_TOKEN_RE}) AS t FROM tl),
grams AS (SELECT t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] AS trigram
          FROM (SELECT t, unnest(range(1, len(t) - 1)) AS i FROM toks)),
tc AS (SELECT trigram, count(*)::BIGINT AS n FROM grams GROUP BY trigram)"""
_WS = r"[ \t\r\n]*"
_SUCCESS = (
    f"(regexp_matches(coalesce(response, ''), '\"successful\"{_WS}:{_WS}0*[1-9][0-9]*([^0-9.eE]|$)') "
    f"AND regexp_matches(coalesce(response, ''), '\"failed\"{_WS}:{_WS}-?0+([^0-9.eE]|$)'))"
)
_ROW_WORDS = f"""rw AS (
  SELECT DISTINCT rid, doc_id, unnest(list_distinct({_LOWER_TOKENS})) AS word
  FROM (SELECT row_number() OVER () AS rid, doc_id, body FROM article_text))"""


def _top(source: str, key: str, n: int = 10) -> str:
    return f"SELECT {key}, n FROM {source} ORDER BY n DESC, {key} LIMIT {n}"


TEXT_LINES = f"WITH {_TEXT_LINES} SELECT doc_id, line FROM tl"
TOKEN_OCCURRENCES = f"SELECT doc_id, unnest({_LOWER_TOKENS}) AS word FROM article_text"
WORD_COUNT = f"WITH {_WORD_COUNTS} SELECT word, n FROM wc"
VOCABULARY = f"WITH {_WORDS} SELECT DISTINCT word, 1::BIGINT AS n FROM words"
CORPUS_TOTALS = (
    f"WITH {_WORD_COUNTS} SELECT coalesce(sum(n), 0)::BIGINT AS total, count(*)::BIGINT AS distinct_words FROM wc"
)
DOC_TOKEN_COUNTS = f"SELECT doc_id, sum(len({_TOKENS}))::BIGINT AS n FROM article_text GROUP BY doc_id"
TOP_WORDS = f"WITH {_WORD_COUNTS} {_top('wc', 'word')}"
TRIGRAM_COUNT = f"WITH {_TRIGRAMS} SELECT trigram, n FROM tc"
TOP_TRIGRAMS = f"WITH {_TRIGRAMS} {_top('tc', 'trigram')}"
INVERTED_INDEX = f"""WITH {_ROW_WORDS}
SELECT word, list_sort(list(doc_id)) AS doc_ids, array_to_string(list_sort(list(doc_id)), ', ') AS postings
FROM rw GROUP BY word"""
DOCUMENT_FREQUENCY = f"WITH {_ROW_WORDS} SELECT word, count(DISTINCT doc_id)::BIGINT AS n FROM rw GROUP BY word"
LINE_SEARCH = f"WITH {_TEXT_LINES} SELECT DISTINCT line, 1::BIGINT AS n FROM tl WHERE contains(line, 'ea')"
DOCUMENT_HITS = f"WITH {_HITS} SELECT doc_id, n FROM hits"
TOP_HITS = f"WITH {_HITS} {_top('hits', 'doc_id')}"
RANKED_SEARCH = f"""WITH {_HITS}, top AS ({_top('hits', 'doc_id')})
SELECT t.title || '[' || top.doc_id || ']' AS label, top.n FROM top JOIN article_titles t ON t.doc_id = top.doc_id"""
SEARCH_HITS_TITLED = f"""WITH {_HITS}
SELECT t.title || '[' || h.doc_id || ']' AS label, h.n FROM hits h JOIN article_titles t ON t.doc_id = h.doc_id"""
CITATION_COUNT = f"WITH {_CITED} SELECT cited, n FROM cc"
CITING_COUNT = "SELECT citing, count(*)::BIGINT AS n FROM cite_links GROUP BY citing"
TOP_CITED = f"WITH {_CITED} {_top('cc', 'cited')}"
TOP_CITING = f"WITH oc AS ({CITING_COUNT}) {_top('oc', 'citing')}"
TITLED_TOP_CITING = f"""WITH top AS ({TOP_CITING})
SELECT t.title || '[' || top.citing || ']' AS label, top.n FROM top JOIN article_titles t ON t.doc_id = top.citing"""
TITLED_CITATION_COUNTS = f"""WITH {_CITED}
SELECT t.title || '[' || cc.cited || ']' AS label, cc.n FROM cc JOIN article_titles t ON t.doc_id = cc.cited"""
CITED_TITLE_COUNTS = f"""WITH {_CITED}, pairs AS (SELECT DISTINCT doc_id, title FROM article_titles)
SELECT p.title, sum(cc.n)::BIGINT AS n FROM pairs p JOIN cc ON p.doc_id = cc.cited GROUP BY p.title"""
TOP_CITED_TITLES = f"WITH ct AS ({CITED_TITLE_COUNTS}) {_top('ct', 'title')}"
TOP_CITED_TITLED = f"""WITH {_CITED}, top AS ({_top('cc', 'cited')})
SELECT t.title || '[' || top.cited || ']' AS label, top.n FROM top JOIN article_titles t ON t.doc_id = top.cited"""
VIEW_TOTALS = f"WITH {_VIEWS} SELECT item, n FROM vt"
TOP_N_VIEWS = f"WITH {_VIEWS} {_top('vt', 'item')}"
TITLED_VIEW_TOTALS = f"""WITH {_VIEWS}
SELECT t.title || '[' || vt.item || ']' AS label, vt.n FROM vt JOIN article_titles t ON t.doc_id = vt.item"""
TITLED_TOP_VIEWS = f"""WITH {_VIEWS}, top AS ({_top('vt', 'item')})
SELECT t.title || '[' || top.item || ']' AS label, top.n FROM top JOIN article_titles t ON t.doc_id = top.item"""
TITLE_COUNT_JOIN = """SELECT t.title || '[' || t.doc_id || ']' AS label, v.n
FROM article_titles t JOIN view_counts v ON t.doc_id = v.item"""
TAGGED_UNION = """SELECT doc_id, title AS value, 1::BIGINT AS side FROM article_titles
UNION ALL SELECT item AS doc_id, n AS value, 2::BIGINT AS side FROM view_counts"""
TITLE_EXACT_PAIRS = f"""WITH u AS ({TAGGED_UNION})
SELECT CASE WHEN max(value) FILTER (WHERE side = 1) IS NULL THEN ''
            ELSE max(value) FILTER (WHERE side = 1) || '[' || doc_id || ']' END AS label,
       coalesce(max(value) FILTER (WHERE side = 2), '') AS value
FROM u GROUP BY doc_id HAVING count(*) = 2"""
KEY_VALUE_LINES = f"WITH {_KV} SELECT key, value FROM kv"
KEY_SORT = f"WITH {_KV} SELECT row_number() OVER (ORDER BY key, value)::BIGINT AS position, key, value FROM kv"
KEY_VALUE_EXPORT = f"WITH {_KV} SELECT key || chr(9) || value AS line FROM kv"
INDEX_REQUESTS = """SELECT doc_id, '/wikipedia/doc/' || url_encode(doc_id) AS path,
       json_object('body', coalesce(body, '')) AS payload FROM article_text"""
INDEX_OUTCOMES = f"""SELECT CASE WHEN {_SUCCESS} THEN 'success' ELSE 'fail' END AS outcome, count(*)::BIGINT AS n
FROM index_replies GROUP BY 1"""
INDEX_RELOAD_CANDIDATES = f"""WITH r AS (
  SELECT doc_id, count(*)::BIGINT AS attempts, bool_or({_SUCCESS}) AS ok FROM index_replies GROUP BY doc_id)
SELECT a.doc_id, coalesce(r.attempts, 0)::BIGINT AS attempts
FROM (SELECT DISTINCT doc_id FROM article_text) a LEFT JOIN r ON r.doc_id = a.doc_id
WHERE r.ok IS NULL OR NOT r.ok"""

ARTICLE_KEYWORDS = f"""
WITH counts AS (
  SELECT doc_id, word, count(*) AS f FROM (SELECT doc_id, unnest({_LOWER_TOKENS}) AS word FROM article_text) GROUP BY ALL
), holders AS (SELECT word, count(*) AS d FROM counts GROUP BY word)
SELECT doc_id, word, round(f * ln((SELECT count(DISTINCT doc_id) FROM article_text) / d), 6) AS weight
FROM counts JOIN holders USING (word)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, word) <= 10
"""

NEXT_WORDS = f"""
WITH counts AS (
  SELECT string_split(trigram, ' ') AS w, n FROM ({TRIGRAM_COUNT})
)
SELECT w[1] || ' ' || w[2] AS context, w[3] AS word, n, n / sum(n) OVER (PARTITION BY context) AS share
FROM counts QUALIFY row_number() OVER (PARTITION BY context ORDER BY n DESC, word) <= 3
"""

RELEVANCE_SEARCH = f"""
WITH rows AS (SELECT doc_id, {_LOWER_TOKENS} AS t FROM article_text),
articles AS (SELECT doc_id, sum(len(t)) AS size FROM rows GROUP BY doc_id),
counts AS (
  SELECT doc_id, word, count(*) AS f FROM (SELECT doc_id, unnest(t) AS word FROM rows)
  WHERE word IN ('kélo', '1999', 'well-known') GROUP BY ALL
),
stats AS (SELECT count(*) AS a, avg(size) AS mean FROM articles),
holders AS (SELECT word, count(*) AS d FROM counts GROUP BY word)
SELECT doc_id, (SELECT min(title) FROM article_titles t WHERE t.doc_id = c.doc_id) AS title,
       round(sum(ln(1 + (a - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS score
FROM counts c JOIN holders USING (word) JOIN articles USING (doc_id), stats
GROUP BY doc_id ORDER BY score DESC, doc_id LIMIT 10
"""

RELATED_ARTICLES = """
WITH edges AS (SELECT DISTINCT citing, coalesce(cited, '') AS cited FROM cite_links)
SELECT a.cited, b.cited AS related, count(*) AS n
FROM edges a JOIN edges b ON a.citing = b.citing AND a.cited <> b.cited GROUP BY a.cited, b.cited
QUALIFY row_number() OVER (PARTITION BY a.cited ORDER BY count(*) DESC, b.cited) <= 10
"""

CITATION_DISTANCE = """
WITH RECURSIVE edges AS (SELECT DISTINCT citing, coalesce(cited, '') AS cited FROM cite_links),
steps(doc_id, distance) AS (
  SELECT '60', 0 WHERE EXISTS (FROM edges WHERE citing = '60' OR cited = '60')
  UNION
  SELECT citing, distance + 1 FROM steps JOIN edges ON cited = doc_id WHERE distance < 12
)
SELECT doc_id, min(distance) AS distance FROM steps GROUP BY doc_id
"""

TRENDING_ARTICLES = """
WITH daily AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch(hour) / 86400) AS INTEGER) AS day, item, sum(CAST(n AS BIGINT)) AS views
  FROM view_counts GROUP BY ALL
)
SELECT t.day, t.item, t.views, t.views - coalesce(y.views, 0) AS growth
FROM daily t LEFT JOIN daily y ON y.item = t.item AND y.day = t.day - 1
WHERE t.views > coalesce(y.views, 0)
QUALIFY row_number() OVER (PARTITION BY t.day ORDER BY growth DESC, t.item) <= 10
"""

ARTICLE_CATALOG = f"""
WITH ids AS (
  SELECT doc_id FROM article_text UNION SELECT doc_id FROM article_titles UNION SELECT citing FROM cite_links
  UNION SELECT coalesce(cited, '') FROM cite_links UNION SELECT item FROM view_counts UNION SELECT doc_id FROM index_replies
),
texts AS (SELECT doc_id, count(*) AS records, sum(len({_TOKENS})) AS tokens FROM article_text GROUP BY doc_id),
names AS (SELECT doc_id, min(title) AS title FROM article_titles GROUP BY doc_id),
links_out AS (SELECT citing AS doc_id, count(*) AS cites FROM cite_links GROUP BY ALL),
links_in AS (SELECT coalesce(cited, '') AS doc_id, count(*) AS cited_by FROM cite_links GROUP BY ALL),
seen AS (SELECT item AS doc_id, sum(CAST(n AS BIGINT)) AS views FROM view_counts GROUP BY ALL),
loaded AS (
  SELECT DISTINCT doc_id, true AS indexed FROM index_replies
  WHERE regexp_matches(response, '"successful"\\s*:\\s*0*[1-9]') AND regexp_matches(response, '"failed"\\s*:\\s*0+([^0-9.eE]|$)')
)
SELECT doc_id, coalesce(records, 0), coalesce(tokens, 0), title, coalesce(cites, 0), coalesce(cited_by, 0),
       coalesce(views, 0), coalesce(indexed, false)
FROM ids LEFT JOIN texts USING (doc_id) LEFT JOIN names USING (doc_id) LEFT JOIN links_out USING (doc_id)
LEFT JOIN links_in USING (doc_id) LEFT JOIN seen USING (doc_id) LEFT JOIN loaded USING (doc_id)
"""

RESOLVED_CITATIONS = """
WITH ids AS (SELECT DISTINCT doc_id, ltrim(trim(doc_id, ' '), '0') AS bare FROM article_text),
alike AS (SELECT bare, min(doc_id) AS one FROM ids WHERE bare <> '' GROUP BY bare HAVING count(*) = 1)
SELECT citing, cited, coalesce(ids.doc_id, alike.one) AS target,
       CASE WHEN ids.doc_id IS NOT NULL THEN 'exact' WHEN one IS NOT NULL THEN 'repaired' ELSE 'unresolved' END AS status
FROM cite_links LEFT JOIN ids ON cited = ids.doc_id LEFT JOIN alike ON ltrim(trim(cited, ' '), '0') = alike.bare
"""

TITLE_SUGGESTIONS = f"""
WITH {_VIEWS}, names AS (SELECT DISTINCT title, doc_id, {_LOWER_T.replace("replace(t,", "replace(title,")} AS low FROM article_titles),
begun AS (
  SELECT low[1:k] AS prefix, doc_id, min(title) AS title
  FROM (SELECT *, unnest(range(1, length(low) + 1)) AS k FROM names) GROUP BY ALL
)
SELECT prefix, doc_id, title, coalesce(n, 0)::BIGINT AS views FROM begun LEFT JOIN vt ON item = doc_id
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY views DESC, doc_id) <= 10
"""

COLLOCATIONS = f"""
WITH {_TEXT_LINES},
toks AS (SELECT list_transform(regexp_extract_all(line, {_TOKEN_RE}), lambda t: {_LOWER_T}) AS t FROM tl),
pairs AS (SELECT t[i] AS x, t[i + 1] AS y, count(*) AS n FROM (SELECT t, unnest(range(1, len(t))) AS i FROM toks) GROUP BY ALL),
sums AS (
  SELECT *, sum(n) OVER (PARTITION BY x)::DOUBLE AS a, sum(n) OVER (PARTITION BY y)::DOUBLE AS b, sum(n) OVER ()::DOUBLE AS t FROM pairs
),
scored AS (
  SELECT x, y, n, round(2 * (n * ln(n * t / (a * b))
    + CASE WHEN a > n THEN (a - n) * ln((a - n) * t / (a * (t - b))) ELSE 0 END
    + CASE WHEN b > n THEN (b - n) * ln((b - n) * t / ((t - a) * b)) ELSE 0 END
    + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) * t / ((t - a) * (t - b))) ELSE 0 END), 6) AS score
  FROM sums WHERE n > 1 AND n * t > a * b
)
SELECT x AS first_word, y AS second_word, n, score FROM scored WHERE score >= 10.83
"""

LINK_SUGGESTIONS = f"""
WITH names AS (
  SELECT doc_id, list_transform(regexp_extract_all(title, {_TOKEN_RE}), lambda t: {_LOWER_T}) AS t FROM article_titles
),
naming AS (
  SELECT array_to_string(t, ' ') AS phrase, len(t) AS k, min(doc_id) AS mentioned FROM names WHERE len(t) > 0 GROUP BY ALL
  HAVING count(DISTINCT doc_id) = 1 AND min(doc_id) IN (SELECT doc_id FROM article_text)
),
texts AS (SELECT row_number() OVER () AS r, doc_id, {_LOWER_TOKENS} AS t FROM article_text),
words AS (SELECT r, doc_id, unnest(t) AS w, unnest(range(len(t))) AS i FROM texts),
-- No title has more than 12 words.
starts AS (SELECT doc_id, list(w) OVER (PARTITION BY r ORDER BY i ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS t FROM words),
runs AS (SELECT doc_id, array_to_string(t[1 : k], ' ') AS phrase FROM starts, (SELECT DISTINCT k FROM naming) WHERE k <= len(t)),
linked AS (SELECT DISTINCT citing AS doc_id, coalesce(cited, '') AS mentioned FROM cite_links),
found AS (SELECT doc_id, mentioned, count(*) AS n FROM runs JOIN naming USING (phrase) WHERE doc_id <> mentioned GROUP BY ALL)
SELECT * FROM found ANTI JOIN linked USING (doc_id, mentioned)
"""


# The statement that states each query's result, by query name.
BY_QUERY = {
    "text_lines": TEXT_LINES,
    "token_occurrences": TOKEN_OCCURRENCES,
    "corpus_totals": CORPUS_TOTALS,
    "doc_token_counts": DOC_TOKEN_COUNTS,
    "document_frequency": DOCUMENT_FREQUENCY,
    "document_hits": DOCUMENT_HITS,
    "search_hits_titled": SEARCH_HITS_TITLED,
    "view_totals": VIEW_TOTALS,
    "titled_view_totals": TITLED_VIEW_TOTALS,
    "titled_top_views": TITLED_TOP_VIEWS,
    "title_count_join": TITLE_COUNT_JOIN,
    "tagged_union": TAGGED_UNION,
    "key_value_lines": KEY_VALUE_LINES,
    "key_value_export": KEY_VALUE_EXPORT,
    "sequence_file_compressed": KEY_VALUE_LINES,
    "index_requests": INDEX_REQUESTS,
    "index_outcomes": INDEX_OUTCOMES,
    "index_reload_candidates": INDEX_RELOAD_CANDIDATES,
    "article_keywords": ARTICLE_KEYWORDS,
    "next_words": NEXT_WORDS,
    "relevance_search": RELEVANCE_SEARCH,
    "trending_articles": TRENDING_ARTICLES,
    "article_catalog": ARTICLE_CATALOG,
    "title_suggestions": TITLE_SUGGESTIONS,
    "link_suggestions": LINK_SUGGESTIONS,
    "collocations": COLLOCATIONS,
}
