"""DuckDB reference statement for the licence job."""

from __future__ import annotations

LICENSE_TEXTS_SQL = r"""
WITH lines AS (SELECT 'doc' AS kind, doc_id AS id, unnest(string_split_regex(lower(text), '[\r\n]+')) AS line,
                      generate_subscripts(string_split_regex(text, '[\r\n]+'), 1) AS n FROM license_documents
               UNION ALL SELECT 'licence', license_id, unnest(string_split_regex(lower(license_text), '[\r\n]+')),
                      generate_subscripts(string_split_regex(license_text, '[\r\n]+'), 1) FROM known_licenses),
split AS (SELECT kind, id, n, regexp_extract_all(line, '[\p{L}\p{M}\p{N}]+') AS words FROM lines),
texts AS (SELECT kind, id, flatten(list(words ORDER BY n)) AS words FROM split WHERE words[1] <> 'copyright' GROUP BY kind, id)
SELECT d.id AS doc_id, license_id, license_name FROM texts d JOIN texts l ON d.kind = 'doc' AND l.kind = 'licence' AND d.words = l.words
JOIN known_licenses k ON k.license_id = l.id"""
