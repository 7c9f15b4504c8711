-- The symbols and names in each text, found by trying every name on every text.
-- uses: post_texts, text_words, company_names
SELECT text_id, 'symbol' AS rule, ticker AS term, ticker
FROM text_words JOIN tickers ON token = ticker
WHERE regexp_full_match(token, '[A-Z]{1,4}')
UNION
SELECT text_id, 'name', name, ticker
FROM (SELECT md5(text) AS text_id, lower(text) AS lowered FROM post_texts)
JOIN (SELECT *, lower(name) AS phrase,
             if(regexp_matches(name, '^[\p{L}\p{N}_]'), '(^|[^\p{L}\p{N}_])', '[\p{L}\p{N}_]') AS opening,
             if(regexp_matches(name, '[\p{L}\p{N}_]$'), '($|[^\p{L}\p{N}_])', '[\p{L}\p{N}_]') AS closing
      FROM company_names)
  ON if(contains(lowered, phrase), regexp_matches(lowered, opening || regexp_escape(phrase) || closing), false)
