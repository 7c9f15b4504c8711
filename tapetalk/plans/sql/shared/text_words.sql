-- The words of each text, numbered from 1.
-- uses: post_texts
SELECT md5(text) AS text_id, unnest(words) AS token, generate_subscripts(words, 1) AS nth
FROM (SELECT text, regexp_extract_all(text, '[\p{L}\p{N}_]+') AS words FROM post_texts)
