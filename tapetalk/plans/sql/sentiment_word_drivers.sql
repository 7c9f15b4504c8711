-- uses: store_comments, text_words
SELECT ticker, word, (row_number() OVER (PARTITION BY ticker ORDER BY abs(sum(valence)) DESC, word))::INT AS place,
       count(*) AS occurrences, sum(valence)::DOUBLE AS total_valence
FROM store_comments JOIN text_words ON text_id = md5(body) JOIN lexicon ON lower(token) = word
GROUP BY ticker, word
QUALIFY place <= 10
