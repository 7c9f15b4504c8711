-- The plain score of each text with a lexicon word.
-- uses: text_words
SELECT text_id, matched_words, round(s / sqrt(s * s + 15), 4) AS mood
FROM (SELECT text_id, count(*) AS matched_words, sum(valence)::DOUBLE AS s
      FROM text_words JOIN lexicon ON lower(token) = word
      GROUP BY text_id)
